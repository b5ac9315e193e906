"""What changes between an earlier state of the petitions and a later one.

The state at a time is what the whole job gives for the deliveries before it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.lemmas import Lexicon, lemmatise_texts
from corpuskit.operators.records import (
    MEASURE,
    PETITION_ID,
    RECORD_KEY,
    TEXT_COLUMNS,
    VERSION,
    assign_rank_ids,
    extract_text,
    latest_versions,
    split_rejected,
)

BUCKETS = 64


def petition_crosswalk(records: DataFrame, cutoff: Column, lexicon: Lexicon | None, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Each petition's id and signatures in the state before ``cutoff`` and in the present one.

    Columns: the texts, ``old_id, new_id, old_signatures, new_signatures``, NULL
    where the petition is not in that state. The records are read and merged
    once: a record brings its latest version for each state it is in.
    """
    cols = list(columns)
    row = F.struct(*cols, MEASURE)
    early = F.col(VERSION) < cutoff
    versions = records.groupBy(RECORD_KEY).agg(
        F.max_by(row, F.when(early, F.col(VERSION))).alias("old"), F.max_by(row, VERSION).alias("new")
    )
    states = F.array(*[F.struct(F.lit(name).alias("state"), F.col(name).alias("row")) for name in ("old", "new")])
    versions = versions.select(F.explode(states).alias("s")).where("s.row is not null").select("s.state", "s.row.*")
    accepted, _ = split_rejected(versions, cols)

    def merged(df: DataFrame, signatures: Column) -> DataFrame:
        # A petition without signatures still is in its state: the sum is NULL only where no record is.
        return df.groupBy(*cols).agg(*[F.sum(F.when(F.col("state") == s, signatures)).alias(f"{s}_signatures") for s in ("old", "new")])

    both = merged(extract_text(accepted, cols), F.coalesce(MEASURE, F.lit(0)))
    if lexicon is not None:
        # Lemmas make more texts equal. The clean texts are kept, as they are read for their words first.
        both = lemmatise_texts(both.persist(StorageLevel.MEMORY_AND_DISK), lexicon, cols).groupBy(*cols).agg(*[F.sum(f"{s}_signatures").alias(f"{s}_signatures") for s in ("old", "new")])
    for state in ("old", "new"):
        signatures = F.col(f"{state}_signatures")
        both = both.persist()
        ranked = assign_rank_ids(both.where(signatures.isNotNull()), [signatures.desc(), *[F.col(c).asc() for c in cols]], f"{state}_id")
        both = ranked.unionByName(both.where(signatures.isNull()), allowMissingColumns=True)
    return both.select(*cols, "old_id", "new_id", *[F.col(f"{s}_signatures").cast("bigint") for s in ("old", "new")])


def new_records(records: DataFrame, cutoff: Column) -> DataFrame:
    """The latest version of each record that was first delivered at ``cutoff`` or later."""
    others = [c for c in records.columns if c != RECORD_KEY]
    latest = F.max_by(F.struct(*others), VERSION).alias("latest")
    first = records.groupBy(RECORD_KEY).agg(F.min(VERSION).alias("first"), latest)
    return first.where(F.col("first") >= cutoff).select(RECORD_KEY, "latest.*")


class PetitionIndex:
    """Petitions stored in buckets by their texts and by their titles, to look new ones up without moving them."""

    def __init__(self, ranked: DataFrame, path: str, buckets: int = BUCKETS) -> None:
        """Write ``ranked`` petitions as two bucketed tables under ``path``."""
        self.spark = ranked.sparkSession
        name = "petitions_" + os.path.basename(path).replace("-", "_")
        self.texts, self.titles = f"{name}_by_text", f"{name}_by_title"
        tables = {
            self.texts: (ranked.select(PETITION_ID, *TEXT_COLUMNS), TEXT_COLUMNS),
            self.titles: (ranked.groupBy("label").agg(F.count(F.lit(1)).alias("petitions")), ("label",)),
        }
        for table, (rows, keys) in tables.items():
            in_buckets = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
            in_buckets.option("path", os.path.join(path, table)).saveAsTable(table)

    def screened(self, texts: DataFrame) -> DataFrame:
        """Each row of clean ``(record_id, abstract, label)`` with its petition, others of its title, and the outcome."""
        found = texts.join(self.spark.table(self.texts), list(TEXT_COLUMNS), "left").join(self.spark.table(self.titles), "label", "left")
        others = F.coalesce("petitions", F.lit(0)) - F.col(PETITION_ID).isNotNull().cast("int")
        outcome = F.when(F.col(PETITION_ID).isNotNull(), "repeat").when(others > 0, "known_title").otherwise("new")
        return found.select(RECORD_KEY, outcome.alias("outcome"), PETITION_ID, others.cast("bigint").alias("same_title"))


def clean_proposals(records: DataFrame, lexicon: Lexicon | None) -> DataFrame:
    """Accepted records with clean, lemmatised texts: ``(record_id, abstract, label)``."""
    accepted, _ = split_rejected(records)
    clean = extract_text(accepted).select(RECORD_KEY, *TEXT_COLUMNS)
    return clean if lexicon is None else lemmatise_texts(clean, lexicon, TEXT_COLUMNS)


def word_share_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every word of two frequency tables with its frequency and share in each, and how its share changed.

    A share is NULL where its table is empty; the ratio is 0 for a word that is
    gone, and NULL for a new word or where a share is NULL.
    """
    both = old.select("word", F.col("frequency").alias("old_frequency")).join(
        new.select("word", F.col("frequency").alias("new_frequency")), "word", "full"
    )
    both = both.select("word", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_frequency", "new_frequency")])
    totals = old.agg(F.sum("frequency").alias("old_total")).join(new.agg(F.sum("frequency").alias("new_total")))
    shares = both.join(F.broadcast(totals)).select(
        "word", "old_frequency", "new_frequency",
        F.try_divide("old_frequency", "old_total").cast("double").alias("old_share"),
        F.try_divide("new_frequency", "new_total").cast("double").alias("new_share"),
    )
    return shares.withColumn("ratio", F.try_divide("new_share", "old_share"))

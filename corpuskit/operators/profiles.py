"""Profiles of the record collection: duplicates, variants, redeliveries, lengths, characters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.functions.text import clean_text, non_ascii_chars, unwrap_value, word_count
from corpuskit.operators.records import MEASURE, RECORD_KEY, TEXT_COLUMNS, VERSION
from corpuskit.operators.sizing import broadcast_if_small
from corpuskit.operators.terms import empty_tokens
from corpuskit.functions.text import tokens


def duplicate_label_profile(clean: DataFrame, measure: str = MEASURE) -> DataFrame:
    """Clean labels held by two or more records: records, distinct abstracts, summed measure.

    ``count_distinct`` is planned as a two-level aggregate on (label, abstract),
    so a label shared by a large share of the rows is reduced map-side.
    """
    return (
        clean.groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("abstract").alias("distinct_abstracts"),
            F.coalesce(F.sum(measure), F.lit(0)).alias("signatures"),
        )
        .where(F.col("records") >= 2)
        .select("label", *[F.col(c).cast("bigint") for c in ("records", "distinct_abstracts", "signatures")])
    )


def label_variants(current: DataFrame) -> DataFrame:
    """Clean labels reached from two or more distinct raw label strings."""
    raw = unwrap_value("label")
    labelled = current.where(raw.isNotNull()).select(raw.alias("raw"), clean_text(raw).alias("label"))
    return (
        labelled.groupBy("label")
        .agg(F.count_distinct("raw").alias("variants"), F.count(F.lit(1)).alias("records"))
        .where(F.col("variants") >= 2)
        .select("label", F.col("variants").cast("bigint"), F.col("records").cast("bigint"))
    )


def redelivery_profile(records: DataFrame, key: str = RECORD_KEY, version: str = VERSION, measure: str = MEASURE) -> DataFrame:
    """Records delivered more than once: rows, versions, first/last retrieval, measure change."""
    agg = records.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(version).cast("bigint").alias("versions"),
        F.min(version).alias("first_retrieved"),
        F.max(version).alias("last_retrieved"),
        F.max_by(F.struct(F.col(measure).alias("m")), version).alias("_last"),
        F.min_by(F.struct(F.col(measure).alias("m")), version).alias("_first"),
    )
    return agg.where(F.col("n_rows") >= 2).select(
        key, "n_rows", "versions", "first_retrieved", "last_retrieved",
        (F.col("_last.m") - F.col("_first.m")).cast("bigint").alias("signature_change"),
    )


def non_ascii_profile(current: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Per text column: non-NULL raw texts, those with a character above U+007F, and such characters."""
    per_col = F.array(*[F.struct(F.lit(c).alias("text_column"), unwrap_value(c).alias("raw")) for c in columns])
    exploded = current.select(F.explode(per_col).alias("t")).select("t.text_column", "t.raw").where(F.col("raw").isNotNull())
    n = non_ascii_chars("raw")
    return exploded.groupBy("text_column").agg(
        F.count(F.lit(1)).cast("bigint").alias("texts"),
        F.count_if(n > 0).cast("bigint").alias("non_ascii_texts"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("non_ascii_chars"),
    )


def length_histogram(summary: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, measure: str = MEASURE) -> DataFrame:
    """Per text column and length value: petitions and their summed measure."""
    per_col = F.array(*[F.struct(F.lit(c).alias("text_column"), F.col(f"{c}_length").alias("length")) for c in columns])
    exploded = summary.select(F.explode(per_col).alias("t"), F.col(measure)).select("t.text_column", "t.length", measure)
    return exploded.groupBy("text_column", "length").agg(
        F.count(F.lit(1)).cast("bigint").alias("petitions"),
        F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("signatures"),
    )


def empty_texts(ranked: DataFrame, id_col: str, measure: str = MEASURE) -> DataFrame:
    """Merged petitions whose clean abstract or label is empty: 'abstract', 'label' or 'both'."""
    a_empty = F.col("abstract") == ""
    l_empty = F.col("label") == ""
    kind = F.when(a_empty & l_empty, "both").when(a_empty, "abstract").when(l_empty, "label")
    return ranked.where(a_empty | l_empty).select(id_col, kind.alias("empty"), F.col(measure).cast("bigint"))


def stop_word_share(ranked: DataFrame, stop_words: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Per text column: tokens, tokens that are stop words, and their share."""
    per_col = F.array(*[F.struct(F.lit(c).alias("text_column"), F.coalesce(tokens(c), empty_tokens()).alias("toks")) for c in columns])
    exploded = ranked.select(F.explode(per_col).alias("t")).select(F.col("t.text_column").alias("text_column"), F.explode("t.toks").alias("word"))
    stops = broadcast_if_small(stop_words.select("word").distinct().withColumn("_stop", F.lit(1)))
    flagged = exploded.join(stops, "word", "left")
    counted = flagged.groupBy("text_column").agg(
        F.count(F.lit(1)).cast("bigint").alias("tokens"), F.count("_stop").cast("bigint").alias("stop_tokens")
    )
    # Every text column appears, even one with no tokens at all.
    names = ranked.sparkSession.createDataFrame([(c,) for c in columns], "text_column string")
    full = names.join(counted, "text_column", "left").select(
        "text_column",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("stop_tokens", F.lit(0)).cast("bigint").alias("stop_tokens"),
    )
    share = F.when(F.col("tokens") > 0, F.col("stop_tokens") / F.col("tokens"))
    return full.withColumn("share", share.cast("double"))


def lengths_of(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    return df.withColumns({f"{c}_length": word_count(c) for c in columns})

"""The corpus job's outputs kept current as months of deliveries arrive.

After each month the saved outputs equal those of the whole job over everything
delivered so far, but the deliveries of earlier months are not cleaned, lemmatised
or merged again. Each month adds what it changes, as rows that are only ever added up:

- ``records``: the month's latest version of each record, with clean, lemmatised
  texts; NULL texts where the record is rejected;
- ``petitions``: by text pair, accepted current records won or lost (its support)
  and signatures. A newer version takes back the one it replaces;
- ``words``: occurrences won or lost by petitions that appear, as their support
  rises from 0, or disappear.

``months`` records which months are applied, with the state after each. It is
written last, so a month that a stop interrupts is applied again as a whole, and
its rows and outputs replace what it left.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuskit.functions.text import count_token, word_count
from corpuskit.operators.lemmas import Lexicon, lemmatise_texts
from corpuskit.operators.records import RECORD_KEY, assign_rank_ids, extract_text, latest_versions, null_text_reason
from corpuskit.operators.sizing import stored
from corpuskit.operators.terms import all_tokens, top_k_per_group
from corpuskit.plans.batches import MONTH, month_name, pending_months
from corpuskit.plans.etl import FREQUENCIES, SUMMARY, TERM_MATRIX, JobSettings
from corpuskit.sources.artefacts import save_frequency_table, write_csv
from corpuskit.streaming.runner import BATCH_ID, read_batches, write_batch, written_batches

RECORDS, PETITIONS, WORDS, MONTHS = "records", "petitions", "words", "months"
STATE = ("petitions", "signatures", "words", "tokens", "added", "removed")


def _save(changes: DataFrame, path: str) -> DataFrame:
    """Write the rows of new months, replacing what an interrupted run left of these; returns all months."""
    changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_ID).parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)


def _known(spark: SparkSession, path: str, schema: T.StructType, applied: Sequence[int]) -> DataFrame:
    """The rows of applied months."""
    if not applied:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(BATCH_ID).isin(list(applied)))


def month_records(pending: DataFrame, lexicon: Lexicon | None, settings: JobSettings) -> DataFrame:
    """``(record_id, *texts, signatures, batch_id)``: each month's latest version of each record."""
    cols = list(settings.columns)
    current = latest_versions(pending, [BATCH_ID, RECORD_KEY]).withColumn("accepted", null_text_reason(cols).isNull())
    clean = extract_text(current, cols)
    clean = clean.select(RECORD_KEY, *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in cols], F.coalesce(settings.measure, F.lit(0)).alias("signatures"), BATCH_ID)
    return lemmatise_texts(clean, lexicon, cols) if settings.lemmatise else clean


def petition_changes(new: DataFrame, known: DataFrame, cols: list[str]) -> DataFrame:
    """``(*texts, support, signatures, batch_id)`` that each new month adds to or takes from each text pair."""
    # Of earlier months only the last version of the delivered records matters.
    touched = latest_versions(known.join(new.select(RECORD_KEY).distinct(), RECORD_KEY, "left_semi"), RECORD_KEY, BATCH_ID)
    versions = touched.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    version = F.struct(*cols, "signatures")
    replaced = F.lag(version).over(Window.partitionBy(RECORD_KEY).orderBy(BATCH_ID))
    steps = versions.select("is_new", BATCH_ID, version.alias("now"), replaced.alias("before")).where("is_new")

    def counted(name: str, sign: int) -> DataFrame:
        rows = steps.where(F.col(name)[cols[0]].isNotNull())
        return rows.select(*[F.col(name)[c].alias(c) for c in cols], F.lit(sign).alias("support"), (F.col(name)["signatures"] * sign).alias("signatures"), BATCH_ID)

    both = counted("now", 1).union(counted("before", -1))
    summed = both.groupBy(*cols, BATCH_ID).agg(F.sum("support").alias("support"), F.sum("signatures").alias("signatures"))
    return summed.where("support != 0 or signatures != 0").select(*cols, "support", "signatures", BATCH_ID)


def appearances(new: DataFrame, known: DataFrame, cols: list[str]) -> DataFrame:
    """``(*texts, change, batch_id)``: 1 for petitions that appear in a month, -1 for those that disappear."""
    before = known.join(new.select(*cols).distinct(), cols, "left_semi").groupBy(*cols).agg(F.sum("support").alias("support"))
    steps = before.withColumn(BATCH_ID, F.lit(0)).unionByName(new.select(*cols, "support", BATCH_ID))
    after = F.sum("support").over(Window.partitionBy(*cols).orderBy(BATCH_ID))
    steps = steps.withColumn("after", after).where(F.col(BATCH_ID) > 0)
    change = (F.col("after") > 0).cast("int") - (F.col("after") > F.col("support")).cast("int")
    return steps.select(*cols, change.alias("change"), BATCH_ID).where("change != 0")


def _sum_until(month: int, field: str) -> Column:
    """A row's changes up to a month, added up."""
    until = F.filter("changes", lambda c: c[BATCH_ID] <= month)
    return F.aggregate(until, F.lit(0).cast("bigint"), lambda total, c: total + c[field])


def word_histories(words: DataFrame) -> DataFrame:
    """``(word, changes)``: each word once, with what every month adds to it."""
    return words.groupBy("word").agg(F.collect_list(F.struct(BATCH_ID, "n")).alias("changes"))


def top_words_by_month(histories: DataFrame, months: Sequence[int], stop_words: DataFrame | None, settings: JobSettings) -> dict[int, list[str]]:
    """The words of each month's term matrix, in rank order."""
    states = F.array(*[F.struct(F.lit(m).alias(BATCH_ID), _sum_until(m, "n").alias("frequency")) for m in months])
    frequencies = histories.select("word", F.explode(states).alias("s")).select("word", "s.*").where("frequency > 0")
    top = top_k_per_group(frequencies, BATCH_ID, settings.top_k, settings.min_letters, stop_words if settings.ignore_stop_words else None)
    found: dict[int, list[str]] = {m: [] for m in months}
    for row in top.orderBy(BATCH_ID, "word_rank").collect():  # top_k rows for each month
        found[row[BATCH_ID]].append(row["word"])
    return found


def petition_histories(petitions: DataFrame, words: Sequence[str], cols: list[str]) -> DataFrame:
    """``(place, *lengths, counts, changes)``: each text pair once, with all that a month's outputs need of its texts.

    ``place`` is its place in the order of texts and ``counts`` has its number of
    each of ``words``.
    """
    changes = F.collect_list(F.struct(BATCH_ID, "support", "signatures")).alias("changes")
    placed = assign_rank_ids(petitions.groupBy(*cols).agg(changes), [F.col(c).asc() for c in cols], "place")
    placed = placed.withColumn("tokens", all_tokens(cols))
    counts = F.array(*[count_token(F.col("tokens"), w) for w in words]).cast("array<bigint>")
    return placed.select("place", *[word_count(c).alias(f"{c}_length") for c in cols], counts.alias("counts"), "changes")


def petitions_after(histories: DataFrame, month: int, measure: str) -> DataFrame:
    """The petitions that accepted current records support after a month, with their signatures."""
    return histories.where(_sum_until(month, "support") > 0).withColumn(measure, _sum_until(month, "signatures")).drop("changes")


def refresh_corpus(
    records: DataFrame, out_dir: str, stop_words: DataFrame | None, lexicon: Lexicon | None, settings: JobSettings = JobSettings()
) -> list[int]:
    """Apply each month of wrapped ``records`` that ``out_dir`` does not have yet, in order; returns those months."""
    spark, cols = records.sparkSession, list(settings.columns)
    path = {name: os.path.join(out_dir, "state", name) for name in (RECORDS, PETITIONS, WORDS, MONTHS)}
    applied = written_batches(spark, path[MONTHS])
    pending, months = pending_months(records, applied)
    if not months:
        return months

    # What changes is worked out for all new months at once.
    is_new = F.col(BATCH_ID).isin(months)
    new = month_records(pending, lexicon, settings)
    known = _known(spark, path[RECORDS], new.schema, applied)
    new = _save(new, path[RECORDS]).where(is_new)
    changes = petition_changes(new, known, cols)
    known = _known(spark, path[PETITIONS], changes.schema, applied)
    petitions = _save(changes, path[PETITIONS])
    turns = appearances(petitions.where(is_new), known, cols).persist()
    words = turns.select("change", BATCH_ID, F.explode(all_tokens(cols)).alias("word")).groupBy("word", BATCH_ID)
    words = _save(words.agg(F.sum("change").alias("n")).where("n != 0").select("word", "n", BATCH_ID), path[WORDS])
    turned = turns.groupBy(BATCH_ID).agg(F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("removed"))
    turned = {r[BATCH_ID]: (r["added"], r["removed"]) for r in turned.collect()}  # one row for each month
    turns.unpersist()

    # Texts are read once; after that each month ranks and writes numbers.
    so_far = F.col(BATCH_ID).isin([*applied, *months])
    by_word = stored(word_histories(words.where(so_far)), "word-histories")
    top_words = top_words_by_month(by_word, months, stop_words, settings)
    counted = sorted(set().union(*top_words.values()))
    by_petition = stored(petition_histories(petitions.where(so_far), counted, cols), "petition-histories")
    out = {name: os.path.join(out_dir, name) for name in (SUMMARY, FREQUENCIES, TERM_MATRIX)}
    for month in months:
        order = [F.col(settings.measure).desc(), F.col("place").asc()]
        ranked = assign_rank_ids(petitions_after(by_petition, month, settings.measure), order, settings.id_col)
        write_csv(ranked.select(settings.id_col, *[f"{c}_length" for c in cols], settings.measure), out[SUMMARY], settings.single_file)
        frequencies = by_word.select("word", _sum_until(month, "n").alias("frequency")).where("frequency > 0")
        save_frequency_table(frequencies, out[FREQUENCIES])
        matrix = ranked.select(settings.id_col, *[F.col("counts")[counted.index(w)].alias(w) for w in top_words[month]])
        write_csv(matrix, out[TERM_MATRIX], settings.single_file)
        of_petitions = ranked.agg(F.count(F.lit(1)).alias("petitions"), F.coalesce(F.sum(settings.measure), F.lit(0)).alias("signatures"))
        of_words = frequencies.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("frequency"), F.lit(0)).alias("tokens"))
        added, removed = turned.get(month, (0, 0))
        state = of_petitions.join(F.broadcast(of_words)).withColumns({"added": F.lit(added), "removed": F.lit(removed)})
        write_batch(state.select(*[F.col(c).cast("bigint") for c in STATE]), path[MONTHS], month)
    return months


def month_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """The state after each applied month: ``(batch_month, petitions, signatures, words, tokens, added, removed)``."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in STATE])
    return read_batches(spark, os.path.join(out_dir, "state", MONTHS), schema).select(month_name(F.col(BATCH_ID)).alias(MONTH), *STATE)

"""Table maintenance in batches: monthly frequency increments and latest-version upserts.

The running frequency table is kept by month: each month's counts are written to
a folder of their own, in month order, and a folder counts once its write has
finished. So the table itself records which months it has: a later run adds only
new ones, and a month that a stop left half-written is written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuskit.operators.lemmas import Lexicon, lemmatise_texts
from corpuskit.operators.records import (
    MEASURE,
    RECORD_KEY,
    TEXT_COLUMNS,
    VERSION,
    extract_text,
    latest_versions,
    merge_duplicates,
    split_rejected,
)
from corpuskit.operators.sizing import stored
from corpuskit.operators.terms import all_tokens
from corpuskit.streaming.runner import BATCH_ID, path_exists, read_batches, write_batch, written_batches

MONTH = "batch_month"


def utc_month(spark: SparkSession, ts: str) -> Column:
    """``YYYY-MM`` of a timestamp in UTC, whatever the session time zone.

    ``date_format`` renders in the session zone, so the instant is first
    shifted by the session zone's offset to show its UTC wall-clock time.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(F.col(ts), zone), "yyyy-MM")


def monthly_increments(
    records: DataFrame,
    lexicon: Lexicon | None,
    columns: Sequence[str] = TEXT_COLUMNS,
    version: str = VERSION,
) -> DataFrame:
    """Per calendar month of ``version`` in UTC: ``(batch_month, word, n)``.

    Each month is its own batch, taken as the whole job takes its input: the
    latest version per record within the month, NULL texts rejected, texts
    cleaned (and lemmatised), equal texts merged, tokens counted once per
    merged petition. All months run in one distributed plan keyed by month;
    lemmas come from one word-to-lemma map over all months' vocabulary.
    """
    cols = list(columns)
    batched = records.withColumn(MONTH, utc_month(records.sparkSession, version))
    current = latest_versions(batched, [MONTH, RECORD_KEY], version)
    accepted, _ = split_rejected(current, cols)
    clean = extract_text(accepted.select(MONTH, *cols, MEASURE), cols)
    merged = merge_duplicates(clean, [MONTH, *cols], MEASURE)
    if lexicon is not None:
        lemmatised = lemmatise_texts(merged, lexicon, cols)
        merged = merge_duplicates(lemmatised, [MONTH, *cols], MEASURE, count_col="records", count_from="records")
    exploded = merged.select(MONTH, F.explode(all_tokens(cols)).alias("word"))
    return exploded.groupBy(MONTH, "word").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def month_id(month: Column) -> Column:
    """``YYYY-MM`` as a number, which names the month's folder."""
    return F.replace(month, F.lit("-"), F.lit("")).cast("int")


def month_name(batch_id: Column) -> Column:
    """``YYYY-MM`` of a month's number."""
    return F.format_string("%04d-%02d", F.floor(batch_id / 100), batch_id % 100)


def pending_months(records: DataFrame, applied: Sequence[int], version: str = VERSION) -> tuple[DataFrame, list[int]]:
    """The rows of months that are not applied yet, with ``batch_id``, and those months in order.

    A month can't be added behind a later one, as the state after each month
    builds on the one before.
    """
    numbered = records.withColumn(BATCH_ID, month_id(utc_month(records.sparkSession, version)))
    pending = numbered.where(~F.col(BATCH_ID).isin(list(applied))) if applied else numbered
    months = sorted(r[0] for r in pending.select(BATCH_ID).distinct().collect())
    if months and applied and months[0] < max(applied):
        raise ValueError(f"month {months[0]} comes after {max(applied)} was applied")
    return pending, months


def add_months(records: DataFrame, lexicon: Lexicon | None, path: str, columns: Sequence[str] = TEXT_COLUMNS) -> list[int]:
    """Add the word counts of each new month to the table under ``path``, in month order; returns those months."""
    spark = records.sparkSession
    pending, months = pending_months(records, written_batches(spark, path))
    if months:
        # All months are counted in one plan; then each is added by itself.
        counted = monthly_increments(pending.drop(BATCH_ID), lexicon, columns)
        staged = stored(counted.withColumn(BATCH_ID, month_id(F.col(MONTH))).drop(MONTH), "monthly-counts", BATCH_ID)
        for month in months:
            write_batch(staged.where(F.col(BATCH_ID) == month).drop(BATCH_ID), path, month)
    return months


def load_increments(spark: SparkSession, path: str) -> DataFrame:
    """The saved monthly increments: ``(batch_month, word, n)``."""
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    return read_batches(spark, path, schema).select(month_name(F.col(BATCH_ID)).alias(MONTH), "word", "n")


def running_table(spark: SparkSession, path: str, through_month: str) -> DataFrame:
    """The running word-frequency table after ``through_month``: increments summed over months up to it."""
    inc = load_increments(spark, path).where(F.col(MONTH) <= through_month)
    return inc.groupBy("word").agg(F.sum("n").cast("bigint").alias("frequency"))


# Latest-version table


LATEST_SCHEMA = (
    f"{RECORD_KEY} bigint, label string, abstract string, {MEASURE} bigint, {VERSION} timestamp, seen array<timestamp>, bucket int"
)
BUCKETS = 16


def upsert_latest(batch: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Apply a batch of wrapped deliveries to the latest-version table under ``path``.

    The table is kept in ``buckets`` partitions by record, the same number for
    all batches, and only those that the batch touches are written again. An
    older or repeated version changes nothing. So any split into batches, in any
    order, gives the same table, and a batch that a stop interrupted can be
    applied again whatever it had written.
    """
    spark = batch.sparkSession
    flat = batch.select(
        RECORD_KEY, F.col("label._value").alias("label"), F.col("abstract._value").alias("abstract"), MEASURE, VERSION,
        F.array(VERSION).alias("seen"), F.pmod(F.xxhash64(RECORD_KEY), F.lit(buckets)).cast("int").alias("bucket"),
    )
    flat = _merged_versions(flat)
    if path_exists(spark, path):
        flat = stored(flat, "upsert-batch", "bucket")
        touched = [r["bucket"] for r in flat.select("bucket").distinct().collect()]  # at most one for each bucket
        kept = spark.read.schema(LATEST_SCHEMA).parquet(path).where(F.col("bucket").isin(touched))
        flat = _merged_versions(kept.unionByName(flat))
    in_buckets = flat.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    in_buckets.partitionBy("bucket").parquet(path)


def _merged_versions(rows: DataFrame) -> DataFrame:
    """One row for each record: its latest version, with all retrieval times seen."""
    values = ["label", "abstract", MEASURE, VERSION]
    merged = rows.groupBy(RECORD_KEY, "bucket").agg(
        F.max_by(F.struct(*values), VERSION).alias("latest"), F.array_distinct(F.flatten(F.collect_set("seen"))).alias("seen")
    )
    return merged.select(RECORD_KEY, "latest.*", "seen", "bucket")


def read_latest_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of each record, with ``versions``, the number of distinct retrieval times."""
    table = spark.read.schema(LATEST_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LATEST_SCHEMA)
    return table.select(RECORD_KEY, "label", "abstract", MEASURE, VERSION, F.size("seen").cast("bigint").alias("versions"))

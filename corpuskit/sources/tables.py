"""Reading the input tables of a collection folder.

A collection folder holds one Parquet dataset per table, named
``<table>.parquet``. Reads name their columns so Parquet returns only those
(column pruning reaches the scan, nested fields included).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRAPPED_TEXT = T.StructType([T.StructField("_value", T.StringType())])

# Schema of raw petition records: texts wrapped as {"_value": ...}.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("label", WRAPPED_TEXT),
        T.StructField("abstract", WRAPPED_TEXT),
        T.StructField("numberOfSignatures", T.LongType()),
        T.StructField("retrieved_at", T.TimestampType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table of a collection folder, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw petition records: record_id, label, abstract, numberOfSignatures, retrieved_at."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(folder, "petition_records"))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of JSON Lines export files: feed_file, line_no, payload."""
    return read_table(spark, folder, "petition_feed", ["feed_file", "line_no", "payload"])


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of JSON array export files: export_file, line_no, line."""
    return read_table(spark, folder, "petition_export_json", ["export_file", "line_no", "line"])


def read_nouns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lemma_nouns", ["lemma"])


def read_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lemma_exceptions", ["word", "lemma", "ord"])


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words", ["word"])


def read_saved_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_frequencies", ["word", "frequency"])


def read_watch_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_words", ["entry_no", "word"])


def read_documents(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "documents", columns or ["doc_id", "text", "n_chars"])

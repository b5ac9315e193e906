"""Writers and readers for the job's artefacts.

Each artefact is a folder of part files. Writes replace the folder as a whole
(Spark's overwrite mode with its commit protocol), so a rerun after a stopped
run leaves no partial or stale files behind. ``single_file`` writes one part
file and is meant for small results only: it funnels all rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FREQUENCY_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType())])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header; part files keep the DataFrame's order."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def save_frequency_table(freq: DataFrame, path: str) -> None:
    """Persist a word-frequency table ``(word, frequency)`` for a later run."""
    write_parquet(freq.select("word", freq["frequency"].cast("bigint")), path)


def load_frequency_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved word-frequency table, replacing any counts in hand."""
    return spark.read.schema(FREQUENCY_SCHEMA).parquet(path)

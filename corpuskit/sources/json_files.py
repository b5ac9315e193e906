"""Petition records from JSON Lines files, one record object per line.

The result has the columns of a feed table, ``feed_file, line_no, payload``, so
:func:`corpuskit.sources.feed.parse_feed` applies the same rules and reasons.
Spark's text reader keeps no positions, so ``line_no`` is NULL. Files that hold a
JSON array are read by :mod:`corpuskit.sources.json_arrays`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line of JSON Lines files as one feed line; blank lines stay and are rejected as malformed."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("feed_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("payload"),
    )

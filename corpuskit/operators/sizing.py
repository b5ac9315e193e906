"""Size-checked broadcasting and shared working folders.

A broadcast hint is only given to a side whose row count has been checked
against a bound; above the bound the plain join stays, and Spark plans a
shuffle join (adaptive execution may still pick a broadcast from the sizes it
measures at run time).
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Lexicon and stop-word tables above this many rows are joined by shuffle.
DIMENSION_ROW_LIMIT = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, counted in parallel."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when its row count is within ``max_rows``, else ``df`` unchanged."""
    if has_at_most(df, max_rows):
        return F.broadcast(df)
    log.info("side exceeds %d rows; leaving the join to a shuffle", max_rows)
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster points at shared storage.

    When a local session has none (a test or a run on one machine), a fresh
    folder is made under the system temporary directory and set as the
    checkpoint folder. A cluster session without one is an error: a folder on
    one machine's disk is not visible to the executors, nor does it survive them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage (HDFS, object store)")
    local = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written to the shared working folder and read back, so that later steps don't compute it again."""
    path = work_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

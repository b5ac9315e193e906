"""Record-level operators: latest versions, unwrapping, cleaning, merging and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.functions.text import clean_text, unwrap_value, word_count
from corpuskit.operators.sizing import checkpoint_root

TEXT_COLUMNS = ("abstract", "label")
MEASURE = "numberOfSignatures"
RECORD_KEY = "record_id"
VERSION = "retrieved_at"
PETITION_ID = "petition_id"


def unwrap_values(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Replace each wrapper column by its ``_value`` string; every row is kept.

    A NULL wrapper or a NULL ``_value`` gives NULL. Other columns pass through.
    """
    return df.withColumns({c: unwrap_value(c) for c in columns})


def latest_versions(df: DataFrame, key: str | Sequence[str] = RECORD_KEY, version: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies, so the pick is unambiguous. This
    is a grouped ``max_by`` with a partial aggregate on the map side, so a key
    with many deliveries is reduced before the shuffle instead of being sent
    whole to one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*others), F.col(version)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest")[c].alias(c) for c in others])


def null_text_reason(columns: Sequence[str] = TEXT_COLUMNS) -> Column:
    """Why a wrapped record cannot be cleaned, or NULL when it can.

    ``missing_<column>`` when a wrapper is NULL, ``null_<column>`` when its
    ``_value`` is NULL; the first text column that fails decides.
    """
    reason = F.lit(None).cast("string")
    for c in reversed(list(columns)):
        reason = (
            F.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
            .when(unwrap_value(c).isNull(), F.lit(f"null_{c}"))
            .otherwise(reason)
        )
    return reason


def split_rejected(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Split wrapped records into (accepted, rejected); rejected rows carry a ``reason``."""
    with_reason = df.withColumn("reason", null_text_reason(columns))
    accepted = with_reason.where(F.col("reason").isNull()).drop("reason")
    rejected = with_reason.where(F.col("reason").isNotNull())
    return accepted, rejected


def extract_text(
    df: DataFrame,
    columns: Sequence[str] = TEXT_COLUMNS,
    keep_digits: bool = True,
) -> DataFrame:
    """Unwrap and clean the listed wrapped text columns in one projection.

    A NULL wrapper or value gives NULL; other columns pass through. Lemmas are
    a separate, corpus-level step (:func:`corpuskit.operators.lemmas.lemmatise_texts`).
    """
    return df.withColumns({c: clean_text(unwrap_value(c), keep_digits=keep_digits) for c in columns})


def clean_columns(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, keep_digits: bool = True) -> DataFrame:
    """Clean already unwrapped string columns."""
    return df.withColumns({c: clean_text(c, keep_digits=keep_digits) for c in columns})


def merge_duplicates(
    df: DataFrame,
    columns: Sequence[str] = TEXT_COLUMNS,
    measure: str = MEASURE,
    count_col: str | None = "records",
    count_from: str | None = None,
) -> DataFrame:
    """One row per distinct tuple of ``columns``, with ``measure`` summed (NULL as 0).

    ``count_col`` receives the number of merged input rows, or the sum of
    ``count_from`` when the input is itself a partial merge. The aggregate is
    partial before the shuffle, so a petition held by many rows crosses the
    network once per map task.
    """
    aggs = [F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias(measure)]
    if count_col:
        counted = F.sum(count_from) if count_from else F.count(F.lit(1))
        aggs.append(counted.cast("bigint").alias(count_col))
    return df.groupBy(*columns).agg(*aggs)


def rank_order(columns: Sequence[str] = TEXT_COLUMNS, measure: str = MEASURE) -> list[Column]:
    """The total order of merged petitions: measure descending, then texts ascending."""
    return [F.col(measure).desc(), *[F.col(c).asc() for c in columns]]


def assign_rank_ids(df: DataFrame, order: Sequence[Column], id_col: str = PETITION_ID) -> DataFrame:
    """Number rows ``0..n-1`` in ``order`` without sending all rows to one task.

    Rows are range-partitioned and sorted within partitions; each row keeps its
    partition number and place there. A reliable checkpoint then pins the
    sampled range bounds, so every later read sees the same layout. Per-partition
    counts (one row per partition) give each partition its offset, and the id is
    offset plus place. The result keeps the range layout, so writing it yields
    files in id order.
    """
    # The range bounds are sampled in a job of their own; keeping the input
    # spares that job and the checkpoint write from computing it twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = kept.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    kept.unpersist()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window below sees a few thousand rows at most.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + place).cast("bigint").alias(id_col), *df.columns)


def rank_petitions(
    merged: DataFrame,
    columns: Sequence[str] = TEXT_COLUMNS,
    measure: str = MEASURE,
    id_col: str = PETITION_ID,
) -> DataFrame:
    """Merged petitions numbered from 0 by measure descending, then texts ascending."""
    return assign_rank_ids(merged, rank_order(columns, measure), id_col)


def with_lengths(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Add ``<column>_length``: pieces of the text split at every single space."""
    return df.withColumns({f"{c}_length": word_count(c) for c in columns})


def record_summary(
    ranked: DataFrame,
    columns: Sequence[str] = TEXT_COLUMNS,
    measure: str = MEASURE,
    id_col: str = PETITION_ID,
) -> DataFrame:
    """Output 1: the id, the length of each text column and the measure."""
    return ranked.select(id_col, *[word_count(c).alias(f"{c}_length") for c in columns], F.col(measure).cast("bigint"))

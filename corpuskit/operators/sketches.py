"""Compact summaries of word streams: count-min sketch and mergeable frequent-item summaries.

Both summaries have a size fixed by their parameters, not by the data, so the
shuffle they cause stays bounded however large the corpus grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sketch_width(epsilon: float) -> int:
    """Columns needed for an additive error of ``epsilon * N`` (the e/epsilon rule), as a power of two."""
    return 1 << math.ceil(math.log2(math.e / epsilon))


def sketch_depth(delta: float) -> int:
    """Rows needed for a failure probability of ``delta`` per estimate."""
    return max(1, math.ceil(math.log(1.0 / delta)))


# HLL sketch size: 2^18 buckets give about 0.2% relative standard error in 128 KiB.
HLL_LG_K = 18


def distinct_estimate(values: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL ``values`` (string or integer), as DOUBLE.

    A DataSketches HLL sketch per task, merged after the shuffle: the shuffle
    carries one fixed-size sketch per task whatever the data size. An empty
    input gives 0.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)), F.lit(0)).cast("double")


def _cells(word: str, depth: int, width: int):
    rows = F.array(*[F.lit(i) for i in range(depth)])
    return F.transform(
        rows, lambda i: F.struct(i.alias("row"), F.pmod(F.xxhash64(i, F.col(word)), F.lit(width)).alias("bucket"))
    )


def count_min_sketch(words: DataFrame, word: str = "word", depth: int = 7, width: int = 8192) -> DataFrame:
    """Count-min sketch of a column of words as ``(row, bucket, count)`` cells.

    Each word adds one to one bucket per row (bucket = a seeded 64-bit hash
    modulo ``width``). The grouping is partial per task, so the shuffle carries
    at most ``depth * width`` cells per task.
    """
    cells = words.select(F.explode(_cells(word, depth, width)).alias("c")).select("c.row", "c.bucket")
    return cells.groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("count"))


def sketch_estimates(queries: DataFrame, sketch: DataFrame, word: str = "word", depth: int = 7, width: int = 8192) -> DataFrame:
    """Estimate each query word's count as the minimum of its cells; never below the true count.

    Returns ``queries`` with an ``estimate`` column (0 when a cell is empty).
    Each distinct query word is probed once and the estimates are joined back
    on the word, so repeated query words get the same estimate.
    """
    distinct = queries.select(F.col(word).alias("_w")).where(F.col("_w").isNotNull()).distinct()
    probes = distinct.select("_w", F.explode(_cells("_w", depth, width)).alias("c")).select("_w", "c.row", "c.bucket")
    hit = probes.join(sketch, ["row", "bucket"], "left").groupBy("_w").agg(
        F.min(F.coalesce("count", F.lit(0))).cast("bigint").alias("estimate")
    )
    return queries.join(hit, queries[word] == hit["_w"], "left").drop("_w").withColumn(
        "estimate", F.coalesce("estimate", F.lit(0)).cast("bigint")
    )


def frequent_items(words: DataFrame, top: int, tracked: int = 65_536, word: str = "word") -> DataFrame:
    """The ``top`` most frequent words by a frequent-items sketch: ``(word, estimate)``.

    The sketch tracks at most ``tracked`` words for each task; an estimate is off
    by at most 3.5 / ``tracked`` of all occurrences.
    """
    found = words.agg(F.expr(f"approx_top_k({word}, {int(top)}, {int(tracked)})").alias("found"))
    return found.select(F.explode("found").alias("f")).select(F.col("f.item").alias("word"), F.col("f.count").cast("bigint").alias("estimate"))

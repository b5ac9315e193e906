"""Mixing sources to target weights.

Every source gets a target of words by its weight, at most twice its size; what
such a cap leaves over goes to the other sources by weight. A source is cut
into blocks of documents by hash, which is a random order of its documents.
Whole passes over the source and the first blocks of one more pass make up its
target. A splitting tree deals the drawn blocks out to output shards: each node
halves its source quotas by a multivariate hypergeometric draw, so every shard
holds a fair random share of each source and the quotas stay exact. A shard
takes its own disjoint blocks and shuffles the documents in them.

Defined cases: a NULL text has no words; NULL is a source of its own, after the
others; documents without words are never taken; the draw depends on the ids
and the seed only, so reruns agree. Rows that repeat an id count one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.text import free_name, stored, text_or_empty, word_count

WEIGHTS = (3, 1, 2)
BLOCKS = 1024
SHARDS = 64
SEED = 7


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_no, source_size, target)``: targets sum to ``share`` of all words.

    The windows see one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    totals = totals.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights))
    totals = totals.withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(float(most))})
    # Sources reach their cap in order of cap over weight. The level is what is
    # left for a unit of weight once the sources before have taken their caps.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    totals = totals.withColumn("level", left / weights_left)
    full = F.col("cap") <= F.col("weight") * F.col("level")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, F.col("cap")).otherwise(F.least("cap", F.col("weight") * level))
    return totals.select("source", "source_no", "source_size", target.alias("target"))


def dealt_to_shards(draws: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add the output shard of each drawn block, given as ``(source_no, block, pass)``.

    ``shards`` is a power of two, reached by halving. A node of the tree sends a
    random half of its blocks to its left child: the number from each source is
    then a multivariate hypergeometric draw from the node's quotas. There are at
    most a few thousand blocks for a source, however large it is.
    """
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        at_random = node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source_no", "block", "pass"), "source_no", "block", "pass")
        right = F.row_number().over(at_random) * 2 > F.count(F.lit(1)).over(node)
        draws = draws.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    return draws


def _closest(docs: DataFrame) -> DataFrame:
    """Flip one document of each source in or out of the partial pass where that brings it nearer its target."""
    off = docs.groupBy("source_no").agg(
        (F.first("rest") - F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0))).alias("off")
    )
    miss = F.abs(F.abs("off") - F.col("size"))
    better = (miss < F.abs("off")) & (F.col("extra") == (F.col("off") < 0)) & (F.col("size") > 0)
    chosen = (
        docs.join(F.broadcast(off), "source_no")
        .where(better & (F.col("rest") > 0))
        .groupBy("source_no")
        .agg(F.min(F.struct(miss, F.col("order"), F.col("row"))).getField("row").alias("flip"))
    )
    flipped = docs.join(F.broadcast(chosen), "source_no", "left")
    return flipped.withColumn("extra", F.col("extra") != F.coalesce(F.col("row") == F.col("flip"), F.lit(False))).drop("flip")


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """One row for each document: id, text_key, size, source_size, target, shards.

    ``shards`` has the output shard of each time the document is taken.
    """
    text = text_or_empty(text_col)
    sizes = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
        F.col(source_col).alias("source"), word_count(text).alias("size"),
    )
    order = F.xxhash64(F.lit(seed), F.col("id"), F.col("text_key"))
    sizes = sizes.withColumns({"order": order, "block": F.pmod(order, F.lit(BLOCKS)).cast("int")})
    sizes = stored(sizes, "mixing-sizes")

    targets = source_targets(sizes, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int"))
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mixing-targets")

    # The partial pass takes whole blocks in order, and of the block at the cut
    # the documents up to the point nearest the target.
    in_order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
    known = blocks.join(targets, blocks["source"].eqNullSafe(targets["source"])).select(
        blocks["source"].alias("of_source"), F.col("block").alias("of_block"),
        *["source_no", "source_size", "target", "whole", "rest", "before"],
    )
    placed = sizes.join(known, sizes["source"].eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
    in_block = Window.partitionBy("source_no", "block").orderBy("order", "id", "row")
    above = F.coalesce(F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    middle = F.col("before") + above + F.col("size") / 2
    docs_taken = placed.withColumn("extra", (middle <= F.col("rest")) & (F.col("size") > 0)).drop("of_source", "of_block", "before")
    docs_taken = stored(_closest(_closest(stored(docs_taken, "mixing-draw"))), "mixing-taken")

    # Each block is drawn once for every pass that takes any of its documents.
    passes = F.max(F.col("whole") + F.col("extra").cast("int"))
    draws = docs_taken.where("size > 0").groupBy("source_no", "block").agg(passes.alias("passes")).where("passes > 0")
    draws = draws.select("source_no", "block", F.explode(F.sequence(F.lit(1), "passes")).alias("pass"))
    by_block = (
        dealt_to_shards(draws, shards, seed)
        .groupBy("source_no", "block")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("pass", "shard"))), lambda d: d["shard"]).alias("of_pass"))
    )
    times = F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("int")).otherwise(0)
    taken = F.slice(F.coalesce("of_pass", F.array().cast("array<int>")), F.lit(1), times)
    return docs_taken.join(by_block, ["source_no", "block"], "left").select(
        "id", "text_key", "size", "source_size", "target", taken.alias("shards")
    )


def mixed(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document stands in it as often as it is taken.

    Rows lie by shard and in random order within a shard.
    """
    plan = mixing_plan(docs, id_col, text_col, source_col, **options).where(F.size("shards") > 0)
    key, shard = free_name(docs.columns, "key"), free_name(docs.columns, "shard")
    # Rows that repeat a document are taken alike.
    plan = plan.select(F.struct("id", "text_key").alias(key), F.col("shards").alias(shard)).dropDuplicates([key])
    keyed = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("text_key")))
    copies = keyed.join(plan, key).withColumn(shard, F.explode(shard))
    places = copies.repartition(shard).sortWithinPartitions(shard, F.xxhash64(F.lit(SEED + 1), shard, key))
    return places.select(docs.columns)

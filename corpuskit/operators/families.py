"""Families of petitions linked by a shared title or a shared text.

Families are the connected components of a bipartite graph between petitions
and their non-empty texts. The texts themselves are compared once: each shared
text is then known by the smallest petition id that has it, so all later steps
move pairs of numbers. Components are found by min-label propagation: each
text takes the smallest family id among its petitions, then each petition
takes the smallest id among itself and its texts, and then the label of the
petition its id names (pointer jumping, which shortens long chains), until
nothing changes. Petitions that share no text stay out of these rounds.
Lineage is cut with a reliable checkpoint every few rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.sizing import checkpoint_root

CHECKPOINT_EVERY = 4


def shared_text_links(ranked: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``(id, text_id)`` for each petition and text that two or more petitions share.

    ``text_id`` is the smallest id with that text. A title and a text with the
    same ``text_id`` both belong to that petition, so they are linked anyway.
    """
    texts = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("text")) for c in columns])
    rows = ranked.select(id_col, F.explode(texts).alias("t")).where("t.text is not null and t.text != ''")
    # Equal texts meet by their SHA-256, which is shorter than most texts.
    rows = rows.select(id_col, F.col("t.kind").alias("kind"), F.unhex(F.sha2("t.text", 256)).alias("digest"))
    shared = rows.groupBy("kind", "digest").agg(F.min(id_col).alias("text_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(shared, ["kind", "digest"]).select(id_col, "text_id").distinct()


def petition_families(ranked: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """``(id, family_id, family_size)``: family_id is the smallest id of the component."""
    checkpoint_root(ranked.sparkSession)
    links = shared_text_links(ranked, id_col, columns).persist()
    family = links.select(id_col).distinct().withColumn("family_id", F.col(id_col))
    rounds, before = 0, None
    while True:
        per_text = links.join(family, id_col).groupBy("text_id").agg(F.min("family_id").alias("text_family"))
        offered = links.join(per_text, "text_id").groupBy(id_col).agg(F.min("text_family").alias("offer"))
        proposed = family.join(offered, id_col).select(
            id_col, F.col("family_id").alias("_old"), F.least("family_id", "offer").alias("_new")
        )
        # Pointer jumping: a family id is itself a petition id, whose own
        # label may already be smaller; taking it shortens long chains.
        parents = family.select(F.col(id_col).alias("_parent"), F.col("family_id").alias("_parent_family"))
        updated = proposed.join(parents, F.col("_new") == F.col("_parent"), "left").select(
            id_col,
            F.least("_new", F.coalesce("_parent_family", "_new")).alias("family_id"),
            (F.least("_new", F.coalesce("_parent_family", "_new")) < F.col("_old")).alias("_moved"),
        )
        rounds += 1
        updated = updated.checkpoint(eager=True) if rounds % CHECKPOINT_EVERY == 0 else updated.persist()
        moved = updated.where("_moved").count()
        if before is not None:
            before.unpersist()
        before, family = updated, updated.select(id_col, "family_id")
        if moved == 0:
            break
    links.unpersist()
    # A petition without links is a family of its own.
    family = ranked.select(id_col).join(family, id_col, "left").withColumn("family_id", F.coalesce("family_id", id_col))
    sizes = family.groupBy("family_id").agg(F.count(F.lit(1)).cast("bigint").alias("family_size"))
    return family.join(sizes, "family_id").select(id_col, F.col("family_id").cast("bigint"), "family_size")

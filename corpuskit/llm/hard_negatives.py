"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

The rows are dealt out in blocks, and each block is kept in a cover tree. One
more component gives all rows the same norm without changing a score, so that a
score depends on an angle alone, and the angle a node covers bounds the scores
of all rows below it. A search descends to the most promising node first, skips
nodes that lie outside the wanted window of scores or below the best rows found
so far, and computes the scores in the leaves exactly. Anchors visit all blocks
in parts; the best rows of each block are then ranked together.

Defined cases: rows without an id, a label or a vector, or with a NULL in it,
take no part; missing components at the end count as 0; rows that repeat an id
are candidates of their own, but none is its own positive; equal scores are
ordered by id; a positive without a negative in its window has no row. Scores
must fit 64 bits.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.text import stored

POSITIVES = 5
NEGATIVES = 10
# Scores of negatives, in hundredths of the positive's score.
WINDOW_PERCENT = 30, 90
BLOCK_ROWS = 8192
PART_ANCHORS = 8192
CHILDREN = 16
LEAF_ROWS = 512


class CoverTree:
    """Rows in nested nodes, each with a centre and the angle around it that covers all its rows.

    The centres of a node's children are picked farthest first, beginning with
    its own: they are further apart than the angles that they cover. There are
    more of them until these are half as wide as the node's, or CHILDREN.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        square = (vectors.astype("float64") ** 2).sum(axis=1)
        self.norm = float(np.sqrt(square.max(initial=0))) or 1.0
        added = np.sqrt(np.maximum(self.norm**2 - square, 0))
        points = np.column_stack([vectors, added]) / self.norm
        self.centres, self.angles, self.children, self.rows = [], [], [], []
        self._add(points, np.arange(len(ids)), 0)
        todo = [0]
        while todo:
            node = todo.pop()
            inside = self.rows[node]
            if len(inside) <= LEAF_ROWS or self.angles[node] < 1e-6:
                continue
            for rows, centre in self._split(points, inside, self.centres[node], self.angles[node]):
                self.children[node].append(len(self.rows))
                todo.append(len(self.rows))
                self._add(points, rows, centre)
            self.rows[node] = None
        exact = vectors.astype("float64") if self.norm < 2**52 else vectors
        self.of_leaf = {i: (ids[r], labels[r], exact[r]) for i, r in enumerate(self.rows) if r is not None}
        self.centres, self.angles = points[self.centres], np.array(self.angles)

    def _add(self, points: np.ndarray, rows: np.ndarray, centre: int) -> None:
        self.centres.append(centre)
        self.angles.append(float(np.arccos(np.clip((points[rows] @ points[centre]).min(), -1, 1))))
        self.rows.append(rows)
        self.children.append([])

    @staticmethod
    def _split(points: np.ndarray, rows: np.ndarray, centre: int, angle: float) -> Iterator[tuple[np.ndarray, int]]:
        own = points[rows]
        nearest, closeness = np.zeros(len(rows), "int64"), own @ points[centre]
        centres = [centre]
        while len(centres) < CHILDREN and closeness.min() < np.cos(angle / 2) or len(centres) == 1:
            centres.append(int(rows[closeness.argmin()]))
            close = own @ points[centres[-1]]
            nearest[close > closeness] = len(centres) - 1
            closeness = np.maximum(closeness, close)
        for i, c in enumerate(centres):
            if (nearest == i).any():
                yield rows[nearest == i], c


class Search:
    """The scores of a tree's rows for one vector; those of a leaf are computed once, when a search gets there."""

    def __init__(self, tree: CoverTree, vector: np.ndarray) -> None:
        self.tree, self.vector = tree, vector
        norm = float(np.sqrt((vector.astype("float64") ** 2).sum()))
        scale = norm * tree.norm
        # Floating point is exact for whole numbers of this size, and faster.
        self.is_small = scale < 2**52
        # The least and greatest score that a row of each node can have, with some room for rounding.
        angle = np.arccos(np.clip(tree.centres[:, :-1] @ vector / (norm or 1.0), -1, 1))
        self.least = (np.cos(np.minimum(angle + tree.angles, np.pi)) - 1e-6) * scale
        self.most = (np.cos(np.maximum(angle - tree.angles, 0)) + 1e-6) * scale
        self.scores: dict[int, np.ndarray] = {}

    def leaf_scores(self, node: int) -> np.ndarray:
        if node not in self.scores:
            vectors = self.tree.of_leaf[node][2]
            self.scores[node] = (vectors @ self.vector.astype("float64")).astype("int64") if self.is_small else vectors.astype("int64") @ self.vector
        return self.scores[node]

    def best(
        self, k: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray], low: float = -np.inf, high: float = np.inf
    ) -> list[tuple[int, int]]:
        """``(id, score)`` of the ``k`` best wanted rows with scores from ``low`` to ``high``, ties by id."""
        found_ids, found = np.zeros(0, "int64"), np.zeros(0, "int64")
        heap = [(-np.inf, 0)]
        while heap:
            most, node = heapq.heappop(heap)
            if len(found) == k and -most < found[-1]:
                break
            if node in self.tree.of_leaf:
                scores = self.leaf_scores(node)
                least = max(low, found[-1]) if len(found) == k else low
                inside = np.flatnonzero((scores >= least) & (scores <= high))
                ids, labels, _ = self.tree.of_leaf[node]
                inside = inside[wanted(ids[inside], labels[inside])]
                found_ids, found = np.append(found_ids, ids[inside]), np.append(found, scores[inside])
                order = np.lexsort((found_ids, -found))[:k]
                found_ids, found = found_ids[order], found[order]
            else:
                for child in self.tree.children[node]:
                    if self.most[child] >= low and self.least[child] <= high:
                        heapq.heappush(heap, (-self.most[child], child))
        return list(zip(found_ids.tolist(), found.tolist()))


def _vectors(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _answered(search: Callable[..., list[tuple]], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come sorted by block and part, candidates before anchors; ``search`` answers each anchor from its block's tree."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, tree = None, [], None
        for batch in batches:
            place = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
            found = []
            for start, stop in zip([0, *cuts], [*cuts, len(place)]):
                if start == stop:
                    continue
                block, part, is_anchor = place[start].tolist()
                rows = batch.slice(start, stop - start)
                if (block, part) != group:
                    group, waiting, tree = (block, part), [], None
                if not is_anchor:
                    waiting.append((rows.column(3).to_numpy(), rows.column(4).to_numpy(), _vectors(rows.column(5))))
                    continue
                if tree is None and waiting:
                    tree, waiting = CoverTree(*(np.concatenate(c) for c in zip(*waiting))), []
                if tree:
                    anchors = zip(rows.column(3).to_pylist(), rows.column(4).to_pylist(), _vectors(rows.column(5)), rows.column(6).to_pylist())
                    found += [row for anchor in anchors for row in search(tree, *anchor)]
            columns = list(zip(*found)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return answer


def _searched(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, search: Callable[..., list[tuple]], names: list[str]) -> DataFrame:
    """Every anchor in every block of rows."""

    def dealt(df: DataFrame, block: Column, part: Column, is_anchor: int, known: Column) -> DataFrame:
        place = df.select("*", block.alias("block")).select("*", part.alias("part"))
        return place.select("block", "part", F.lit(is_anchor).alias("is_anchor"), "id", "label", "vector", known.alias("known"))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    none = F.array().cast("array<struct<id:bigint,score:bigint>>")
    both = dealt(rows, one_of(blocks), each_of(parts), 0, none).union(dealt(anchors, each_of(blocks), one_of(parts), 1, F.col("known")))
    both = both.repartition(blocks * parts, "block", "part").sortWithinPartitions("block", "part", "is_anchor")
    return both.mapInArrow(_answered(search, names), ", ".join(f"{n} bigint" for n in names))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "id",
    label_col: str = "label",
    vector_col: str = "vector",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for vectors of whole numbers.

    Anchors are the rows for which ``is_anchor`` holds. Their positives are the
    best rows of the same label, and the negatives of each the best rows of
    other labels whose score lies in the window below the positive's.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = stored(rows.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"), "hard-negative-rows")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = max(size.width or 0, 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))))
    blocks, parts = max(1, ceil(size.rows / BLOCK_ROWS)), max(1, ceil(size.anchors / PART_ANCHORS))
    low, high = window_percent

    def positives_of(tree: CoverTree, anchor: int, label: int, vector: np.ndarray, _: list) -> list[tuple]:
        best = Search(tree, vector).best(positives, lambda ids, labels: (labels == label) & (ids != anchor))
        return [(anchor, i, score) for i, score in best]

    def negatives_of(tree: CoverTree, anchor: int, label: int, vector: np.ndarray, known: list) -> list[tuple]:
        search, found = Search(tree, vector), []
        for positive in known:
            p = positive["score"]
            best = search.best(negatives, lambda _, labels: labels != label, -(-low * p // 100), high * p // 100)
            found += [(anchor, positive["id"], p, i, score) for i, score in best]
        return found

    anchors = rows.where("is_anchor")
    known = F.array().cast("array<struct<id:bigint,score:bigint>>")
    near = _searched(rows, anchors.withColumn("known", known), blocks, parts, positives_of, ["anchor_id", "id", "score"])
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("known"))
    far = _searched(
        rows, anchors.join(near, "id"), blocks, parts, negatives_of, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

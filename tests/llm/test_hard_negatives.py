"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuskit.llm import hard_negatives
from corpuskit.llm.hard_negatives import CoverTree, Search

SCHEMA = "id long, label int, vector array<long>, score long, block string"


def plain_negatives(rows, every=10):
    rows = sorted((i, label, v) for i, label, v in rows if None not in (i, label, v) and None not in v)
    found = []
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows)
        for positive, p, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            window = [(n, i) for n, i, other in scored if other != label and 30 * -positive <= 100 * -n <= 90 * -positive]
            found += [(a, p, k + 1, i, -positive, -n) for k, (n, i) in enumerate(window[:10])]
    return sorted(found)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 20)


def test_matches_all_pairs(spark, small_blocks):
    dice = np.random.default_rng(1)
    vectors = dice.integers(-40, 40, (400, 6))
    vectors[100:180] = vectors[0]  # many equal vectors, so many ties
    rows = [(i, int(dice.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None, [1] * 6), (510, 1, None), (520, 1, [1, None, 1, 1, 1, 1]), (None, 1, [1] * 6), (530, 2, [0] * 6), (540, 1, [9, 9])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    got = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows)


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_nodes_bound_the_scores_below_them():
    dice = np.random.default_rng(2)
    vectors = np.concatenate([dice.integers(-90, 90, (3000, 5)), dice.integers(-5, 5, (1000, 5)), np.zeros((5, 5), int)])
    tree = CoverTree(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors)
    assert len(tree.of_leaf) > 8
    for vector in (vectors[0], vectors[3500], np.array([10**6, 0, 0, 0, -3])):
        search = Search(tree, vector)
        for node, (ids, _, _) in tree.of_leaf.items():
            scores = vectors[ids] @ vector
            assert (search.leaf_scores(node) == scores).all()
            assert search.least[node] <= scores.min() and scores.max() <= search.most[node]

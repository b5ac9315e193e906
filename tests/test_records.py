"""Latest versions, rejection, merging and gap-free ranking against brute force in Python."""

from __future__ import annotations

import datetime as dt
import random

from corpuskit.operators.records import (
    assign_rank_ids,
    latest_versions,
    merge_duplicates,
    rank_order,
    rank_petitions,
    split_rejected,
)
from corpuskit.sources.tables import RECORD_SCHEMA


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _w(v):
    return None if v == "<missing>" else {"_value": v}


def test_latest_version_per_record(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, _w("old"), _w("a"), 1, t0),
        (1, _w("new"), _w("a"), 5, t0 + dt.timedelta(days=1)),
        (1, _w("new"), _w("a"), 5, t0 + dt.timedelta(days=1)),  # a copy
        (2, _w(None), _w("b"), None, t0),
    ]
    got = {r["record_id"]: (r["label"]["_value"] if r["label"] else None, r["numberOfSignatures"]) for r in latest_versions(_records(spark, rows)).collect()}
    assert got == {1: ("new", 5), 2: (None, None)}


def test_rejection_reasons(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, _w("x"), _w("y"), 1, t0),
        (2, _w("<missing>"), _w("y"), 1, t0),
        (3, _w(None), _w("y"), 1, t0),
        (4, _w("x"), _w(None), 1, t0),
    ]
    accepted, rejected = split_rejected(_records(spark, rows), ["abstract", "label"])
    assert [r["record_id"] for r in accepted.collect()] == [1]
    assert {r["record_id"]: r["reason"] for r in rejected.collect()} == {2: "missing_label", 3: "null_label", 4: "null_abstract"}


def test_merge_sums_with_null_as_zero(spark):
    df = spark.createDataFrame([("a", "t", 3), ("a", "t", None), ("b", "t", None)], "abstract string, label string, numberOfSignatures bigint")
    got = {(r["abstract"], r["numberOfSignatures"], r["records"]) for r in merge_duplicates(df).collect()}
    assert got == {("a", 3, 2), ("b", 0, 1)}


def test_rank_ids_match_a_full_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["x", "y", "z", ""]) + str(rng.randint(0, 30)), rng.choice(["p", "q", ""]), rng.randint(0, 5)) for _ in range(600)]
    distinct = sorted(set(rows), key=lambda r: (-r[2], r[0], r[1]))
    df = spark.createDataFrame(list(set(rows)), "abstract string, label string, numberOfSignatures bigint").repartition(7)
    got = sorted((r["petition_id"], r["abstract"], r["label"], r["numberOfSignatures"]) for r in rank_petitions(df).collect())
    assert got == [(i, a, b, m) for i, (a, b, m) in enumerate(distinct)]


def test_rank_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "abstract string, label string, numberOfSignatures bigint")
    assert assign_rank_ids(df, rank_order()).count() == 0

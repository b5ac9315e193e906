"""The latest-version table: any split and order of deliveries, and which files a batch writes again."""

from __future__ import annotations

import datetime as dt
import random

from corpuskit.plans.batches import read_latest_table, upsert_latest
from corpuskit.sources.tables import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def _table(spark, path):
    return {r["record_id"]: (r["label"], r["numberOfSignatures"], r["retrieved_at"], r["versions"]) for r in read_latest_table(spark, path).collect()}


def test_any_split_gives_the_same_table(spark, tmp_path):
    dice = random.Random(4)
    # Made-up deliveries, many of them twice.
    rows = [(i, (f"t{day}",), None if i % 9 == 0 else ("a",), day, T0 + dt.timedelta(days=day)) for i in range(40) for day in dice.choices(range(6), k=4)]
    expected = {}
    for i, label, _, signatures, at in sorted(rows, key=lambda r: r[4]):
        seen = {r[4] for r in rows if r[0] == i}
        expected[i] = (label[0], signatures, at, len(seen))
    for n in range(2):
        dice.shuffle(rows)
        path = str(tmp_path / f"table-{n}")
        for start in range(0, len(rows), 60):
            upsert_latest(spark.createDataFrame(rows[start : start + 60], RECORD_SCHEMA), path)
        assert _table(spark, path) == expected
    upsert_latest(spark.createDataFrame(rows[:60], RECORD_SCHEMA), path)  # applied again, as after a stop
    assert _table(spark, path) == expected


def test_only_touched_buckets_are_written(spark, tmp_path):
    rows = [(i, ("t",), ("a",), 1, T0) for i in range(200)]
    path = tmp_path / "table"
    upsert_latest(spark.createDataFrame(rows, RECORD_SCHEMA), str(path))
    before = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    upsert_latest(spark.createDataFrame([(7, ("new",), ("a",), 2, T0 + dt.timedelta(days=1))], RECORD_SCHEMA), str(path))
    after = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    assert len({f.parent for f in before}) > 8
    assert len({f.parent for f in set(before.items()) ^ set(after.items()) for f in f[:1]}) == 1
    table = _table(spark, str(path))
    assert len(table) == 200 and table[7] == ("new", 2, T0 + dt.timedelta(days=1), 2)


def test_a_table_without_deliveries_is_empty(spark, tmp_path):
    assert read_latest_table(spark, str(tmp_path / "none")).count() == 0

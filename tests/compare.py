"""Helpers to compare a Spark result with a DuckDB reference result as a bag of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "petition_records", "petition_feed", "lemma_nouns", "lemma_exceptions", "stop_words",
    "saved_frequencies", "watch_words", "documents",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duck_bag(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    return bag(rel.select(*[f'"{c}"' for c in columns]).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark only: {only_a}\nreference only: {only_b}\nsizes {sum(a.values())} vs {sum(b.values())}"

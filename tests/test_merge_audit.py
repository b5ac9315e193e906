"""The merge audit on a small collection built here."""

from __future__ import annotations

import datetime as dt

from corpuskit.plans import queries as q
from corpuskit.sources.tables import RECORD_SCHEMA, table_path


def test_records_are_lemmatised_once(spark, tmp_path):
    folder, day = str(tmp_path), dt.datetime(2025, 5, 1)
    records = [(1, ("Tests",), ("a box",), 3, day), (2, ("test!",), ("a box",), 4, day), (3, ("other",), ("boxes",), 1, day), (4, None, ("a",), 9, day)]
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(table_path(folder, "petition_records"))
    spark.createDataFrame([("test",), ("box",)], "lemma string").write.parquet(table_path(folder, "lemma_nouns"))
    spark.createDataFrame([], "word string, lemma string, ord int").write.parquet(table_path(folder, "lemma_exceptions"))
    audit = q.merge_audit(spark, folder)
    # The texts were rewritten before: the audit itself only reads their digests.
    assert "ArrowEvalPython" not in audit._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in audit.collect()) == [(0, 2, [1, 2], 2), (1, 1, [3], 1)]

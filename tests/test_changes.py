"""The state of the petitions at two times, against separate runs over the deliveries of each."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpuskit.operators.lemmas import Lexicon, lemmatise_texts
from corpuskit.operators.records import extract_text, latest_versions
from corpuskit.operators.sizing import work_folder
from corpuskit.plans import changes
from corpuskit.plans import queries as q
from corpuskit.plans.etl import ranked_petitions
from corpuskit.sources import tables

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def states(request, spark, sf001, odd):
    """The folder, all records, the lexicon, and the petitions of both states by their texts."""
    folder = sf001 if request.param == "sf0.01" else odd
    records = tables.read_records(spark, folder)
    lexicon = Lexicon(tables.read_nouns(spark, folder), tables.read_exceptions(spark, folder))

    def petitions(rows):
        ranked = ranked_petitions(rows, lexicon).collect()
        return {(r["abstract"], r["label"]): (r["petition_id"], r["numberOfSignatures"]) for r in ranked}

    return folder, records, lexicon, petitions(records.where(F.col("retrieved_at") < F.lit(CUTOFF))), petitions(records)


def test_crosswalk_equals_two_runs(spark, states):
    folder, _, _, old, new = states
    none = (None, None)
    expected = {pair: (old.get(pair, none)[0], new.get(pair, none)[0], old.get(pair, none)[1], new.get(pair, none)[1]) for pair in old | new}
    got = q.petition_id_crosswalk(spark, folder).collect()
    assert len(got) == len(expected) and {(r["abstract"], r["label"]): tuple(r)[2:] for r in got} == expected
    assert sorted(r["old_id"] for r in got if r["old_id"] is not None) == list(range(len(old)))


def test_screening_equals_a_plain_lookup(spark, states):
    folder, records, lexicon, old, _ = states
    titles = Counter(label for _, label in old)
    known = {r[0] for r in records.where(F.col("retrieved_at") < F.lit(CUTOFF)).select("record_id").distinct().collect()}
    texts = lemmatise_texts(extract_text(latest_versions(records)), lexicon, ["abstract", "label"])
    expected = {}
    for r in texts.collect():
        if r["record_id"] in known or r["abstract"] is None or r["label"] is None:
            continue
        petition = old.get((r["abstract"], r["label"]), (None,))[0]
        others = titles[r["label"]] - (petition is not None)
        expected[r["record_id"]] = ("repeat" if petition is not None else "known_title" if others else "new", petition, others)
    got = q.screen_new_proposals(spark, folder).collect()
    assert len(got) == len(expected) and {r["record_id"]: tuple(r)[1:] for r in got} == expected
    assert expected


def test_screening_does_not_move_the_stored_petitions(spark):
    ranked = spark.range(1000).select(F.col("id").alias("petition_id"), F.col("id").cast("string").alias("abstract"), (F.col("id") % 7).cast("string").alias("label"))
    index = changes.PetitionIndex(ranked, work_folder(spark, "petition-index"), buckets=4)
    texts = ranked.select(F.col("petition_id").alias("record_id"), "abstract", "label")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        screened = index.screened(texts)
        plan = screened._jdf.queryExecution().executedPlan().toString()
        assert screened.where("outcome = 'repeat'").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    # Only the new records are exchanged, once for each of the two lookups.
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Bucketed: true") == 2


def test_shares_of_empty_tables(spark):
    full = spark.createDataFrame([("a", 3), ("b", 1)], "word string, frequency long")
    rows = sorted(map(tuple, changes.word_share_changes(full.limit(0), full).collect()))
    assert rows == [("a", 0, 3, None, 0.75, None), ("b", 0, 1, None, 0.25, None)]
    rows = sorted(map(tuple, changes.word_share_changes(full, full.where("word = 'b'")).collect()))
    assert rows == [("a", 3, 0, 0.75, 0.0, 0.0), ("b", 1, 1, 0.25, 1.0, 4.0)]


def test_crosswalk_reads_the_records_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("struct<_value:string>")
    def counted(text):
        reads.add(1)
        return (text,)

    rows = [(i, f"tests {i % 3}", i, dt.datetime(2025 + i % 2, 5, 1)) for i in range(12)]
    records = spark.createDataFrame(rows, "record_id long, text string, numberOfSignatures long, retrieved_at timestamp")
    records = records.select("record_id", counted("text").alias("label"), F.struct(F.col("text").alias("_value")).alias("abstract"), "numberOfSignatures", "retrieved_at")
    lexicon = Lexicon(spark.createDataFrame([("test",)], "lemma string"), spark.createDataFrame([], "word string, lemma string, ord int"))
    got = changes.petition_crosswalk(records, F.lit(CUTOFF), lexicon).collect()
    assert {r["label"] for r in got} == {"test 0", "test 1", "test 2"}
    assert reads.value == len(rows)

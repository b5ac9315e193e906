"""Monthly tables: the corpus job's outputs and the running word counts, month by month and after a stop."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from compare import spark_bag
from corpuskit.operators.lemmas import Lexicon
from corpuskit.plans import batches, refresh
from corpuskit.plans.etl import JobSettings, read_term_matrix, run_corpus_job
from corpuskit.sources.tables import RECORD_SCHEMA


def _record(record_id, month, day, label, abstract, signatures):
    wrap = lambda text: None if text is None else (text,)
    return record_id, wrap(label), wrap(abstract), signatures, dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)


# Made-up deliveries: new versions within and across months, copies, rejected records, no month 4.
ROWS = [
    _record(1, 1, 3, "Save the Parks!", "Keep parks green", 10),
    _record(2, 1, 4, "save the park", "keep park  green", 5),
    _record(3, 1, 5, "Fix roads", "Holes everywhere", None),
    _record(3, 1, 6, "Fix roads", "Holes everywhere", 7),
    _record(4, 1, 6, None, "no title", 7),
    _record(2, 2, 1, "Save the park", "Keep it green", 6),  # leaves its petition, which record 1 still supports
    _record(3, 2, 1, None, "Holes everywhere", 9),  # its petition disappears
    _record(4, 2, 2, "A title", "at last", 7),
    _record(1, 3, 1, "Save the Parks!", "Keep parks green", 12),
    _record(1, 3, 1, "Save the Parks!", "Keep parks green", 12),
    _record(3, 5, 1, "Fix roads", "Holes everywhere", 11),  # appears again
    _record(5, 5, 1, "", " !", 0),
    _record(6, 5, 31, "Save parks", "Keep parks green", 1),
]


@pytest.fixture(scope="module")
def records(spark):
    return lambda last_month, first_month=1: spark.createDataFrame([r for r in ROWS if first_month <= r[4].month <= last_month], RECORD_SCHEMA)


@pytest.fixture(scope="module")
def words(spark):
    lexicon = Lexicon(
        spark.createDataFrame([("park",), ("road",), ("hole",)], "lemma string"), spark.createDataFrame([], "word string, lemma string, ord int")
    )
    return spark.createDataFrame([("everywhere",)], "word string"), lexicon


def _outputs(spark, out, top_words):
    matrix = read_term_matrix(spark, f"{out}/term_matrix", top_words)
    summary = spark.read.option("header", True).csv(f"{out}/summary")
    return spark_bag(summary), spark_bag(spark.read.parquet(f"{out}/frequencies")), spark_bag(matrix)


def test_outputs_equal_a_full_run_after_each_month(spark, records, words, tmp_path):
    settings = JobSettings(min_letters=3, top_k=4)
    out, before = str(tmp_path / "kept"), set()
    for month in (1, 2, 3, 5):
        assert refresh.refresh_corpus(records(month), out, *words, settings) == [202400 + month]
        full = run_corpus_job(spark, records(month), str(tmp_path / f"full-{month}"), *words, settings)
        assert _outputs(spark, out, full.top_words) == _outputs(spark, str(tmp_path / f"full-{month}"), full.top_words)
        pairs = {(r["abstract"], r["label"]) for r in full.ranked.collect()}
        signatures = sum(r["numberOfSignatures"] for r in full.ranked.collect())
        tokens = [r["frequency"] for r in full.frequencies.collect()]
        state = {r["batch_month"]: tuple(r)[1:] for r in refresh.month_states(spark, out).collect()}[f"2024-{month:02}"]
        assert state == (len(pairs), signatures, len(tokens), sum(tokens), len(pairs - before), len(before - pairs))
        before = pairs
    assert refresh.refresh_corpus(records(5), out, *words, settings) == []
    with pytest.raises(ValueError):
        late = records(5).union(spark.createDataFrame([_record(9, 4, 1, "x", "y", 1)], RECORD_SCHEMA))
        refresh.refresh_corpus(late, out, *words, settings)


def test_a_stopped_refresh_goes_on_where_it_was(spark, records, words, tmp_path, monkeypatch):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    assert refresh.refresh_corpus(records(5), whole, *words) == [202401, 202402, 202403, 202405]

    def stop_in_march(state, path, month):
        if month == 202403:
            raise KeyboardInterrupt
        write_batch(state, path, month)

    write_batch = refresh.write_batch
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(refresh, "write_batch", stop_in_march)
        refresh.refresh_corpus(records(5), stopped, *words)
    assert refresh.refresh_corpus(records(5), stopped, *words) == [202403, 202405]
    assert spark_bag(refresh.month_states(spark, stopped)) == spark_bag(refresh.month_states(spark, whole))
    for name in ("summary", "frequencies", "term_matrix"):
        read = spark.read.parquet if name == "frequencies" else spark.read.csv
        assert spark_bag(read(f"{stopped}/{name}")) == spark_bag(read(f"{whole}/{name}"))


def test_a_month_takes_numbers_only(spark):
    """Texts are grouped once for all months; the state after one is a filter on numbers."""
    rows = [("a b", "c", 1, 5, 202401), ("a b", "c", -1, -5, 202403), ("b b", "d", 1, 2, 202402)]
    changes = spark.createDataFrame(rows, "abstract string, label string, support long, signatures long, batch_id int")
    histories = refresh.petition_histories(changes, ["b", "d"], ["abstract", "label"])
    assert not {"abstract", "label"} & set(histories.columns)
    columns = "place", "abstract_length", "counts", "n"
    after = {m: refresh.petitions_after(histories, m, "n").select(*columns).collect() for m in (202401, 202402, 202403)}
    first, second = (0, 2, (1, 0), 5), (1, 2, (2, 1), 2)
    after = {m: {(p, length, tuple(counts), n) for p, length, counts, n in found} for m, found in after.items()}
    assert after == {202401: {first}, 202402: {first, second}, 202403: {second}}


def test_each_month_is_counted_once(spark, records, tmp_path, monkeypatch):
    path = str(tmp_path / "months")
    write_batch, written = batches.write_batch, []

    def stop_after_one(counts, table, month):
        if written:
            raise KeyboardInterrupt
        written.append(month)
        write_batch(counts, table, month)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(batches, "write_batch", stop_after_one)
        batches.add_months(records(3), None, path)
    (tmp_path / "months" / "batch_id=202402").mkdir()  # a folder that the stop left without its end mark
    assert batches.add_months(records(3), None, path) == [202402, 202403]
    assert batches.add_months(records(5), None, path) == [202405]
    green = {(r["batch_month"], r["n"]) for r in batches.load_increments(spark, path).collect() if r["word"] == "green"}
    assert green == {("2024-01", 2), ("2024-02", 1), ("2024-03", 1), ("2024-05", 1)}
    running = {r["word"]: r["frequency"] for r in batches.running_table(spark, path, "2024-02").collect()}
    assert running["green"] == 3 and running["title"] == 1
    expected = Counter()
    for r in batches.load_increments(spark, path).collect():
        expected[r["word"]] += r["n"]
    assert {r["word"]: r["frequency"] for r in batches.running_table(spark, path, "2024-12").collect()} == expected

"""The whole job: artefacts written, and a rerun over a stopped run's leftovers equals a clean run."""

from __future__ import annotations

import os

import pytest

from compare import spark_bag
from corpuskit.operators.lemmas import Lexicon
from corpuskit.plans.etl import FREQUENCIES, REJECTED, SUMMARY, TERM_MATRIX, JobSettings, read_term_matrix, run_corpus_job
from corpuskit.sources import tables


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _run(spark, folder, out):
    return run_corpus_job(
        spark,
        tables.read_records(spark, folder),
        out,
        tables.read_stop_words(spark, folder),
        Lexicon(tables.read_nouns(spark, folder), tables.read_exceptions(spark, folder)),
        JobSettings(),
    )


def _artefacts(spark, result):
    matrix = read_term_matrix(spark, result.paths[TERM_MATRIX], result.top_words)
    rejected = spark.read.parquet(result.paths[REJECTED])
    return {
        SUMMARY: spark_bag(result.summary),
        FREQUENCIES: spark_bag(result.frequencies),
        TERM_MATRIX: spark_bag(matrix),
        REJECTED: spark_bag(rejected.select("record_id", "reason")),
        "words": tuple(result.top_words),
    }


def _files(out):
    listing = set()
    for root, _, names in os.walk(out):
        for n in names:
            if not n.startswith(".") and not n.startswith("part-"):
                listing.add(os.path.relpath(os.path.join(root, n), out))
        listing.add(os.path.relpath(root, out))
    return listing


def test_summary_ids_are_gap_free_and_ordered(spark, small, tmp_path):
    result = _run(spark, small, str(tmp_path / "out"))
    rows = result.summary.collect()
    assert [r["petition_id"] for r in rows] == list(range(len(rows)))  # part files are in id order
    sigs = [r["numberOfSignatures"] for r in rows]
    assert sigs == sorted(sigs, reverse=True)
    assert len(result.top_words) <= 20


def test_rerun_over_leftovers_equals_a_clean_run(spark, small, tmp_path):
    clean = _artefacts(spark, _run(spark, small, str(tmp_path / "clean")))
    out = str(tmp_path / "stopped")
    _run(spark, small, out)
    # Leftovers of a stop during writes (made up for the test): a duplicate
    # part file, a half-written task folder and a partial file.
    summary_dir = os.path.join(out, SUMMARY)
    first = sorted(f for f in os.listdir(summary_dir) if f.startswith("part-"))[0]
    with open(os.path.join(summary_dir, first), "rb") as src, open(os.path.join(summary_dir, "part-99999-copy.csv"), "wb") as dst:
        dst.write(src.read())
    os.makedirs(os.path.join(out, TERM_MATRIX, "_temporary", "0"), exist_ok=True)
    with open(os.path.join(out, TERM_MATRIX, "_temporary", "0", "part-00000.csv"), "w") as f:
        f.write("petition_id\n1")
    with open(os.path.join(out, FREQUENCIES, "part-00000-partial.parquet"), "wb") as f:
        f.write(b"PAR1")
    first_rerun = _run(spark, small, out)
    assert _artefacts(spark, first_rerun) == clean
    assert not any("_temporary" in p for p in _files(out))
    assert not any("copy" in f or "partial" in f for _, _, fs in os.walk(out) for f in fs)
    before = _files(out)
    assert _artefacts(spark, _run(spark, small, out)) == clean
    assert _files(out) == before

"""Approximate queries within their stated error of the exact answers on the same collection."""

from __future__ import annotations

import pytest

from corpuskit.operators.sketches import count_min_sketch, frequent_items, sketch_estimates
from corpuskit.plans import queries as q

COLLECTIONS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def exact(spark, sf001, odd):
    out = {}
    for name, folder in (("sf0.01", sf001), ("odd", odd)):
        freq = {r["word"]: r["frequency"] for r in q.corpus_frequency_table(spark, folder).collect()}
        summary = q.corpus_job_summary(spark, folder).collect()
        out[name] = {"folder": folder, "freq": freq, "summary": summary}
    return out


@pytest.mark.parametrize("collection", COLLECTIONS)
def test_top_words_within_bounds(spark, exact, collection):
    e = exact[collection]
    n = sum(e["freq"].values())
    true_top = [r["frequency"] for r in q.top_words(spark, e["folder"]).orderBy("word_rank").collect()]
    got = q.approx_top_words(spark, e["folder"]).collect()
    assert len(got) == len(true_top)
    if not true_top:
        return
    kth = true_top[-1]
    for r in got:
        assert abs(r["estimate"] - e["freq"][r["word"]]) <= 0.001 * n
        assert e["freq"][r["word"]] >= kth - 0.002 * n


@pytest.mark.parametrize("collection", COLLECTIONS)
def test_distinct_estimates_within_two_percent(spark, exact, collection):
    e = exact[collection]
    words = q.approx_vocabulary_size(spark, e["folder"]).first()["words_estimate"]
    texts = q.approx_distinct_texts(spark, e["folder"]).first()["petitions_estimate"]
    assert abs(words - len(e["freq"])) <= 0.02 * len(e["freq"])
    assert abs(texts - len(e["summary"])) <= 0.02 * len(e["summary"])


def _bracketed(values, v, q_, tol):
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return below - tol * n <= q_ * n <= at_most + tol * n


@pytest.mark.parametrize("collection", COLLECTIONS)
def test_quantiles_within_rank_error(spark, exact, collection):
    e = exact[collection]
    if not e["summary"]:
        return
    lengths = {"abstract": [r["abstract_length"] for r in e["summary"]], "label": [r["label_length"] for r in e["summary"]]}
    for r in q.approx_length_quantiles(spark, e["folder"]).collect():
        assert r["quantile_value"] in lengths[r["text_column"]]
        assert _bracketed(lengths[r["text_column"]], r["quantile_value"], r["q"], 0.01)
    sigs = [r["numberOfSignatures"] for r in e["summary"]]
    for r in q.approx_signature_quantiles(spark, e["folder"]).collect():
        assert r["quantile_value"] in sigs
        assert _bracketed(sigs, r["quantile_value"], r["q"], 0.001)


@pytest.mark.parametrize("collection", COLLECTIONS)
def test_watch_word_estimates_never_below_truth(spark, exact, collection):
    e = exact[collection]
    n = sum(e["freq"].values())
    for r in q.approx_watch_word_counts(spark, e["folder"]).collect():
        true = e["freq"].get(r["word"], 0)
        assert true <= r["estimate"] <= true + 0.001 * n


def test_sketches_on_a_skewed_stream(spark):
    # One word holds a third of all occurrences, many others are rare.
    words = ["hot"] * 3000 + [f"w{i % 2000}" for i in range(6000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    summary = {r["word"]: r["estimate"] for r in frequent_items(df, top=1, tracked=256).collect()}
    assert abs(summary["hot"] - 3000) <= 3.5 / 256 * len(words)
    sketch = count_min_sketch(df, depth=5, width=1024)
    probes = spark.createDataFrame([("hot",), ("w1",), ("absent",)], "word string")
    est = {r["word"]: r["estimate"] for r in sketch_estimates(probes, sketch, depth=5, width=1024).collect()}
    assert est["hot"] >= 3000 and est["w1"] >= 3 and est["absent"] >= 0

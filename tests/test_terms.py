"""Word counts and top-k selection on small tables built here, ties and edge cases included."""

from __future__ import annotations

import re

import pytest

from corpuskit.operators import terms
from corpuskit.operators.terms import (
    add_frequencies,
    frequency_lookup,
    record_term_counts,
    target_counts_long,
    target_counts_wide,
    top_k_per_group,
    top_k_words,
    word_frequency,
)


def _freq(spark, pairs):
    return spark.createDataFrame(pairs, "word string, frequency bigint")


def test_ties_go_to_the_later_word(spark):
    freq = _freq(spark, [("alpha", 5), ("bravo", 5), ("charlie", 5), ("delta", 9)])
    got = [(r["word_rank"], r["word"]) for r in top_k_words(freq, 2, 5).collect()]
    assert got == [(1, "delta"), (2, "charlie")]


def test_length_and_stop_words(spark):
    freq = _freq(spark, [("tiny", 100), ("about", 50), ("12345", 7), ("Words", 3)])
    stops = spark.createDataFrame([("about",)], "word string")
    got = [r["word"] for r in top_k_words(freq, 10, 5, stops).orderBy("word_rank").collect()]
    assert got == ["12345", "Words"]  # digits count as characters; the stop match is exact


def test_fewer_eligible_words_give_fewer_rows(spark):
    assert top_k_words(_freq(spark, [("hello", 1)]), 20, 5).count() == 1
    assert top_k_words(_freq(spark, [("hello", 1)]), 0, 5).count() == 0


def test_negative_arguments_are_refused(spark):
    with pytest.raises(ValueError):
        top_k_words(_freq(spark, []), -1, 5)


def test_word_frequency_counts_every_row_and_column(spark):
    df = spark.createDataFrame([("a b a", "b"), ("a", None), ("", "c")], "abstract string, label string")
    got = {r["word"]: r["frequency"] for r in word_frequency(df, ["abstract", "label"]).collect()}
    assert got == {"a": 3, "b": 2, "c": 1}


def test_add_and_lookup(spark):
    total = add_frequencies(_freq(spark, [("a", 1), ("b", 2)]), _freq(spark, [("b", 3), ("c", 4)]))
    assert {r["word"]: r["frequency"] for r in total.collect()} == {"a": 1, "b": 5, "c": 4}
    words = spark.createDataFrame([("b",), ("zz",)], "word string")
    assert {r["word"]: r["frequency"] for r in frequency_lookup(words, total).collect()} == {"b": 5, "zz": 0}


def test_term_counts_long_wide_and_sparse(spark):
    df = spark.createDataFrame([(0, "x y x", "y"), (1, "z", None)], "id long, abstract string, label string")
    cols = ["abstract", "label"]
    wide = {r["id"]: (r["x"], r["y"]) for r in target_counts_wide(df, ["x", "y", "x"], cols, "id").collect()}
    assert wide == {0: (2, 2), 1: (0, 0)}
    long = {(r["id"], r["word"]): r["n"] for r in target_counts_long(df, [(1, "x"), (2, "q")], cols, "id").collect()}
    assert long == {(0, "x"): 2, (0, "q"): 0, (1, "x"): 0, (1, "q"): 0}
    sparse = {(r["id"], r["word"]): r["n"] for r in record_term_counts(df, cols, "id").collect()}
    assert sparse == {(0, "x"): 2, (0, "y"): 2, (1, "z"): 1}


def test_top_k_per_group(spark):
    freq = spark.createDataFrame(
        [("t", "apple", 3), ("t", "berry", 3), ("u", "apple", 1)], "g string, word string, frequency bigint"
    )
    got = {(r["g"], r["word_rank"], r["word"]) for r in top_k_per_group(freq, "g", 1, 5).collect()}
    assert got == {("t", 1, "berry"), ("u", 1, "apple")}


def test_top_words_rejects_bad_arguments_before_reading():
    import pytest

    from corpuskit.plans.queries import top_words

    for arguments in ((None, 5), (-1, 5), (20, None), (20, -1)):
        with pytest.raises(ValueError):
            top_words(None, "no such folder", *arguments)


def test_words_are_counted_within_their_rows(spark):
    df = spark.createDataFrame([(1, "b a b", "a b"), (2, "", None), (3, None, "c")], "id int, x string, y string")
    counted = terms.row_term_counts(df, ["x", "y"], "id")
    assert {tuple(r) for r in counted.collect()} == {(1, "a", 2), (1, "b", 3), (3, "c", 1)}
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()


def test_keyword_tasks_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(terms, "KEYWORD_TASK_ROWS", 10)
    df = spark.createDataFrame([(i, f"shared word{i}") for i in range(200)], "id long, text string")
    found = terms.record_keywords(df, ["text"], "id", top=1)
    assert re.search(r"hashpartitioning\(id#\d+L, 20\)", found._jdf.queryExecution().executedPlan().toString())
    assert {(r["id"], r["word"]) for r in found.collect()} == {(i, f"word{i}") for i in range(200)}

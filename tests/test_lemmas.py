"""The noun lemmatiser on a small lexicon built here, case by case from the rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuskit.operators.lemmas import Lexicon, apply_lemmas, changed_words, lemmatise_texts, lemmatise_words

NOUNS = ["test", "box", "boxe", "glass", "mouse", "new", "news", "b", "wa", "man", "lady", "knife", "church"]
EXCEPTIONS = [("mice", "mouse", 1), ("geese", "goose", 1)]


@pytest.fixture(scope="module")
def lexicon(spark):
    nouns = spark.createDataFrame([(n,) for n in NOUNS], "lemma string")
    exc = spark.createDataFrame(EXCEPTIONS, "word string, lemma string, ord int")
    return Lexicon(nouns, exc)


def _lemmas(spark, lexicon, words):
    vocab = spark.createDataFrame([(w,) for w in words], "word string")
    return {r["word"]: r["lemma"] for r in lemmatise_words(vocab, lexicon).collect()}


@pytest.mark.parametrize(
    "word,lemma",
    [
        ("tests", "test"),  # plain plural
        ("boxes", "box"),  # two nouns in round 1: the shorter wins
        ("glasses", "glass"),  # "ses" -> "s"
        ("mice", "mouse"),  # irregular form
        ("geese", "geese"),  # irregular form whose base is no known noun
        ("news", "new"),  # the word is a noun, but a shorter noun shares its round
        ("bss", "b"),  # no noun in round 1, found in round 2
        ("was", "wa"),
        ("men", "man"),
        ("ladies", "lady"),
        ("knives", "knives"),  # "ves" -> "f" gives "knif"; only an irregular entry would reach "knife"
        ("churches", "church"),
        ("data", "data"),  # no rule applies
        ("cats", "cats"),  # no candidate is a noun
        ("s", "s"),
    ],
)
def test_word_lemmas(spark, lexicon, word, lemma):
    assert _lemmas(spark, lexicon, [word])[word] == lemma


def test_changed_words_lists_only_changes(spark, lexicon):
    vocab = spark.createDataFrame([("tests",), ("data",), ("mice",)], "word string")
    got = {(r["word"], r["lemma"]) for r in changed_words(vocab, lexicon).collect()}
    assert got == {("tests", "test"), ("mice", "mouse")}


def test_texts_rewritten_token_by_token(spark, lexicon):
    df = spark.createDataFrame(
        [("tests and boxes", "mice"), ("", None), (None, "data tests")], "abstract string, label string"
    )
    out = lemmatise_texts(df, lexicon, ["abstract", "label"]).collect()
    got = {(r["abstract"], r["label"]) for r in out}
    assert got == {("test and box", "mouse"), ("", None), (None, "data test")}


def test_apply_lemmas_without_changes_keeps_texts(spark):
    df = spark.createDataFrame([("a b", "c")], "abstract string, label string")
    changes = spark.createDataFrame([], "word string, lemma string")
    assert apply_lemmas(df, changes, ["abstract", "label"]).collect()[0].asDict() == {"abstract": "a b", "label": "c"}


def test_texts_stay_where_they_are_unless_too_many_words_change(spark):
    df = spark.createDataFrame([("tests and boxes", "mice"), ("", None), ("data", "tests")], "abstract string, label string")
    changes = spark.createDataFrame([("tests", "test"), ("boxes", "box"), ("mice", "mouse")], "word string, lemma string")
    sent, joined = (apply_lemmas(df, changes, ["abstract", "label"], most) for most in (3, 2))
    assert "Exchange" not in sent._jdf.queryExecution().executedPlan().toString()
    expected = {("test and box", "mouse"), ("", None), ("data", "test")}
    assert {tuple(r) for r in sent.collect()} == {tuple(r) for r in joined.collect()} == expected


def test_changed_words_read_the_vocabulary_once(spark, lexicon):
    vocab = spark.range(3).select(F.concat(F.lit("test"), F.repeat(F.lit("s"), F.col("id").cast("int"))).alias("word"))
    changed = changed_words(vocab, lexicon)
    assert changed._jdf.queryExecution().executedPlan().toString().count("Range (") == 1
    assert {tuple(r) for r in changed.collect()} == {("tests", "test"), ("testss", "test")}

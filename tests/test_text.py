"""Column expressions for cleaning, tokenising and measuring text, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpuskit.functions.text import clean_text, count_token, non_ascii_chars, token_count, tokens, word_count


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


def test_clean_deletes_rather_than_replaces(spark):
    assert _one(spark, clean_text, "Re-open the Café's\tdoors!") == "reopen the cafs\tdoors".replace("\t", "")
    assert _one(spark, clean_text, "  Two   spaces  ") == "two spaces"
    assert _one(spark, clean_text, "line\nbreak") == "linebreak"
    assert _one(spark, clean_text, "Año 2024") == "ao 2024"


def test_clean_keeps_null_and_empty(spark):
    assert _one(spark, clean_text, None) is None
    assert _one(spark, clean_text, "") == ""
    assert _one(spark, clean_text, "!!!") == ""


def test_letters_only_variant_drops_digits(spark):
    assert _one(spark, lambda c: clean_text(c, keep_digits=False), "Room 101 open") == "room open"


def test_tokens_skip_empty_pieces(spark):
    assert _one(spark, tokens, "a  b ") == ["a", "b"]
    assert _one(spark, tokens, "") == []
    assert _one(spark, token_count, "one two three") == 3


def test_word_count_splits_at_every_space(spark):
    assert _one(spark, word_count, "") == 1
    assert _one(spark, word_count, " a  b ") == 5
    assert _one(spark, word_count, "a b") == 2
    assert _one(spark, word_count, None) is None


def test_count_token_matches_whole_tokens(spark):
    df = spark.createDataFrame([("cat cats cat scat",)], "t string")
    row = df.select(count_token(tokens("t"), "cat").alias("n")).first()
    assert row["n"] == 2


def test_non_ascii_chars(spark):
    assert _one(spark, non_ascii_chars, "naïve café ☕") == 3
    assert _one(spark, non_ascii_chars, "plain") == 0


def _clean_in_python(text: str, keep_digits: bool = True) -> str:
    import re

    kept = re.sub(r"[^a-z0-9 ]" if keep_digits else r"[^a-z ]", "", text.lower())
    return re.sub(" +", " ", kept).strip(" ")


def test_clean_matches_brute_force_on_random_text(spark):
    import random

    rng = random.Random(11)
    # Letters whose lower-case form is ASCII (Kelvin sign, dotted capital I), other scripts, controls.
    alphabet = list("abcXYZ 09  -'\t\n.,!") + ["K", "İ", "é", "ß", "Ω", "中", " ", " ", "😀"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", clean_text("t").alias("a"), clean_text("t", keep_digits=False).alias("l")).collect()
    for r in out:
        assert r["a"] == _clean_in_python(r["t"]), repr(r["t"])
        assert r["l"] == _clean_in_python(r["t"], keep_digits=False), repr(r["t"])


def test_only_texts_beyond_ascii_need_the_pattern(spark):
    every = "".join(map(chr, range(128)))
    df = spark.createDataFrame([(every,), (every + "é",)], "t string")
    assert {r[0] for r in df.select(clean_text("t")).collect()} == {_clean_in_python(every)}
    plan = df.select(clean_text("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" in plan and plan.index("CASE WHEN") < plan.index("[^a-z0-9 ]")


def test_lengths_of_null_are_null_in_either_mode(spark):
    from corpuskit.functions.text import token_count, word_count

    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            row = spark.sql("select cast(null as string) t").select(word_count("t"), token_count("t")).first()
            assert tuple(row) == (None, None)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_count_token_calls_no_function_for_each_token(spark):
    df = spark.createDataFrame([("cat cats cat", "cat"), ("", "cat"), ("cat", None)], "t string, w string")
    counted = df.select(count_token(tokens("t"), "cat").alias("n"), count_token(tokens("t"), F.col("w")).alias("of_column"))
    assert [tuple(r) for r in counted.collect()] == [(2, 2), (0, 0), (1, 0)]
    assert "lambda" not in counted._jdf.queryExecution().executedPlan().toString()

"""Quality rules: word statistics and a log-likelihood ratio of hashed word n-grams.

Word n-grams (single words by default) are hashed to buckets. One count of the
buckets over all documents and one over trusted documents give two multinomial
models; a document's score is the mean log ratio of its n-grams, so long and
short texts compare. Documents under a fixed score, very short ones and ones
that mostly repeat themselves are rejected.

Defined cases: a NULL text has no words; documents without words are rejected;
without any trusted document every ratio is 0 and only the word rules decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.text import SPACE_CHARS, free_name, let, text_or_empty, word_ngrams, words_of

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; the defaults suit web text of mixed quality."""

    min_words: int = 50
    max_repeated_percent: int = 50
    ngram_words: int = 1
    buckets: int = 65_536  # at most this many
    # Counts added to each bucket of both models: rare n-grams say little.
    prior_count: float = 10.0
    min_score: float = -0.15


def ngram_buckets(words: Column, rules: QualityRules) -> Column:
    """Bucket number of each word n-gram."""
    grams = word_ngrams(words, rules.ngram_words)
    return F.transform(grams, lambda h: F.pmod(h, F.lit(rules.buckets)).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, rules: QualityRules) -> list[float]:
    """For each bucket, the log of its share in trusted documents over its share in all.

    ``trusted`` has the ids of trusted documents. The result has
    ``rules.buckets`` numbers whatever the size of the collection.
    """
    # Texts travel to their labels as two bytes for each n-gram. The labels grow
    # with the collection, so neither side is sent to all tasks.
    half = F.lit(rules.buckets // 2)
    buckets = let(words_of(text_or_empty(text_col)), lambda w: F.transform(ngram_buckets(w, rules), lambda b: (b - half).cast("smallint")))
    marked = docs.select(F.col(id_col).alias("id"), buckets.alias("buckets")).join(
        trusted.select(F.col(id_col).alias("id")).distinct().withColumn("trusted", F.lit(1)).hint("merge"), "id", "left"
    )
    counts = (
        marked.select("trusted", F.explode("buckets").alias("bucket"))
        .select("trusted", (F.col("bucket") + half).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("target"))
        .collect()
    )
    raw, target = sum(c.raw for c in counts), sum(c.target for c in counts)
    ratios = [0.0] * rules.buckets
    for c in counts if target else []:
        expected = c.raw * target / raw
        ratios[c.bucket] = math.log((c.target + rules.prior_count) / (expected + rules.prior_count))
    return ratios


def ratio_score(words: Column, ratios: list[float], rules: QualityRules) -> Column:
    """Mean log ratio over the n-grams of a text; NULL without words."""
    # One literal array: every task gets it once with its plan.
    table = F.split(F.lit(" ".join(f"{r:.3g}" for r in ratios)), " ").cast("array<double>")
    grams = word_ngrams(words, rules.ngram_words)
    total = F.aggregate(grams, F.lit(0.0), lambda s, h: s + F.get(table, F.pmod(h, F.lit(rules.buckets)).cast("int")))
    return total / F.nullif(F.greatest(F.size(words) - (rules.ngram_words - 1), F.sign(F.size(words)).cast("int")), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found more than once in the text.

    Each window is one number: its hash in the upper bits, its place in the
    lower ones (as many as the text's length needs). Sorting these brings equal
    windows together. At 10,000 words 50 bits of hash remain.
    """

    def count(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        unit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)
        placed = let(unit, lambda u: F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, u) + i)))
        return let(unit, lambda u: let(let(placed, lambda p: _repeated_places(p, u)), _covered))

    def unless_distinct(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(count(hashes))

    return F.when(F.size(words) < 3, 0).otherwise(let(word_ngrams(words, 3), unless_distinct)).cast("bigint")


def _repeated_places(placed: Column, unit: Column) -> Column:
    """Ascending places of the windows that have an equal neighbour in the sorted array."""

    def found_again(w: Column, j: Column) -> Column:
        key = w - F.pmod(w, unit)
        before, after = F.get(placed, j - 1), F.get(placed, j + 1)
        return key.eqNullSafe(before - F.pmod(before, unit)) | key.eqNullSafe(after - F.pmod(after, unit))

    return F.sort_array(F.transform(F.filter(placed, found_again), lambda w: F.pmod(w, unit)))


def _covered(places: Column) -> Column:
    """Number of words in windows of three words that start at the given places."""
    new = F.transform(places, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - p, F.lit(3))))
    return F.aggregate(new, F.lit(0).cast("bigint"), lambda total, n: total + n)


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def judged(docs: DataFrame, ratios: list[float], text_col: str, column: str, rules: QualityRules) -> DataFrame:
    """Add a struct ``column`` with the statistics, the score and the verdict of each document."""
    text = text_or_empty(text_col)
    symbols = F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint")
    of_words = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
            ratio_score(w, ratios, rules).alias("score"),
        ),
    )
    found = F.col(column)
    base_failed = (found["n_words"] < rules.min_words) | (
        100 * found["n_repeat_words"] > rules.max_repeated_percent * found["n_words"]
    )
    added = docs.withColumn(column, of_words)
    added = added.withColumn(
        column,
        F.struct(
            *[found[f].alias(f) for f in ("n_words", "word_chars", "n_repeat_words", "score")],
            symbols.alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            base_failed.alias("base_failed"),
        ),
    )
    kept = ~found["base_failed"] & (F.coalesce(found["score"], F.lit(0.0)) >= rules.min_score)
    return added.withColumn(column, found.withField("kept", kept))


def quality(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    column: str = "quality",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``column`` of statistics, score and verdict.

    The column's name gets underscores where ``docs`` already has it.
    """
    column = free_name(docs.columns, column)
    return judged(docs, log_ratios(docs, trusted, id_col, text_col, rules), text_col, column, rules)


def keep_good(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    column = free_name(docs.columns, "quality")
    return quality(docs, trusted, id_col, text_col, column).where(F.col(column)["kept"]).drop(column)

"""Noun lemmatisation as a Spark job over the distinct vocabulary.

The lexicon is data: a table of known nouns ``(lemma)`` and a table of
irregular forms ``(word, lemma, ord)``. A word's lemma follows the noun rule of
the WordNet morphology:

1. A word listed among the irregular forms has as candidates itself, then its
   listed base forms by ``ord``, and nothing else.
2. Any other word has as round-1 candidates itself, then the result of each
   suffix rule that ends it, in rule order. While no candidate of the last
   round is a known noun, the next round applies every rule, in order, to each
   rule result of the last round, until a noun appears or no rule applies.
3. The lemma is the shortest noun of the deciding round, the earliest on ties,
   or the word itself when there is none.

Candidates of all rounds are generated with higher-order functions, joined to
the nouns and reduced with ``min_by`` on (round, length, place). Only words
that end in ``s`` or ``men`` or are irregular forms can change, so the rest of
the vocabulary never enters the candidate join.

Rewriting texts uses the changed words only, which every task gets as one map,
so that no text moves. Where they are too many for that, each text gets a small
map of its own changed words, built by a join on the word. These maps are keyed
by a 64-bit hash of the texts; two texts sharing a hash would only share map
entries, which are the same global word-to-lemma function, so a collision
cannot change a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions.text import tokens
from corpuskit.operators.sizing import broadcast_if_small

# Noun suffix rules of the WordNet morphology, as (ending, replacement), in the order they apply.
NOUN_SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]

# More changed words than this are joined by shuffle rather than sent to every task.
CHANGED_WORDS_BROADCAST_LIMIT = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """Noun lexicon: ``nouns(lemma)`` and ``exceptions(word, lemma, ord)``."""

    nouns: DataFrame
    exceptions: DataFrame


def _rules() -> Column:
    return F.array(*[F.struct(F.lit(old).alias("old"), F.lit(new).alias("new")) for old, new in NOUN_SUFFIX_RULES])


def _apply_rules(forms: Column) -> Column:
    """Every rule result of every form, forms in order and rules in order within a form."""
    rules = _rules()

    def per_form(form: Column) -> Column:
        results = F.transform(
            rules,
            lambda r: F.when(
                form.endswith(r["old"]),
                F.concat(F.left(form, F.length(form) - F.length(r["old"])), r["new"]),
            ),
        )
        return F.filter(results, lambda x: x.isNotNull())

    return F.flatten(F.transform(forms, per_form))


def rule_candidates(word: Column) -> Column:
    """All candidates of all rounds as ``array<struct<round, place, form>>``.

    Round 1 is the word (place 0) and its rule results (places 1..). Later
    rounds hold the rule results of the previous round's rule results. Every
    round that continues removes one trailing ``s``, so the number of rounds is
    at most the number of ``s`` letters plus one.
    """
    first = _apply_rules(F.array(word))
    start = F.struct(
        F.concat(
            F.array(F.struct(F.lit(1).alias("round"), F.lit(0).alias("place"), word.alias("form"))),
            F.transform(first, lambda x, i: F.struct(F.lit(1).alias("round"), (i + 1).alias("place"), x.alias("form"))),
        ).alias("all"),
        first.alias("last"),
    )
    s_letters = F.length(word) - F.length(F.replace(word, F.lit("s"), F.lit("")))
    steps = F.sequence(F.lit(2), F.greatest(s_letters + 1, F.lit(2)))

    def step(acc: Column, rnd: Column) -> Column:
        nxt = _apply_rules(acc["last"])
        tagged = F.transform(nxt, lambda x, i: F.struct(rnd.alias("round"), i.alias("place"), x.alias("form")))
        return F.struct(F.concat(acc["all"], tagged).alias("all"), nxt.alias("last"))

    return F.aggregate(steps, start, step)["all"]


def _noun_forms(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(word, _lemma)`` for those of the distinct ``words`` that have a known noun among their candidates."""
    irregular = lexicon.exceptions.groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct(F.col("ord").cast("int").alias("ord"), F.col("lemma")))).alias("_bases")
    )
    can_change = F.col("word").endswith("s") | F.col("word").endswith("men") | F.col("_bases").isNotNull()
    with_bases = words.join(broadcast_if_small(irregular), "word", "left")
    movable = with_bases.where(can_change)

    irregular_candidates = F.concat(
        F.array(F.struct(F.lit(1).alias("round"), F.lit(0).alias("place"), F.col("word").alias("form"))),
        F.transform("_bases", lambda b: F.struct(F.lit(1).alias("round"), b["ord"].alias("place"), b["lemma"].alias("form"))),
    )
    candidates = movable.select(
        "word",
        F.explode(F.when(F.col("_bases").isNotNull(), irregular_candidates).otherwise(rule_candidates(F.col("word")))).alias("c"),
    ).select("word", F.col("c.round").alias("round"), F.col("c.place").alias("place"), F.col("c.form").alias("form"))

    nouns = lexicon.nouns.select(F.col("lemma").alias("form"))
    known = candidates.join(broadcast_if_small(nouns), "form", "left_semi")
    return known.groupBy("word").agg(
        F.min_by("form", F.struct("round", F.length("form").alias("len"), "place")).alias("_lemma")
    )


def lemmatise_words(vocabulary: DataFrame, lexicon: Lexicon, word_col: str = "word") -> DataFrame:
    """Map each distinct word of ``vocabulary`` to its lemma: ``(word, lemma, changed)``."""
    words = vocabulary.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull())
    lemma = F.coalesce(F.col("_lemma"), F.col("word"))
    return (
        words.join(_noun_forms(words, lexicon), "word", "left")
        .select("word", lemma.alias("lemma"), (lemma != F.col("word")).alias("changed"))
    )


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tokens of the clean text columns, as ``(word)``."""
    toks = F.concat(*[F.coalesce(tokens(c), F.array().cast("array<string>")) for c in columns])
    return df.select(F.explode(toks).alias("word")).distinct()


def changed_words(vocab: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Only the words whose lemma differs: ``(word, lemma)``. The distinct words are read once."""
    return _noun_forms(vocab.select("word"), lexicon).where("_lemma != word").select("word", F.col("_lemma").alias("lemma"))


def apply_lemmas(df: DataFrame, changes: DataFrame, columns: Sequence[str], most_sent: int = CHANGED_WORDS_BROADCAST_LIMIT) -> DataFrame:
    """Replace every token of the clean ``columns`` by its lemma, keeping token order.

    ``changes`` is ``(word, lemma)`` for changed words only. Empty texts stay
    empty and NULL texts stay NULL. Other columns pass through.
    """
    found = changes.select("word", "lemma").limit(most_sent + 1).toArrow()
    if found.num_rows > most_sent:
        return _joined_lemmas(df, changes, columns)
    sent = df.sparkSession.sparkContext.broadcast(dict(zip(found["word"].to_pylist(), found["lemma"].to_pylist())))

    @F.arrow_udf("string")
    def rewritten(texts: pa.Array) -> pa.Array:
        lemma_of = sent.value
        return pa.array([text and " ".join([lemma_of.get(w, w) for w in text.split(" ")]) for text in texts.to_pylist()], pa.string())

    return df.withColumns({c: rewritten(c) for c in columns})


def _joined_lemmas(df: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The same for more changed words than every task can hold: each text is joined with a map of its own."""
    keyed = df.withColumn("_text_key", F.xxhash64(*[F.col(c) for c in columns]))
    distinct_tokens = F.array_distinct(F.concat(*[F.coalesce(tokens(c), F.array().cast("array<string>")) for c in columns]))
    used = keyed.select("_text_key", F.explode(distinct_tokens).alias("word"))
    maps = used.join(changes, "word").groupBy("_text_key").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "lemma"))).alias("_lemmas")
    )
    joined = keyed.join(maps, "_text_key", "left")

    def rewrite(c: str) -> Column:
        replaced = F.transform(tokens(c), lambda t: F.coalesce(F.try_element_at(F.col("_lemmas"), t), t))
        return F.when(F.col("_lemmas").isNull() | F.col(c).isNull(), F.col(c)).otherwise(F.array_join(replaced, " "))

    return joined.withColumns({c: rewrite(c) for c in columns}).drop("_text_key", "_lemmas")


def lemmatise_texts(df: DataFrame, lexicon: Lexicon, columns: Sequence[str]) -> DataFrame:
    """Lemmatise clean text columns over their own vocabulary."""
    changes = changed_words(vocabulary(df, columns), lexicon)
    return apply_lemmas(df, changes, columns)

"""Toxicity scores that see through disguised spelling.

A lexicon of words and word beginnings is learned from labelled texts. Words
with digits or signs between letters, letters set apart or repeated go through
a noisy channel first: a Viterbi search over the letters that each character
may stand for finds the likeliest word under a letter trigram model of the
collection. A text's strongest words then give its score by a logistic model.

Defined cases: a NULL text counts as empty; a text without any lexicon word
gets the lowest score; rows with a NULL label are not learned from; without
labels of both kinds every score is the share of toxic labels.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.text import text_or_empty

# Most labelled texts that the lexicon and the score are fitted on.
MAX_FITTED = 20_000
# A lexicon entry stands in at least this share of toxic texts, and so many times as often as in others.
MIN_SHARE = 0.02
MIN_RATIO = 5.0
STRONGEST = 3
KEPT_WORDS = 300_000

# Letters that a character is written for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "#": "aeiou",
}
SEPARATORS = "._-*~'’ "
OTHER, EDGE = 26, 27  # codes of other letters and of everything between words
NOISE_END = re.compile(r"(?:([^\w\s])\1+|[.,;:!?\"')\]]+)+$")
NOISE_START = re.compile(r"^[\"'(\[¡¿]+")
DISGUISED = re.compile(r"[^\W\d_][\d@$!|+(€£*#._~-]+[^\W\d_]|^[\d@$!|+(€£][^\W\d_]{2}|[^\W\d_]{2}[\d@$€£]$|([^\W\d_])\1\1")
SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def letter_codes(data: np.ndarray) -> np.ndarray:
    """Codes of UTF-8 bytes: 0 to 25 for a to z in either case, OTHER beyond ASCII, else EDGE."""
    table = np.full(256, EDGE, "int32")
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(26)
    table[128:] = OTHER
    return table[data]


def trigram_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each run of three letter codes occurs in all texts; 28 ** 3 numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28**3, "int64")
        for batch in batches:
            for text in batch.column(0).to_pylist():
                codes = letter_codes(np.frombuffer(f" {text} ".encode(), "uint8"))
                total += np.bincount(codes[:-2] * 784 + codes[1:-1] * 28 + codes[2:], minlength=28**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["code", "n"])

    counted = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(count, "code int, n bigint")
    counts = np.zeros(28**3)
    for row in counted.groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row.code] = row.n
    return counts


def features_of(word: str) -> list[str]:
    """A word and its first four and five letters."""
    return [word, *[word[:n] + "*" for n in (4, 5) if len(word) > n]]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trigrams: np.ndarray
    weights: list[float] = field(default_factory=lambda: [0.0] * (STRONGEST + 1))
    known: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        counts = self.trigrams + 0.1
        # The words looked for are part of the language, if a rare one.
        whole = [w for w in self.lexicon if not w.endswith("*")]
        for word in whole:
            codes = letter_codes(np.frombuffer(f" {word} ".encode(), "uint8"))
            np.add.at(counts, codes[:-2] * 784 + codes[1:-1] * 28 + codes[2:], 0.01 * counts.sum() / len(whole) / len(codes))
        table = counts.reshape(28, 28, 28)
        self.log_chance = np.log(table / table.sum(2, keepdims=True)).tolist()

    def restored(self, written: str, several: bool = False) -> str:
        """The likeliest word behind the characters of a disguised one, or the likeliest ``several`` with spaces between."""
        states: dict = {(EDGE, EDGE): (0.0, None)}  # a word is its last letter with the word before it, so that long ones cost no copies
        run = 0
        for i, c in enumerate(written):
            run = run + 1 if i and written[i - 1] == c else 1
            letters = STANDS_FOR.get(c, c if c.isalpha() else "")
            reached: dict = {}
            for (a, b), (score, word) in states.items():
                options = []
                for letter in letters:
                    code = ord(letter) - 97 if "a" <= letter <= "z" else OTHER
                    cost = 0.0 if letter == c else 0.5
                    options.append(((b, code), score + self.log_chance[a][b][code] - cost, (word, letter)))
                if c in SEPARATORS:
                    options.append(((a, b), score - 0.5, word))
                elif run > 1:  # a letter held down; doubles are common in plain words
                    options.append(((a, b), score - (0.5 if run > 2 else 4.0), word))
                elif not letters:
                    options.append(((a, b), score - 4.0, word))
                for state, total, out in options:
                    if state not in reached or reached[state][0] < total:
                        reached[state] = total, out
            if several:  # a word may end after any letter
                for (a, b), (score, word) in list(reached.items()):
                    total = score + self.log_chance[a][b][EDGE]
                    if b != EDGE and ((b, EDGE) not in reached or reached[b, EDGE][0] < total):
                        reached[b, EDGE] = total, (word, " ")
            states = reached
        ends = [(score + self.log_chance[a][b][EDGE], word) for (a, b), (score, word) in states.items()]
        best = max(score for score, _ in ends)
        return max(self.spelled(word) for score, word in ends if score == best)

    @staticmethod
    def spelled(word: tuple | None) -> str:
        letters = []
        while word:
            word, letter = word
            letters.append(letter)
        return "".join(reversed(letters))

    def weight(self, token: str) -> float:
        """The weight of a lower-case token, as written or restored."""
        token = NOISE_START.sub("", NOISE_END.sub("", token))
        found = [self.lexicon.get(f, 0.0) for f in features_of(token)]
        if DISGUISED.search(token):
            found += [self.lexicon.get(f, 0.0) for f in features_of(self.restored(token))]
        return max(found)

    def evidence(self, text: str) -> list[float]:
        """Weights of the text's strongest distinct words, strongest first."""
        text = text.lower()
        tokens = set(text.split())
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for token in tokens.difference(self.known):
            self.known[token] = self.weight(token)
        found = [w for w in map(self.known.__getitem__, tokens) if w]
        found += [w for m in SPACED.finditer(text) if (w := self.spaced_weight(m[0]))]
        top = heapq.nlargest(STRONGEST, found)
        return top + [0.0] * (STRONGEST - len(top))

    def spaced_weight(self, letters: str) -> float:
        """Weight of the words spelled by single characters with spaces between."""
        joined = letters.replace(" ", "")
        # Stretches overlap by more than a word.
        stretches = [joined[i : i + 200] for i in range(0, max(1, len(joined) - 40), 160)]
        found = {word for stretch in stretches for word in self.restored(stretch, several=True).split()}
        return max(self.weight(word) for word in found | {joined})

    def score(self, evidence: list[float]) -> float:
        total = self.weights[0] + sum(w * e for w, e in zip(self.weights[1:], evidence))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log ratios of the words and beginnings that mark toxic texts."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, toxic = [], []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {NOISE_START.sub("", NOISE_END.sub("", t)) for t in text.lower().split()}
                own = {f for w in words for f in features_of(w)} | {""}  # the empty word counts texts
                found += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(toxic, pa.int32())], ["word", "toxic"])

    counts = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(features, "word string, toxic int")
    counts = counts.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("fine"))
    totals = counts.where("word = ''").first()
    if not totals or not totals.bad or not totals.fine:
        return {}
    least = max(3, math.ceil(MIN_SHARE * totals.bad))
    ratio = ((F.col("bad") + 0.5) / (totals.bad + 1)) / ((F.col("fine") + 0.5) / (totals.fine + 1))
    strong = counts.where((F.col("bad") >= least) & (ratio >= MIN_RATIO)).select("word", F.log(ratio).alias("weight"))
    # A few thousand entries at most, as each needs its share of the toxic texts.
    return {r.word: r.weight for r in strong.collect()}


def _logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Weights with intercept by Newton's method, lightly held towards zero."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hold = np.r_[1e-6, np.full(x.shape[1] - 1, 0.1)]
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(hold), x.T @ (y - p) - hold * w)
        w += step
    return w.tolist()


def fitted(docs: DataFrame, labelled: DataFrame, text_col: str = "text", max_fitted: int = MAX_FITTED) -> ToxicityModel:
    """Learn from ``labelled`` (id, text, toxic) and the spelling of all ``docs``.

    Beyond ``max_fitted`` labelled texts a sample of about that many by hash is
    used: half for the lexicon, half for the weights of the score.
    """
    labelled = labelled.where("toxic is not null").select("id", text_or_empty("text").alias("text"), "toxic")
    share = min(1.0, max_fitted / max(1, labelled.count()))
    at = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    sample = labelled.where(at < int(share * 1_000_000)).withColumn("half", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(2)))
    model = ToxicityModel(_lexicon(sample.where("half = 0")), trigram_counts(docs, text_col))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.float64()))], ["toxic", "found"])

    rows = sample.where("half = 1").select("text", F.col("toxic").cast("int"))
    rows = rows.mapInArrow(evidence, "toxic int, found array<double>").collect()
    if rows:
        model.weights = _logistic(np.array([r.found for r in rows]), np.array([float(r.toxic) for r in rows]))
    return model


def scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(model.evidence(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    read = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return read.mapInArrow(score, f"id {read.schema['id'].dataType.simpleString()}, score double")

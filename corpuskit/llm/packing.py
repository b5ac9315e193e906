"""Best-fit packing of tokenised documents by minimum bin slack.

Documents become token ids with an end id; longer ones are cut into pieces of
the sequence length. Sequences are then filled one by one: the largest piece
left goes in first, and a subset sum over the lengths still available, kept as
one bit for each reachable total, finds the fullest combination for the rest.
Only the number of pieces of each length matters for that, so the plan is made
from at most as many numbers as a sequence has tokens, and a combination is
used as often as its lengths last. Pieces find their places by their rank among
pieces of equal length.

Defined cases: a NULL text counts as empty; an empty document is its end id
alone; rows that repeat an id are packed one by one.
"""

from __future__ import annotations

import functools
import itertools
import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.text import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
# Repeated words and newly met words whose ids a worker process keeps at hand.
KEPT_WORDS = 500_000
NEW_WORDS = 300_000
# Marks that part from the letters before them.
MARKS = string.punctuation.replace("'", "")
# Texts whose words are split at a time.
SPLIT_TEXTS = 500
# Pieces of one length are ranked in this many parts.
RANK_PARTS = 1024
# About as many bytes of ids leave a task at a time.
BATCH_BYTES = 8_000_000


class WordIds:
    """Token ids of words, as bytes of little-endian 32-bit numbers, kept from one task to the next."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Words of lower-case letters need no cleaning and no pattern to split them.
        self.for_letters = Tokenizer.from_file(tokenizer_file)
        self.for_letters.normalizer = normalizers.Sequence([])
        self.for_letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Most words of a large collection are rare: only those met again are kept for long.
        self.known: dict[str, bytes] = {}
        self.new: dict[str, bytes] = {}
        self.marks = {"": b""}

    def of_texts(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), SPLIT_TEXTS):
            split = [text.replace("\n", " ").split(" ") for text in texts[start : start + SPLIT_TEXTS]]
            if len(self.known) > KEPT_WORDS:
                self.known = dict(itertools.islice(self.known.items(), KEPT_WORDS // 2, None))
            missing = set().union(*split).difference(self.known)
            again = missing.intersection(self.new)
            self.known.update((word, self.new.pop(word)) for word in again)
            if len(self.new) > NEW_WORDS:
                self.new = {}
            learned = self.encoded(missing - again)
            self.known.update(learned)
            yield from [b"".join(map(self.known.__getitem__, words)) for words in split]
            for word in learned:
                del self.known[word]
            self.new.update(learned)

    def encoded(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words. Letters with marks behind them are put together from both parts."""
        plain, letters, marks, odd, found = [], [], [], [], {}
        for word in words:
            stem = word.rstrip(MARKS)
            low = stem.lower() if stem.isascii() else unicodedata.normalize("NFC", stem).lower()
            if low.isalpha() and "\u03a3" not in stem:  # a final capital sigma has two lower-case forms
                plain.append(word)
                letters.append(low)
                mark = word[len(stem) :]
                marks.append(self.marks[mark] if mark in self.marks else self.of_mark(mark))
            else:
                odd.append(word)
        for start in range(0, len(plain), 1000):
            group = slice(start, start + 1000)
            # One call for many words: the ids that end a word tell where the next begins.
            ids = np.array(self.for_letters.encode_batch_fast([" ".join(letters[group])], add_special_tokens=False)[0].ids, "<u4")
            at = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
            if len(at) == len(plain[group]) + 1:
                data = ids.tobytes()
                found.update(zip(plain[group], [data[i:j] + mark for i, j, mark in zip(at, at[1:], marks[group])]))
            else:
                odd += plain[group]
        encoded = self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)
        found.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(odd, encoded))
        return found

    def of_mark(self, mark: str) -> bytes:
        """Ids of a run of marks, which the tokenizer takes as one word."""
        if len(self.marks) > NEW_WORDS:
            self.marks = {"": b""}
        ids = self.tokenizer.encode(mark, add_special_tokens=False).ids
        return self.marks.setdefault(mark, np.array(ids, "<u4").tobytes())


@functools.cache
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def piece_rows(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """``(id, piece, start, length, ids)`` for every piece of every document.

    The tokenizer must break at white space, as its ids are looked up word by
    word. The file must be readable at the same path on every worker.
    """

    def rows_of(rows: list[tuple], parts: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
        doc, piece, start, length = list(zip(*rows)) or [()] * 4
        ends = np.cumsum([0, *length], dtype="int32")
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))
        columns = [pa.array(doc, id_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), ids]
        return pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_file), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, parts, size = [], [], 0
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc, data in zip(batch.column(0).to_pylist(), encoder.of_texts(texts)):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    parts.append(data[at : at + 4 * capacity])
                    rows.append((doc, piece, at // 4, len(parts[-1]) // 4))
                    size += len(parts[-1])
                    if size >= BATCH_BYTES:
                        yield rows_of(rows, parts, batch.schema.types[0])
                        rows, parts, size = [], [], 0
            yield rows_of(rows, parts, batch.schema.types[0])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {id_type}, piece int, start bigint, length bigint, ids array<int>")


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """Lengths and how often to take each, for the largest total up to ``room``."""
    reachable, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        # Powers of two and a rest stand for any number up to the count.
        while left and not reachable >> room & 1:
            take = min(take, left)
            steps.append((length, take, reachable))
            reachable |= reachable << length * take & (1 << room + 1) - 1
            left, take = left - take, take * 2
        if reachable >> room & 1:
            break
    total, taken = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            taken[length] = taken.get(length, 0) + take
    return sorted(taken.items(), reverse=True)


def bin_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """The plan: how many sequences to fill with which lengths, until no piece is left."""
    counts, plan = dict(counts), []
    while counts:
        largest = max(counts)
        rest = {n: c - (n == largest) for n, c in counts.items() if c > (n == largest)}
        pattern = dict(fullest(rest, capacity - largest))
        pattern[largest] = pattern.get(largest, 0) + 1
        times = min(counts[n] // k for n, k in pattern.items())
        plan.append((times, sorted(pattern.items(), reverse=True)))
        counts = {n: left for n, c in counts.items() if (left := c - times * pattern.get(n, 0))}
    return plan


def _slots(plan: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """By length: first rank, pieces for each sequence, first sequence, offset in it."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, pattern in plan:
        offset = 0
        for length, each in pattern:
            slots.setdefault(length, []).append((used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + times * each
            offset += length * each
        sequence += times
    return slots


def packed(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Every piece with its token ids and place: id, piece, start, length, ids, sequence_id, offset.

    A sequence is the ids of its pieces, joined in the order of their offsets.
    """
    pieces = stored(piece_rows(docs, tokenizer_file, id_col, text_col, capacity), "packing-pieces")
    part = F.pmod(F.xxhash64("id", "piece"), F.lit(RANK_PARTS)).cast("int")
    pieces = pieces.withColumn("part", part)
    in_part = Window.partitionBy("length", "part")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))

    # At most one row for each length up to the capacity.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = _slots(bin_patterns(counts, capacity))

    # Only lengths and ranks travel to Python, not the ids.
    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        sequence, offset = np.zeros(len(rank), "int64"), np.zeros(len(rank), "int64")
        for n in np.unique(length):
            rows = np.flatnonzero(length == n)
            first, each, sequence_from, offset_from = np.array(slots[int(n)], "int64").T
            at = np.searchsorted(first, rank[rows], "right") - 1
            nth = rank[rows] - first[at]
            sequence[rows] = sequence_from[at] + nth // each[at]
            offset[rows] = offset_from[at] + nth % each[at] * n
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    names = ["id", "piece", "start", "length", "ids"]
    rank = F.row_number().over(in_part.orderBy("id", "piece", "ids")) - 1
    ranked = pieces.withColumn("in_part", rank).join(parts, ["length", "part"])
    placed = ranked.select(*names, place("length", (F.col("before") + F.col("in_part")).cast("bigint")).alias("place"))
    return placed.select(*names, "place.sequence_id", "place.offset")

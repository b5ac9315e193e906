"""Phrases of up to four words that occur together more often than their parts suggest.

Every word begins a suffix: itself and the words that follow it in its piece of
text. Suffixes are sent to where all others with the same leading words are, and
sorted there by a three-way quicksort of pointers, word by word: the part that
equals the pivot is one phrase, its size the phrase's count, and the next word
splits it further. Parts below the least count are abandoned at once.

Before that, suffixes that cannot matter are left out. Single words and pairs are
counted by hash, then the runs of three words whose pairs are frequent. Those with
enough occurrences set bits in a filter of fixed size, and a suffix ends where its
leading words are not in it. A hash that collides only lets more suffixes through:
the counts are made on the words themselves.
Suffixes that are equal within a part of a task travel as one, with their number,
and those with the same destination travel together, compressed.

Defined cases: a NULL text has no words; a NULL language is ``und``; rows that
repeat an id count each time; languages without a phrase have no row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.byte_words import coded, text_bytes, text_slices
from corpuskit.llm.text import stored, text_or_empty

MAX_WORDS = 4
MIN_COUNT = 30
NO_LANGUAGE = "und"
SCALE = 2_000_000
# A phrase is dropped where a longer one has at least so many hundredths of its occurrences.
COVERED_PERCENT = 80
FILTER_BITS = 2**27
# Hashes of one bucket are told apart by so many bits.
LOW_BITS = 24
# Texts are read in parts of about this size.
PART_BYTES = 2**22

WORD, SPACE, BREAK = 0, 1, 2
_KIND = np.zeros(256, "uint8")
_KIND[[9, 32]] = SPACE
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = BREAK
_LOWER = np.arange(256, dtype="uint8")
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Words:
    """The words of some texts in a row: numbers for word and language, and how many more words its piece has."""

    codes: np.ndarray
    langs: np.ndarray
    following: np.ndarray
    words: pa.Array
    lang_names: pa.Array


def read_words(langs: pa.Array, texts: pa.Array) -> Words:
    data, ends = text_bytes(texts)
    kind = _KIND[data]
    is_word = kind == WORD
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    inner = ends[:-1][ends[:-1] < len(data)]
    begins[inner] = is_word[inner]
    at = np.flatnonzero(begins)
    letters = np.cumsum(is_word, dtype="int32")
    codes, words = coded(_LOWER[data[is_word]], letters[at] - 1)

    doc = np.searchsorted(ends, at, "right") - 1
    breaks = np.cumsum(kind == BREAK, dtype="int32")[at]
    is_last = np.ones(len(at), bool)
    is_last[:-1] = (doc[1:] != doc[:-1]) | (breaks[1:] != breaks[:-1])
    last = np.flatnonzero(is_last)
    following = last[np.searchsorted(last, np.arange(len(at)))] - np.arange(len(at)) if len(at) else at
    named = langs.fill_null(NO_LANGUAGE).dictionary_encode()
    return Words(codes, named.indices.to_numpy()[doc], following, words, named.dictionary)


def _hashes(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array(values.to_pylist(), dtype=object), categorize=False)


def leading_keys(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes for each word in its language: alone, with the next one and with the next two."""
    with np.errstate(over="ignore"):
        own, lang = _hashes(words.words)[words.codes], _hashes(words.lang_names)[words.langs]
        single = (own ^ lang * _MIX[0]) * _MIX[1]
        single ^= single >> np.uint64(31)
        pair = (single + np.append(own[1:], own[:1])) * _MIX[0]
        pair ^= pair >> np.uint64(29)
        triple = (pair + np.append(pair[1:], pair[:1]) * _MIX[1]) * _MIX[0]
        return single, pair, triple ^ (triple >> np.uint64(30))


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for part in text_slices(batch, 1, PART_BYTES):
            words = read_words(part.column(0), part.column(1))
            if len(words.codes):
                yield words


class LeadingFilter:
    """The leading words that may occur often enough, as bits in slices by hash."""

    def __init__(self, slices: dict[int, bytes], buckets: int) -> None:
        self.bits = FILTER_BITS // buckets // 8 * 8
        packed = np.zeros((buckets, self.bits // 8), "uint8")
        for bucket, data in slices.items():
            packed[bucket] = np.frombuffer(zlib.decompress(data), "uint8")
        self.packed, self.buckets = packed.ravel(), buckets

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = _bucket(keys, self.buckets) * np.uint64(self.bits) + _bit(keys, self.bits)
        return (self.packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("uint8") & 1).astype(bool)


def _low(keys: np.ndarray) -> np.ndarray:
    """The part of a hash that tells keys of one bucket apart."""
    return keys & np.uint64(2**LOW_BITS - 1)


def _bit(keys: np.ndarray, bits: int) -> np.ndarray:
    return (_low(keys) * np.uint64(bits)) >> np.uint64(LOW_BITS)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending numbers as compressed steps, all low bytes first."""
    steps = np.diff(keys, prepend=keys[:0].dtype.type(0)).astype("<u4")
    return zlib.compress(steps.view("uint8").reshape(-1, 4).T.tobytes(), 1)


def unpack_keys(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zlib.decompress(data), "uint8").reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").ravel(), dtype="uint64")


def _followed(often: np.ndarray) -> np.ndarray:
    """Where a place and the next one both hold."""
    return often & np.append(often[1:], False)


def leading_filter(texts: DataFrame, min_count: int, buckets: int, pairs: Broadcast[LeadingFilter] | None = None) -> LeadingFilter:
    """Count hashes of leading words in ``(lang, text)``; at most FILTER_BITS reach the driver.

    These are all single words and pairs or, once the frequent pairs are known,
    runs of three words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _parts(batches):
            single, pair, triple = leading_keys(words)
            has_next = words.following > 0
            if pairs:
                wanted = triple[_followed(has_next & pairs.value.has(pair))]
            else:
                wanted = np.concatenate([single, pair[has_next]])
            keys, n = np.unique(_bucket(wanted, buckets) << np.uint64(LOW_BITS) | _low(wanted), return_counts=True)
            cuts = np.searchsorted(keys >> np.uint64(LOW_BITS), np.arange(buckets + 1, dtype="uint64"))
            low, n = _low(keys), np.minimum(n, min_count).astype("<u4")
            filled = np.flatnonzero(cuts[1:] > cuts[:-1])
            blobs = [[pack(values[cuts[b] : cuts[b + 1]]) for b in filled] for values, pack in ((low, pack_keys), (n, np.ndarray.tobytes))]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *map(pa.array, blobs)], ["bucket", "keys", "n"])

    bits = FILTER_BITS // buckets // 8 * 8

    def frequent(group: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_keys(k) for k in group["keys"].to_pylist()])
        distinct, at = np.unique(keys, return_inverse=True)
        often = distinct[np.bincount(at, np.frombuffer(b"".join(group["n"].to_pylist()), "<u4")) >= min_count]
        found = np.zeros(bits, "uint8")
        found[_bit(often, bits)] = 1
        packed = zlib.compress(np.packbits(found, bitorder="little").tobytes(), 1)
        return pa.table({"bucket": group["bucket"][:1], "bits": pa.array([packed])})

    rows = texts.mapInArrow(counted, "bucket int, keys binary, n binary")
    rows = rows.groupBy("bucket").applyInArrow(frequent, "bucket int, bits binary")
    return LeadingFilter({r.bucket: bytes(r.bits) for r in rows.collect()}, buckets)


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct combination of the numbers, one row that has it, and how many rows do."""
    combined = columns[0].astype("int64")
    for column in columns[1:]:
        # Numbers from 0 for the combinations so far keep the products small.
        _, combined = np.unique(combined, return_inverse=True)
        combined = combined * (int(column.max(initial=0)) + 2) + column + 1
    _, first, n = np.unique(combined, return_index=True, return_counts=True)
    return first, n


def suffix_rows(
    words: Words, pairs: LeadingFilter, triples: LeadingFilter
) -> Iterator[tuple[int, list[pa.Array], np.ndarray, np.ndarray]]:
    """Distinct suffixes: leading words they are dealt out by, language and four words, number, hash of the leading words.

    With 0, 1 and 2 leading words come all words of a language, words and pairs.
    Longer suffixes are dealt out by three words, as one pair may begin very many.
    """
    single, pair, triple = leading_keys(words)
    often = (words.following > 0) & pairs.has(pair)
    longer = _followed(often)
    longer[longer] = triples.has(triple[longer])

    def rows(leading: int, at: np.ndarray, length: np.ndarray | int) -> tuple[int, list[pa.Array], np.ndarray, np.ndarray]:
        columns = [np.where(length > i, words.codes[np.minimum(at + i, len(words.codes) - 1)], -1) for i in range(MAX_WORDS)]
        first, n = _distinct(words.langs[at], *[c for i, c in enumerate(columns) if leading > i or leading == 3])
        taken = [words.words.take(pa.array(c[first], pa.int32(), mask=c[first] < 0)) for c in columns]
        key = np.zeros(len(first), "uint64") if not leading else (single, pair, triple)[leading - 1][at[first]]
        return leading, [words.lang_names.take(pa.array(words.langs[at[first]])), *taken], n, key

    everywhere = np.arange(len(words.codes))
    yield rows(0, everywhere, 0)
    yield rows(1, np.flatnonzero(pairs.has(single)), 1)
    yield rows(2, np.flatnonzero(often), 2)
    yield rows(3, np.flatnonzero(longer), 3 + _followed(longer)[longer])


def pack_suffixes(columns: list[pa.Array], n: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """``(bucket, rows, size, data)``: for each bucket its numbers, then its language and words as lines, compressed.

    No word has a space or a line break in it, and languages are quoted.
    """
    order, large = np.argsort(buckets, kind="stable"), pa.large_string()
    names = columns[0].dictionary_encode()
    quoted = pa.array(["=" + quote(name, safe="") for name in names.dictionary.to_pylist()], large)
    columns = [quoted.take(names.indices), *[c.cast(large) for c in columns[1:]]]
    lines = pc.binary_join_element_wise(*[c.take(pa.array(order)) for c in columns], pa.scalar(" ", large), null_handling="skip")
    lines = pc.binary_join_element_wise(lines, pa.scalar("", large), pa.scalar("\n", large))
    data, ends = text_bytes(lines)
    n, filled = n[order].astype("<u4"), np.flatnonzero(np.bincount(buckets))
    cuts = np.searchsorted(buckets[order], np.append(filled, filled[-1:] + 1))
    blobs = [n[i:j].tobytes() + data[ends[i] : ends[j]].tobytes() for i, j in zip(cuts, cuts[1:])]
    sizes = pa.array([len(b) for b in blobs], pa.int64())
    packed = pa.array([pa.compress(b, "zstd", asbytes=True) for b in blobs], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(np.diff(cuts), pa.int64()), sizes, packed], ["bucket", "rows", "size", "data"])


def unpack_suffixes(group: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Numbers for the language and the words of each suffix, -1 where it has ended; what they stand for; how often it occurs."""
    counts, lines = [], []
    for rows, size, data in zip(*[group[c].to_pylist() for c in ("rows", "size", "data")]):
        blob = pa.decompress(data, size, "zstd", asbytes=True)
        counts.append(np.frombuffer(blob, "<u4", rows))
        lines.append(blob[4 * rows :])
    data = np.frombuffer(b"".join(lines), "uint8")
    is_end = (data == 32) | (data == 10)
    ends = np.flatnonzero(is_end)
    codes, words = coded(data[~is_end], np.append(0, ends[:-1] - np.arange(len(ends) - 1)))
    is_last = data[ends] == 10
    row = np.cumsum(is_last) - is_last
    begins = np.flatnonzero(np.append(True, is_last[:-1]))
    keys = np.full((MAX_WORDS + 1, len(begins)), -1, "int32")
    keys[np.arange(len(ends)) - begins[row], row] = codes
    return keys, words, np.concatenate(counts)


def quicksorted(keys: list[np.ndarray], n: np.ndarray, least: int, first_depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort pointers to rows of words by three-way partitions, one word after the other.

    Yields, from ``first_depth`` words on, the number of words, a pointer to one
    row of each phrase that occurs at least ``least`` times, and its count. All
    parts of a depth are split at once, each by its own pivot. A negative key
    ends a row.
    """
    pointers, parts = np.arange(len(n)), np.zeros(len(n), "int64")
    for depth, key in enumerate(keys):
        equal_pointers, equal_parts, found = [], [], 0
        going = key[pointers] >= 0
        pointers, parts = pointers[going], parts[going]
        while len(pointers):
            begins = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
            sizes = np.diff(np.append(begins, len(parts)))
            part = np.repeat(np.arange(len(begins)), sizes)
            value = key[pointers]
            pivot = value[begins + sizes // 2][part]
            sides = []
            for is_equal, side in ((False, value < pivot), (True, value == pivot), (False, value > pivot)):
                inside, of = pointers[side], part[side]
                count = np.bincount(of, n[inside], len(begins))
                enough = count[of] >= least
                inside, of = inside[enough], of[enough]
                if is_equal:
                    equal_pointers.append(inside)
                    equal_parts.append(of + found)
                    one = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else of
                    if depth + 1 >= first_depth:
                        yield depth + 1, inside[one], count[of[one]].astype("int64")
                else:
                    sides.append((inside, of + len(begins) * len(sides)))
            found += len(begins)
            pointers, parts = (np.concatenate(c) for c in zip(*sides))
        if not found:
            return
        pointers, parts = np.concatenate(equal_pointers), np.concatenate(equal_parts)


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, phrase, words, n)``: phrases of one to four words with at least ``min_count`` occurrences.

    The phrase without words stands for all words of a language, however few.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), text_or_empty(text_col).alias("text"))
    pairs = spark.sparkContext.broadcast(leading_filter(texts, min_count, buckets))
    triples = spark.sparkContext.broadcast(leading_filter(texts, min_count, buckets, pairs))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _parts(batches):
            for leading, columns, n, key in suffix_rows(words, pairs.value, triples.value):
                if len(n):
                    packed = pack_suffixes(columns, n, _bucket(key, buckets).astype("int64"))
                    yield packed.add_column(0, "leading", pa.array(np.full(len(packed), leading, "int32")))

    def sort(group: pa.Table) -> pa.Table:
        leading = group["leading"][0].as_py()
        keys, words, n = unpack_suffixes(group)
        langs = np.unique(keys[0])
        lang_names = pa.array([unquote(name[1:]) for name in words.take(pa.array(langs)).to_pylist()], pa.string())
        tables = []
        for depth, at, count in quicksorted([*keys[: MAX_WORDS + 1 if leading == 3 else leading + 1]], n, min_count if leading else 1, leading + 1):
            parts = [words.take(pa.array(k[at])) for k in keys[1:depth]]
            phrase = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(at))
            lang = lang_names.take(pa.array(np.searchsorted(langs, keys[0][at])))
            size = pa.array(np.full(len(at), depth - 1, "int32"))
            tables.append(pa.table([lang, phrase, size, pa.array(count)], ["lang", "phrase", "words", "n"]))
        return pa.concat_tables(tables) if tables else empty

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])
    empty = schema.empty_table()
    rows = texts.mapInArrow(suffixes, "leading int, bucket int, rows bigint, size bigint, data binary")
    return rows.groupBy("leading", "bucket").applyInArrow(sort, "lang string, phrase string, words int, n bigint")


def _floor_ratio(a: Column, b: Column) -> Column:
    """``floor(SCALE * a / b)`` of whole numbers, whose product may pass 64 bits."""
    wide = "decimal(38,0)"
    return F.call_function("div", a.cast("decimal(19,0)").cast(wide) * F.lit(SCALE).cast("decimal(10,0)"), b.cast(wide))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = 2000
) -> DataFrame:
    """The best phrases of two to four words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is scored at the cut into a first part with
    ``l`` and a rest with ``r`` where ``a / (l + r)`` is lowest.
    """
    counts = stored(phrase_counts(docs, text_col, lang_col, min_count), "phrase-counts")
    phrases = counts.where("words > 1").withColumn("split", F.split("phrase", " "))

    def joined(first: Column, size: Column) -> Column:
        return F.concat_ws(" ", F.slice("split", first, size))

    cuts = phrases.select("lang", "phrase", "n", "words", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "n", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    of = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    cuts = cuts.join(of.withColumnsRenamed({"part": "left", "of_part": "l"}), ["lang", "left"])
    cuts = cuts.join(of.withColumnsRenamed({"part": "right", "of_part": "r"}), ["lang", "right"])
    lowest = F.min(F.struct(_floor_ratio(F.col("n"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(lowest)

    # The most frequent longer phrase around each phrase.
    inside = phrases.where("words > 2").select("lang", "n", "words", "split", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inside = inside.select("lang", "n", "split", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    around = inside.groupBy("lang", joined(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))
    covered = around.join(scored.select("lang", "phrase", "a"), ["lang", "phrase"])
    hundredths = F.lit(100).cast("decimal(19,0)") * F.col("longer") >= F.lit(COVERED_PERCENT).cast("decimal(19,0)") * F.col("a")
    own = scored.join(covered.where(hundredths).select("lang", "phrase"), ["lang", "phrase"], "left_anti")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    all_words = counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("all_words"))
    return best.join(F.broadcast(all_words), "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"
    )

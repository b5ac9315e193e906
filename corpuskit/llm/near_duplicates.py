"""Near duplicates by Order MinHash, confirmed by banded alignment.

A text is its sequence of words (letters and digits, lower case). Each hash
function picks the few runs of five words with the smallest hashes, where a run
that occurs again counts as a new one, and keeps them in text order. Texts agree
on such a pick the likelier, the closer they are in edit distance, which also
counts the order of words. Picks of a single run add the texts whose edits are
scattered: of pairs with every fifth word changed, nine in ten meet. Texts that agree on a pick are compared with the
pick's first text by an alignment that looks only at a band around the diagonal
as wide as the allowed distance. Those compared with the same first text then
get new picks from the runs that it lacks and are compared again, until no two
agree: so texts that share only a frequent passage part, and near copies among
them meet, without a comparison of all pairs. Groups are the connected components of the
confirmed links; equal texts are in one group from the start.

Defined cases: a NULL text counts as empty; equal texts, empty ones included,
are copies; texts without any word match only equal ones; a row without an id
is in no group and is kept; rows that repeat an id are one document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.text import look_up, stored, text_or_empty

RUN_WORDS = 5
PICKS = 8
PICK_SIZE = 2
# Picks of one run find texts whose edits are scattered, which leave few runs whole.
SINGLE_PICKS = 10
# Picks from what is left of a text after comparisons, and of one that is like a text it was compared with.
FURTHER_PICKS = 16
LINKED_PICKS = 4
MIN_SIMILARITY = 0.8
# Members of a pick, or of a text compared with many others, are dealt out in this many parts.
PARTS = 64
WORD = re.compile(r"[^\W_]+")

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x + _MIX[0]) * _MIX[1]
    x ^= x >> np.uint64(29)
    x *= _MIX[2]
    return x ^ (x >> np.uint64(32))


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def word_runs(word_hashes: np.ndarray) -> np.ndarray:
    """A hash for each run of words; a shorter text is one run, a text without words has none."""
    n = len(word_hashes) - RUN_WORDS + 1
    if not len(word_hashes):
        return np.zeros(0, "uint64")
    with np.errstate(over="ignore"):
        runs = np.zeros(max(n, 1), "uint64")
        for j in range(min(RUN_WORDS, len(word_hashes))):
            runs = _mixed(runs ^ word_hashes[j : j + len(runs)])
        # The n-th occurrence of a run is a run of its own.
        order = np.argsort(runs, kind="stable")
        in_order = runs[order]
        new = np.r_[True, in_order[1:] != in_order[:-1]]
        if not new.all():
            place = np.arange(len(runs))
            runs = runs.copy()
            runs[order] = in_order + (place - np.maximum.accumulate(np.where(new, place, 0))).astype("uint64") * _MIX[0]
    return runs


def order_minhash(runs: np.ndarray, picks: int = PICKS, size: int = PICK_SIZE) -> np.ndarray:
    """The picks from a text's runs as one 64-bit number each; none without runs."""
    if not len(runs):
        return np.zeros(0, "int64")
    found = []
    # All hash functions at once, but for a very long text.
    step = max(1, 1_000_000 // len(runs))
    with np.errstate(over="ignore"):
        for start in range(0, picks, step):
            number = np.arange(start, min(picks, start + step), dtype="uint64")
            if len(runs) > size:
                hashes = (runs ^ (_MIX[1] * (number[:, None] + np.uint64(1)))) * _MIX[2]
                hashes ^= hashes >> np.uint64(31)
                smallest = np.empty((size, len(number)), int)
                for nth in smallest:
                    nth[:] = hashes.argmin(axis=1)
                    hashes[np.arange(len(number)), nth] = np.uint64(2**64 - 1)
                smallest.sort(axis=0)
            else:
                smallest = np.arange(len(runs))[:, None].repeat(len(number), axis=1)
            for nth in smallest:
                number = _mixed(number ^ runs[nth])
            found.append(number)
    return np.concatenate(found).view("int64")


def banded_distance(a: list, b: list, most: int) -> int | None:
    """Edit distance of two sequences if it is at most ``most``, else None.

    Cells further than ``most`` from the diagonal cannot matter. The rest of a
    row is one number with two bits for each cell: whether it is one more or one
    less than its left neighbour's step, so a row takes a few operations.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    end = 0
    while end < min(len(a), len(b)) and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[: len(a) - end], b[: len(b) - end]
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > most:
        return None
    if not a:
        return len(b)
    # Where each word stands in a, as bits.
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    n = len(a)
    width = 2 * most + 2
    up, down, low, distance_low = (1 << min(width, n)) - 1, 0, 0, 0
    # up and down: where D[i + 1][j] - D[i][j] is +1 and -1, for rows low <= i < high of column j.
    for j, word in enumerate(b):
        new_low = max(0, j - most)
        if new_low > low:
            distance_low += (up & 1) - (down & 1)
            up, down, low = up >> 1, down >> 1, new_low
        high = min(n, low + width)
        mask = (1 << high - low) - 1
        # Rows that enter the band at the bottom count up from their neighbour.
        if high - low > 0:
            known = min(n, max(0, j - 1 - most) + width) - low if j else high - low
            if known < high - low:
                up |= mask ^ ((1 << max(known, 0)) - 1)
        match = places.get(word, 0) >> low & mask
        zero = ((((match & up) + up) ^ up) | match | down) & mask
        right_up = down | (mask & ~(zero | up))
        right_down = zero & up
        # The row at the top edge of the band steps by one, as the border above it does at row 0.
        distance_low += 1
        right_up = right_up << 1 | 1
        right_down <<= 1
        up = (right_down | ~(zero | right_up)) & mask
        down = right_up & zero & mask
    total = distance_low + up.bit_count() - down.bit_count()
    return total if total <= most else None


def alike(a: list, b: list, min_similarity: float = MIN_SIMILARITY) -> bool:
    """Whether the edit distance in words is at most the allowed share of the longer text."""
    most = int((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
    # Each word that only the longer text has costs a step.
    if abs(len(a) - len(b)) > most or max(len(a), len(b)) - (Counter(a) & Counter(b)).total() > most:
        return False
    band = min(most, 16)
    while True:  # near copies end in a narrow band
        if banded_distance(a, b, band) is not None:
            return True
        if band == most:
            return False
        band = min(most, band * 8)


def _word_hashes(split: list[list[str]]) -> list[np.ndarray]:
    import pandas as pd

    flat = [w for ws in split for w in ws]
    codes, distinct = pd.factorize(np.array(flat, dtype=object)) if flat else (np.zeros(0, int), np.zeros(0, object))
    hashed = pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False)[codes] if flat else np.zeros(0, "uint64")
    ends = np.cumsum([len(ws) for ws in split])
    return [hashed[end - len(ws) : end] for ws, end in zip(split, ends)]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = map(word_runs, _word_hashes([words(t) for t in batch.column(1).to_pylist()]))
        picks = [np.concatenate([order_minhash(r), order_minhash(r, SINGLE_PICKS, 1)]) for r in runs]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(picks, pa.list_(pa.int64()))], ["id", "digest", "picks"]
        )


def _further_picks(
    runs: np.ndarray, left: bytes | None, first_runs: np.ndarray, linked: bool, path: int, comparisons: int
) -> tuple[bytes, np.ndarray]:
    """The runs left after a comparison, as bits, and picks from them that only texts with the same path share.

    A text that the first one holds nearly whole, but is unlike as it is much
    longer, keeps its runs: it can still be like others that the first one holds.
    A text's comparisons of a round share its picks, so it has no more of them
    than before; one that has found its group needs fewer.
    """
    before = np.ones(len(runs), bool) if left is None else np.unpackbits(np.frombuffer(left, "uint8"), count=len(runs)).astype(bool)
    after = before & ~np.isin(runs, first_runs)
    if not linked and after.sum() <= (1 - MIN_SIMILARITY) * len(runs):
        after = before
    with np.errstate(over="ignore"):
        own = _mixed(runs[after] ^ np.array([path], "int64").view("uint64"))
    return np.packbits(after).tobytes(), order_minhash(own, max(1, (LINKED_PICKS if linked else FURTHER_PICKS) // comparisons), 1)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts that follow a first one with it; rows come sorted, first texts first."""
    head, head_runs, group = [], None, None
    for batch in batches:
        rows = []
        *columns, texts = (c.to_pylist() for c in batch.columns)
        split = [words(t) for t in texts]
        for first, part, is_member, member, path, left, comparisons, own, hashes in zip(*columns, split, _word_hashes(split)):
            runs = word_runs(hashes)
            if not is_member:
                head, head_runs, group = own, runs, (first, part)
            elif group == (first, part):
                linked = alike(head, own)
                rows.append((first, member, linked, path, *_further_picks(runs, left, head_runs, linked, path, comparisons)))
        columns = list(zip(*rows)) or [()] * 6
        types = pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "linked", "path", "left", "picks"])


def confirmed_links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``(a, b)`` for texts ``(id, text)`` found alike, ``a < b``, from their first picks ``(id, pick)``."""
    members = members.select("id", "pick", F.lit(0).cast("bigint").alias("path"), F.lit(None).cast("binary").alias("left"))
    links = None
    while True:
        # The first text of each pick that several have: within parts of its members, then among those.
        members = members.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int"))
        in_pick = Window.partitionBy("pick")
        firsts = members.groupBy("pick", "part").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        firsts = firsts.select("pick", "part", F.min("first").over(in_pick).alias("first"), F.max("last").over(in_pick).alias("last"))
        # These tables grow with the collection, so joins never send one whole to all executors.
        shared = firsts.where("first < last").drop("last").hint("merge")
        pairs = members.join(shared, ["pick", "part"]).where("id > first")
        # The path names the first texts that a text was compared with.
        pairs = pairs.groupBy("first", "part", "id", F.xxhash64("path", "first").alias("path")).agg(F.min("left").alias("left"))
        pairs = stored(pairs, "near-duplicate-pairs")
        if links is not None and pairs.isEmpty():
            return links

        # Each text travels to the texts it is compared with; a first one goes to every part that has members.
        wanted = pairs.select("first", "part", F.lit(True).alias("is_member"), "id", "path", "left").union(
            pairs.select("first", "part").distinct().select("first", "part", F.lit(False), "first", F.lit(None), F.lit(None))
        )
        wanted = wanted.groupBy("id").agg(
            F.collect_list(F.struct("first", "part", "is_member", "path", "left")).alias("to"),
            F.count_if("is_member").cast("int").alias("comparisons"),
        )
        # Later comparisons are among these texts only.
        sent = texts.join(wanted.hint("merge"), "id").select("id", "text", "to", "comparisons")
        sent = stored(sent, "near-duplicate-candidates")
        texts = sent.select("id", "text")
        sent = sent.select(F.explode("to").alias("to"), "id", "comparisons", "text")
        sent = sent.select("to.first", "to.part", "to.is_member", "id", "to.path", "to.left", "comparisons", "text")
        sent = sent.repartition("first", "part").sortWithinPartitions("first", "part", "is_member")
        compared = sent.mapInArrow(_compared, "a bigint, b bigint, linked boolean, path bigint, left binary, picks array<bigint>")
        compared = stored(compared, "near-duplicate-compared")
        found = compared.where("linked").select("a", "b")
        links = found if links is None else links.union(found)
        members = compared.select(F.col("b").alias("id"), F.explode("picks").alias("pick"), "path", "left")


def components(links: DataFrame) -> DataFrame:
    """``(id, group_id)`` for the ids in the links ``(a, b)``, ``a < b``: the smallest id each is connected to.

    A group's smallest id itself has no row. Each round first links the smaller
    partners of every id, and the id itself, to the smallest of them. Then it
    moves every link from its smaller end to that end's own smallest partner.
    Both keep the components, and links that become equal merge, so there are
    ever fewer until each group is a star around its smallest id.
    """
    while True:
        nearest = links.withColumn("least", F.min("a").over(Window.partitionBy("b")))
        nearest = nearest.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a < b")
        nearest = stored(nearest.distinct(), "links")
        above = nearest.groupBy(F.col("b").alias("a")).agg(F.min("a").alias("above"))
        # One id may have a large share of all links.
        moved = look_up(nearest, above, "a", "b").select(F.coalesce("above", "a").alias("a"), "b", F.isnotnull("above").alias("moved"))
        links = stored(moved.groupBy("a", "b").agg(F.max("moved").alias("moved")), "links")
        if links.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.max("moved").alias("moved")).where("moved or n > 1").isEmpty():
            return links.select(F.col("b").alias("id"), F.col("a").alias("group_id"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, group_id)`` for each row: the smallest id in its group of near duplicates."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text"))
    signed = texts.select("id", "text", F.md5("text").alias("digest")).mapInArrow(
        _signatures, "id bigint, digest string, picks array<bigint>"
    )
    signed = stored(signed, "near-duplicate-picks")
    # Equal texts act as one, under their smallest id.
    distinct = signed.where("id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("picks").alias("picks"), F.count(F.lit(1)).alias("copies")
    )
    distinct = stored(distinct, "near-duplicate-texts")

    links = confirmed_links(texts, distinct.select("id", F.explode("picks").alias("pick")))
    groups = components(links.distinct())

    by_text = distinct.join(groups, "id", "left").select("digest", F.coalesce("group_id", "id").alias("group_id"), "copies", "id")
    moved = by_text.where("copies > 1 or group_id < id").select("digest", "group_id")
    looked_up = look_up(signed.select("id", "digest"), moved, "digest", "id")
    return looked_up.select("id", F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id")).alias("group_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The first document of each group, with the columns of ``docs``."""
    dropped = duplicate_groups(docs, id_col, text_col).where("group_id < id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti")

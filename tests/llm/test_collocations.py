"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from corpuskit.llm import collocations


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p in phrases.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_matches_a_plain_count(spark):
    dice = random.Random(5)
    words = ["Alpha", "beta", "gamma", "É", "漢字", "d", "e f", "\x00", "x-y"]
    breaks = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", ","]
    texts = ["".join(dice.choice(words) + dice.choice(breaks) for _ in range(dice.randrange(60))) for _ in range(200)]
    rows = [(dice.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("fr", ""), ("fr", " . ")]
    rows += [("en", "one passage that all copies share, word for word")] * 300
    docs = spark.createDataFrame([(i, lang, t, 1, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, lang string, text string, n long, phrase string")
    got = collocations.collocations(docs, min_count=5, top=40)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 5, 40)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.collocations(docs).count() == 0


def test_quicksort_counts_weighted_rows():
    dice = np.random.default_rng(3)
    keys = [dice.integers(0, 4, 500) for _ in range(3)]
    keys[2][:200] = -1
    weights = dice.integers(1, 5, 500)
    got = {(d, *(int(k[p]) for k in keys[:d])): int(n) for d, at, count in collocations.quicksorted(keys, weights, 10, 1) for p, n in zip(at, count)}
    expected = Counter()
    for *row, weight in zip(*keys, weights):
        for d in range(1, 4):
            if row[d - 1] >= 0:
                expected[(d, *map(int, row[:d]))] += int(weight)
    assert got == {k: n for k, n in expected.items() if n >= 10}


def test_suffixes_travel_compressed():
    dice = np.random.default_rng(4)
    names = pa.array([f"wörd{i}" for i in range(300)])
    columns = [names.take(pa.array(dice.integers(0, 300, 20_000))) for _ in range(3)]
    ended = pa.array([None] * 20_000, pa.string())
    langs = pa.array(["", "a b\n", "en", "=%"] * 5_000)
    n, buckets = dice.integers(1, 9, 20_000), dice.integers(0, 5, 20_000) * 2
    packed = collocations.pack_suffixes([langs, *columns, ended], n, buckets)
    assert packed["bucket"].to_pylist() == [0, 2, 4, 6, 8]
    assert packed.nbytes < 8 * 20_000
    keys, words, counts = collocations.unpack_suffixes(pa.Table.from_batches([packed]))
    got = Counter(zip(*[words.take(pa.array(k)).to_pylist() for k in keys[1:4]], counts.tolist()))
    assert got == Counter(zip(*[c.to_pylist() for c in columns], n.tolist()))
    assert (keys[4] == -1).all() and len(set(keys[0].tolist())) == 4


def test_hashes_travel_as_steps():
    keys = np.unique(np.random.default_rng(6).integers(0, 2**24, 15_000).astype("uint64"))
    packed = collocations.pack_keys(keys)
    assert len(packed) < 2 * len(keys)
    assert (collocations.unpack_keys(packed) == keys).all()


def test_languages_with_odd_names(spark):
    rows = [(lang, "one two three four five") for lang in ("", "a b\n", "=%41") for _ in range(6)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    assert sorted(tuple(r) for r in collocations.collocations(docs, min_count=5).collect()) == plain_collocations(rows, 5, 2000)

"""Fingerprints, quality rules, secret scans and mixing against plain Python on small rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from invented import prose
from pyspark.sql import functions as F

from corpuskit.llm import fingerprints, mixing, quality, secrets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_next_document_in_descending_order(make_docs, odd_rows):
    rows = [(i, prose(i, i % 40), "a") for i in range(300)]
    got = {r.id: r.next_text for r in fingerprints.beside_next(make_docs(rows), "doc_id", "text").collect()}
    texts = dict((i, t) for i, t, _ in rows)
    assert got == {i: texts[i - 1 if i else 299] for i in texts}
    assert fingerprints.beside_next(make_docs(odd_rows), "doc_id", "text").count() == len(odd_rows)
    assert fingerprints.beside_next(make_docs([]), "doc_id", "text").count() == 0
    one = fingerprints.beside_next(make_docs([(1, "alone", "a")]), "doc_id", "text").first()
    assert one.next_text == "alone"


def test_fingerprint_containment(make_docs):
    text = prose(5, 3000)
    half = " ".join(text.split()[:1500])
    rows = make_docs([(1, text, "a")]).select(
        fingerprints.sketch(F.col("text")).alias("a"), fingerprints.sketch(F.lit(half)).alias("b"),
        fingerprints.sketch(F.lit(prose(6, 1500))).alias("c"), fingerprints.sketch(F.lit("")).alias("e"),
    )
    near = lambda x, y: fingerprints.containment(F.col(x), F.col(y))
    r = rows.select(near("a", "a"), near("a", "b"), near("b", "c"), near("e", "e"), near("a", "e")).first()
    assert r[0] == 1 and r[1] > 0.99 and r[2] < 0.05 and r[3] == 1 and r[4] == 0


def test_word_statistics(make_docs, odd_rows):
    rows = odd_rows + [(20, "a b c a b c a x\na b\na b\n \n \n#*", "a"), (21, "k k k k k", "a"), (22, "a b a b a", "b")]
    docs = make_docs(rows)
    got = quality.quality(docs, docs.limit(0))
    assert got.columns == [*docs.columns, "quality"] and got.count() == len(rows)
    for r in got.select("text", "quality.*").collect():
        text = r.text or ""
        words = WORDS.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_separates_noise(make_docs):
    clean = [(i, prose(i, 200), "a") for i in range(60)]
    noisy = [(100 + i, prose(i, 200).replace(" ", "%% "), "a") for i in range(20)]
    docs = make_docs(clean + noisy)
    kept = quality.keep_good(docs, docs.where("doc_id < 30"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in clean}
    assert quality.keep_good(docs.limit(0), docs.limit(0)).count() == 0


# Made-up credentials.
KEY, TOKEN, SHARED = "AKIA" + "Q7" * 10, "9f" * 20, "Zx9" * 9


def test_secrets_and_owners(make_docs, odd_rows):
    texts = [f"é token = '{TOKEN}' and {KEY}.", "password: ab secret=token: abcdef", f"see {'Lq4' * 9} here", "API_KEY=x1y2z3"]
    rows = [(30 + i, t, "a") for i, t in enumerate(texts)] + [(40 + i, f"copy {SHARED}", f"s{i}") for i in range(5)]
    docs = make_docs(odd_rows + rows)
    found = {r.id: r for r in secrets.findings(docs).withColumn("all", secrets.listed(F.col("spans"))).collect()}
    assert secrets.findings(docs).count() == docs.count()
    assert found[30].all == "assign:2:51,hex:11:51,access:57:81"
    assert found[31].all == ""
    assert found[32].all == "opaque:4:31" and found[40].all == ""
    assert found[33].all == "assign:0:14"
    clean = secrets.redacted(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    masked = {r.doc_id: r.text for r in clean.collect()}
    assert masked[30] == f"é token = '{'*' * 40}' and {'*' * 24}." and masked[40] == f"copy {SHARED}"
    assert secrets.findings(docs.limit(0)).count() == 0


def plain_targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Share words by weight, cap, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), 1.5 * sum(sizes.values())
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        share, left = left, 0.0
        for s in list(open_):
            target[s] += share * weight[s] / total
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    return target


def test_mix_meets_targets(make_docs, odd_rows):
    rows = [(100 + i, prose(i, 10 + i % 50), f"s{i * i % 7}" if i % 9 else None) for i in range(600)]
    docs = make_docs(odd_rows[:4] + rows)
    plan = mixing.mixing_plan(docs, shards=8).collect()
    source = {i: s for i, _, s in odd_rows[:4] + rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        assert len(r.shards) <= 2
        sizes[source[r.id]] += r.size
        taken[source[r.id]] += r.size * len(r.shards)
        target[source[r.id]] = r.target
    expected = plain_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(expected[s], abs=1e-3)
        assert abs(taken[s] - target[s]) <= 10
    again = {(r.id, tuple(r.shards)) for r in mixing.mixing_plan(docs, shards=8).collect()}
    assert again == {(r.id, tuple(r.shards)) for r in plan}
    mix = mixing.mixed(docs, shards=8)
    assert mix.columns == docs.columns and mix.count() == sum(len(r.shards) for r in plan)
    assert mixing.mixing_plan(docs.limit(0)).count() == 0
    assert mixing.mixing_plan(make_docs(odd_rows)).count() == len(odd_rows)

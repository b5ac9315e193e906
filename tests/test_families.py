"""Petition families (connected components of shared titles or texts) against union-find in Python."""

from __future__ import annotations

from collections import defaultdict

from corpuskit.operators.families import petition_families, shared_text_links
from corpuskit.plans import queries as q


def _union_find(rows):
    parent = {pid: pid for pid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_text = defaultdict(list)
    for pid, abstract, label in rows:
        for kind, text in (("abstract", abstract), ("label", label)):
            if text:
                by_text[(kind, text)].append(pid)
    for pids in by_text.values():
        for other in pids[1:]:
            a, b = find(pids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {pid: find(pid) for pid in parent}
    members = defaultdict(list)
    for pid, root in roots.items():
        members[root].append(pid)
    return {pid: (min(members[root]), len(members[root])) for pid, root in roots.items()}


def test_chains_and_empty_texts(spark):
    # A long chain links through alternating titles and texts; empty texts link nothing.
    rows = [(i, f"t{i // 2}", f"l{(i + 1) // 2}") for i in range(12)] + [(20, "", ""), (21, "", ""), (22, "x", "")]
    df = spark.createDataFrame(rows, "petition_id long, abstract string, label string")
    got = {r["petition_id"]: (r["family_id"], r["family_size"]) for r in petition_families(df, "petition_id", ["abstract", "label"]).collect()}
    assert got == _union_find(rows)
    assert got[11] == (0, 12) and got[20] == (20, 1)


def test_links_hold_numbers_of_shared_texts_only(spark):
    rows = [(1, "a long text", "x"), (2, "a long text", "y"), (3, "other", "y"), (4, "alone", ""), (5, None, "")]
    df = spark.createDataFrame(rows, "petition_id long, abstract string, label string")
    links = shared_text_links(df, "petition_id", ["abstract", "label"])
    assert [t for _, t in links.dtypes] == ["bigint", "bigint"]
    assert sorted(map(tuple, links.collect())) == [(1, 1), (2, 1), (2, 2), (3, 2)]


def test_family_totals_on_a_collection(spark, sf001):
    ranked = q._ranked(spark, sf001).select("petition_id", "abstract", "label", "numberOfSignatures").collect()
    fam = _union_find([(r["petition_id"], r["abstract"], r["label"]) for r in ranked])
    expected = defaultdict(lambda: [0, 0])
    for r in ranked:
        root = fam[r["petition_id"]][0]
        expected[root][0] += 1
        expected[root][1] += r["numberOfSignatures"]
    got = {r["family_id"]: [r["petitions"], r["numberOfSignatures"]] for r in q.family_signature_totals(spark, sf001).collect()}
    assert got == dict(expected)


def test_petition_families_on_collections(spark, sf001, odd):
    for folder in (sf001, odd):
        ranked = q._ranked(spark, folder).select("petition_id", "abstract", "label").collect()
        expected = _union_find([(r["petition_id"], r["abstract"], r["label"]) for r in ranked])
        got = {r["petition_id"]: (r["family_id"], r["family_size"]) for r in q.petition_family_groups(spark, folder).collect()}
        assert got == expected

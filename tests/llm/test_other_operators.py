"""Page text, toxicity, near duplicates, licences, archives and packing on small rows."""

from __future__ import annotations

import io
import random
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
from invented import prose

from corpuskit.llm import html_text, licences, near_duplicates, packing, queries, toxicity, web_archive

STORY = "The old mill stood by the river and it was the pride of the village for more than a hundred years of its life."


def test_page_text():
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>"
        f"<div class='cookie-notice'>{STORY}</div><div><h2>The mill</h2><p>{STORY}\n {STORY}<p>So it is &amp; was.</div>"
        f"<div id=comments><p>{STORY}</p></div><form>{STORY}</form><script>var a='</p>'</script><footer>{STORY}</footer>"
    )
    assert html_text.main_text(page) == f"The mill\n{STORY} {STORY}\nSo it is & was."
    assert html_text.main_text("") == "" and html_text.main_text("<p") == ""


def test_extract_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", f"<article><p>{STORY * 2000}</article>"), (3, "u", "<b>")]
    got = html_text.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.n_chars for r in got) == [0, 0, 0, len(STORY) * 2000]


def test_toxicity_restores_disguised_words(spark):
    # Labels and insults are made up for the test.
    bad = lambda i: f"{prose(i, 40)} you blorfing {prose(i + 1, 30)}" if i % 2 else f"{prose(i, 60)} snarkwit"
    rows = [(i, bad(i) if i % 4 == 0 or i % 4 == 1 else prose(i, 70), int(i % 4 < 2)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fitted(labelled, labelled)
    tests = [(1, "what a sn4rkw1t"), (2, "b l o r f i n g thing"), (3, "s.n.a.r.k.w.i.t"), (4, "blooorfing"), (5, prose(999, 500)), (6, None), (7, "555-3733 #### !!")]
    spaced = ["such a s n a r k w i t", "y o u b l o r f i n g thing", "k a l o m i s n a r k w i t"]
    tests += [(10 + i, text) for i, text in enumerate(spaced)]
    docs = spark.createDataFrame(tests, "doc_id long, text string")
    got = {r.id: r.score for r in toxicity.scored(docs, model).collect()}
    assert min(got[i] for i in (1, 2, 3, 4, 10, 11, 12)) > 0.5 > max(got[i] for i in (5, 6, 7))
    held_down = "blo" + "o" * 40 + "rfing", "s" + "n" * 5000 + "arkwit", "s.n.a.r.k.w.i.t" + "." * 60
    assert min(model.weight(word) for word in held_down) > 0
    nothing = toxicity.fitted(docs.limit(0), labelled.limit(0))
    assert len(toxicity.scored(docs, nothing).collect()) == len(tests)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_banded_distance_equals_full_table():
    dice = random.Random(4)
    for _ in range(3000):
        a = [dice.choice("abcd") for _ in range(dice.randint(0, 24))]
        b = [c for c in a if dice.random() < 0.9] + [dice.choice("abcd") for _ in range(dice.randint(0, 4))]
        dice.random() < 0.3 and dice.shuffle(b)
        most, full = dice.randint(0, 12), edit_distance(a, b)
        assert near_duplicates.banded_distance(a, b, most) == (full if full <= most else None)


def test_near_duplicate_groups(make_docs, odd_rows):
    rows, expected = [], {}
    for family in range(12):
        words = prose(family, 200).split()
        for copy in range(8):
            own, dice = list(words), random.Random(100 * family + copy)
            for _ in range(8 if copy > 1 else 0):
                own[dice.randrange(200)] = f"new{dice.random()}"
            rows.append((1000 + 10 * family + copy, " ".join(own), "a"))
            expected[rows[-1][0]] = 1000 + 10 * family
    got = {r.id: r.group_id for r in near_duplicates.duplicate_groups(make_docs(rows + odd_rows)).collect()}
    assert {i: got[i] for i in expected} == expected
    assert got[8] == 6 and got[5] == 5 and got[None] is None
    docs = make_docs(rows)
    kept = near_duplicates.without_near_duplicates(docs)
    assert set(kept.columns) == set(docs.columns) and kept.count() == 12
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_recall_of_scattered_edits(make_docs):
    # Pairs at the limit of likeness, and nothing else in common.
    rows, alike = [], 0
    for pair in range(400):
        text = prose(5000 + pair, 200).split()
        edited, dice = list(text), random.Random(pair)
        for at in dice.sample(range(200), (20, 30, 38, 40)[pair % 4]):
            edited[at] = f"new{pair}x{at}"
        alike += near_duplicates.alike(text, edited)
        rows += [(2 * pair, " ".join(text), "a"), (2 * pair + 1, " ".join(edited), "a")]
    got = {r.id: r.group_id for r in near_duplicates.duplicate_groups(make_docs(rows)).collect()}
    found = sum(got[2 * pair] == got[2 * pair + 1] for pair in range(400))
    assert alike == 400 and found >= 0.9 * alike


def test_near_copies_around_a_frequent_passage(make_docs):
    # Made-up words: most of each text is a passage that all share, and only pairs share the rest.
    passage, rows = [f"common{j}" for j in range(77)], []
    for pair in range(300):
        text = passage + [f"own{pair}x{j}" for j in range(23)]
        edited, dice = list(text), random.Random(pair)
        for at in dice.sample(range(100), 3):
            edited[at] = f"new{pair}x{at}"
        rows += [(2 * pair, " ".join(text), "a"), (2 * pair + 1, " ".join(edited), "a")]
    got = {r.id: r.group_id for r in near_duplicates.duplicate_groups(make_docs(rows)).collect()}
    assert got == {i: i - i % 2 for i, _, _ in rows}


def test_near_copies_of_an_excerpt(make_docs):
    # The longest text holds all of the excerpt that the others repeat.
    whole = prose(7, 400).split()
    near = [w if j % 50 else f"new{j}" for j, w in enumerate(whole[:200])]
    rows = [(1, " ".join(whole), "a"), (2, " ".join(whole[:200]), "a"), (3, " ".join(near), "a"), (4, " ".join(whole[250:]), "a")]
    got = {r.id: r.group_id for r in near_duplicates.duplicate_groups(make_docs(rows)).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4}


def test_licences(make_docs, odd_rows):
    rows = [(100 + i, "\n".join(prose(50 * i + j, 12) for j in range(20)), "a") for i in range(30)]
    stated = [(200, f"{prose(1, 9)}\n{prose(2, 5)} Released under the MIT License.", "a"), (201, "Licensed under CC BY-NC 4.0.", "a")]
    got = {r.id: r.licences for r in licences.scanned(make_docs(rows + stated + odd_rows)).collect()}
    assert {i: x for i, x in got.items() if x} == {200: ["mit"], 201: ["cc-by-nc-4.0"]}


def test_wrapped_licence_notices(make_docs):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are
# met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    rows = [(100 + i, "\n".join(prose(50 * i + j, 12) for j in range(20)), "a") for i in range(30)]
    stated = [(200 + i, f"{prose(i, 9)}\n\n{notice}\n\n{prose(i, 20)}", "a") for i, notice in enumerate((mit, bsd, gpl))]
    got = {r.id: (r.licences, r.n_paragraphs) for r in licences.scanned(make_docs(rows + stated)).collect() if r.licences}
    assert got == {200: (["mit"], 1), 201: (["bsd-3-clause"], 1), 202: (["gpl-3.0"], 1)}


def test_licence_scan_moves_no_text(make_docs):
    weights = {"mit license": {"mit": 4.0}, "license": {"mit": 1.0, "gpl-3.0": 1.5, "unknown": -1.0}, "gpl": {"gpl-3.0": 4.0}}
    model = licences.LicenceModel(weights, dict.fromkeys(licences.FAMILIES, 0.0), 0.5)
    rows = [
        (1, "Licensed under the MIT License.\n\nReleased under the GPL version 3 or later.\n\nLicensed under the MIT License.", "a"),
        (2, "A license.", "a"), (3, "The GPL is long.", "a"), (4, None, "a"), (4, "Nothing.", "a"), (None, "Licensed under the MIT License.", "a"),
    ]
    scanned = licences.scanned(make_docs(rows), model=model)
    assert "Exchange" not in scanned._jdf.queryExecution().executedPlan().toString()
    got = Counter((r.id, tuple(r.licences), r.n_paragraphs) for r in scanned.collect())
    assert got == Counter([(1, ("gpl-3.0", "mit"), 3), (2, (), 0), (3, (), 0), (4, (), 0), (4, (), 0), (None, ("mit",), 1)])


def test_archives_round_trip(spark):
    rows = [(1, "http://a b/", "<p>é"), (2, "u", "<p>é"), (3, None, None), (4, "u", ""), (5, "u", "x\r\n\r\ny" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archive.archived(pages).collect()}
    for i, _, source in rows:
        payload = (source or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), web_archive.digest(payload))
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    assert web_archive.archived(pages.limit(0)).count() == 0


def test_zip64_directory():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        with archive.open("a", "w", force_zip64=True) as member:
            member.write(b"stored")
        archive.writestr("b", b"packed" * 99, zipfile.ZIP_DEFLATED)
    start, length = web_archive.members(file, len(file.getvalue()))["a"]
    assert file.getvalue()[start : start + length] == b"stored"


def test_packing(make_docs, odd_rows, tokenizer_file):
    from tokenizers import Tokenizer

    rows = odd_rows + [(50 + i, prose(i, 5 * i) + " It's 10% off_now, ΟΔΟΣ!", "a") for i in range(60)]
    got, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed(make_docs(rows), tokenizer_file).collect():
        got[r.id].append((r.start, r.length, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer, expected = Tokenizer.from_file(tokenizer_file), defaultdict(list)
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 2048):
            part = ids[at : at + 2048]
            expected[i].append((at, len(part), part))
    assert {i: sorted(v) for i, v in got.items()} == {i: sorted(v) for i, v in expected.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(length for pieces in expected.values() for _, length, _ in pieces)
    assert len(sequences) <= total // 2048 + 2
    assert packing.packed(make_docs([]), tokenizer_file).count() == 0


def test_checksum_of_token_ids(spark):
    rows = spark.createDataFrame([([5, 70_000, 0],), ([],), ([1],)], "ids array<int>")
    got = [r[0] for r in rows.select(queries.ids_checksum("ids")).collect()]
    assert got == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in ([5, 70_000, 0], [], [1])]


def test_components_of_chains_stars_and_repeated_links(spark):
    chain = [(i * 7 % 53, (i + 1) * 7 % 53) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    links = [(min(p), max(p)) for p in [*chain, *chain, *star, (120, 200), (150, 200)]]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, r) for x, r in root.items() if r < x)
    assert near_duplicates.components(spark.createDataFrame([], "a long, b long")).isEmpty()

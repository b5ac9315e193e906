"""Token files: exact round trips, and ids equal to those of the tokenizer itself."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from corpuskit.llm import token_files
from corpuskit.llm.token_files import TokenFile, WordEncoder, packed_blocks, unpacked_blocks
from corpuskit.operators.sizing import work_folder


@pytest.fixture(scope="module")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(tokenizer_file, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids, 0]


def test_encoder_equals_the_tokenizer(byte_tokenizer):
    from tokenizers import Tokenizer

    dice = random.Random(1)
    # All kinds of white space beside letters of one to four bytes.
    parts = [" ", "  ", "\n", "\t", " ", " ", "　", "\x85", "\x1c", "a", "word", "é", "漢", "😀", "€", ".", "'s", "<|endoftext|>"]
    texts = ["".join(dice.choice(parts) for _ in range(dice.randrange(30))) for _ in range(3000)] + [None, ""]
    ids, lengths = WordEncoder(byte_tokenizer).ids(pa.array(texts))
    plain = Tokenizer.from_file(byte_tokenizer)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        [*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]


@pytest.mark.parametrize("n", [1, 1023, 1024, 5000])
@pytest.mark.parametrize("most", [1, 2, 50_000, 2**32])
def test_blocks_round_trip(n, most):
    dice = np.random.default_rng(n)
    ids = dice.integers(0, most, n).astype("<u4")
    ids[::40] = dice.integers(0, 2**32, len(ids[::40]))  # outliers
    blocks = packed_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks[:-1])])
    assert (unpacked_blocks(b"".join(blocks), starts)[:n] == ids).all()


def test_range_of_a_file():
    ids = np.random.default_rng(1).integers(0, 50_000, 10_000).astype("<u4")
    out = io.BytesIO()
    writer = token_files._Writer(out)
    for start in range(0, 10_000, 2500):
        writer.add(np.array([start]), np.array([False]), ids[start : start + 2500], np.array([2500]))
    writer.close()
    file = TokenFile(out, len(out.getvalue()))
    assert file.ids.tolist() == [0, 2500, 5000, 7500] and file.ends.tolist() == [2500, 5000, 7500, 10_000]
    for start, stop in [(0, 0), (0, 10_000), (1000, 1030), (1024, 2048), (9999, 10_000)]:
        assert (file.read(start, stop) == ids[start:stop]).all()


def test_documents_round_trip_in_order(spark, make_docs, odd_rows, byte_tokenizer):
    docs = make_docs(odd_rows)
    files = token_files.written(docs, byte_tokenizer, work_folder(spark, "token-files"))
    got = sorted(((r.start, r.id, r.ids) for r in token_files.read_back(files).collect()))
    in_order = sorted(((i, t) for i, t, _ in odd_rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    expected, at = [], 0
    for doc_id, text in in_order:
        ids = plain_ids(byte_tokenizer, text)
        expected.append((at, doc_id, ids))
        at += len(ids)
    assert got == expected


def test_empty_table(spark, make_docs, byte_tokenizer):
    files = token_files.written(make_docs([]), byte_tokenizer, work_folder(spark, "token-files"))
    assert token_files.read_back(files).count() == 0

"""Documents built for the tests; all texts, credentials and labels in them are made up."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from invented import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, spans string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Rows of (doc_id, text, source), with further columns whose names operators use too."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, s, None, "x", "y", "z") for i, t, s in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs, empty and blank texts, repeated rows, a very long text."""
    long = prose(1, 30_000)
    return [
        (1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (4, "one", "b"), (4, "one", "b"), (5, long, "b"),
        (6, prose(2, 90), None), (None, prose(3, 80), "a"), (8, prose(2, 90), "a"), (9, "é ünï 漢字 😀 done.", ""),
    ]


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

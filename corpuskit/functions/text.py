"""Column expressions for petition text.

Every function here maps Columns to a Column and runs inside the JVM, so it
stays within whole-stage code generation. None of them needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive cleaning. The digit-free variant drops 0-9 as well.
KEEP_ALNUM = "[^a-z0-9 ]"
KEEP_LETTERS = "[^a-z ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unwrap_value(c: Column | str, field: str = "_value") -> Column:
    """The ``_value`` of a wrapper struct; NULL when the wrapper or value is NULL."""
    return _col(c).getField(field)


def clean_text(c: Column | str, keep_digits: bool = True) -> Column:
    """Normalise text: lower-case, delete all but a-z (0-9) and space, collapse spaces, trim.

    Characters are deleted, not replaced by a space, so newlines, tabs,
    apostrophes, hyphens and non-ASCII letters vanish and may join their
    neighbours: ``re-open`` becomes ``reopen``. NULL stays NULL.
    """
    pattern = KEEP_ALNUM if keep_digits else KEEP_LETTERS
    # Deleting listed characters is several times as fast as a pattern, which only texts beyond ASCII still need.
    listed = "".join(a for a in map(chr, range(128)) if re.match(pattern, a))
    ascii_kept = F.translate(F.lower(_col(c)), listed, "")
    is_ascii = F.octet_length(ascii_kept) == F.char_length(ascii_kept)
    kept = F.when(is_ascii, ascii_kept).otherwise(F.regexp_replace(ascii_kept, pattern, ""))
    return F.trim(F.regexp_replace(kept, "  +", " "))


def tokens(c: Column | str) -> Column:
    """Non-empty pieces of a clean text split on spaces; an empty text has none."""
    return F.array_remove(F.split(_col(c), " "), "")


def word_count(c: Column | str) -> Column:
    """Pieces of a text split at every single space, as BIGINT.

    This is the length rule of the summary output: an empty text has length 1
    and ``' a  b '`` has length 5.
    """
    return F.array_size(F.split(_col(c), " ", -1)).cast("bigint")


def token_count(c: Column | str) -> Column:
    """Number of non-empty tokens of a clean text, as BIGINT."""
    return F.array_size(tokens(c)).cast("bigint")


def count_token(token_array: Column, word: Column | str) -> Column:
    """How many elements of ``token_array`` equal ``word`` exactly, as BIGINT."""
    w = F.lit(word) if isinstance(word, str) else word
    # Removing the word is compiled code, several times as fast as a filter that calls a function for each token.
    others = F.coalesce(F.size(F.array_remove(token_array, w)), F.size(token_array))
    return (F.size(token_array) - others).cast("bigint")


def non_ascii_chars(c: Column | str) -> Column:
    """Number of code points above U+007F in a text."""
    col = _col(c)
    return (F.char_length(col) - F.char_length(F.regexp_replace(col, "[^\\x00-\\x7F]", ""))).cast("bigint")

"""Column helpers shared by the operators: words, stored tables, free column names."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.sizing import work_folder

# White space between words: the space and the control characters 9 to 13.
SPACE_CHARS = " \t\n\x0b\f\r"


def text_or_empty(col: str | Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def words_of(text: Column) -> Column:
    """Words of a text that is not NULL: maximal runs without white space."""
    # Splitting at one plain character is several times as fast as at a pattern.
    for c in SPACE_CHARS[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_count(text: Column) -> Column:
    """Number of words of a text that is not NULL, without building the words where single spaces part them."""
    for c in SPACE_CHARS[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))

    def count(t: Column) -> Column:
        gaps = F.octet_length(t) - F.octet_length(F.replace(t, F.lit(" "), F.lit("")))
        parts = F.size(F.array_remove(F.split(t, " "), ""))
        return F.when(t == "", 0).when(F.contains(t, F.lit("  ")), parts).otherwise(gaps + 1)

    return let(F.trim(text), count).cast("bigint")


def word_ngrams(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words; a shorter text gives one hash of all its words, an empty one none.

    ``words`` is a column or a name bound by ``let``, as it is read for every run.
    """
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, n)]))
    return F.slice(hashed, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared working folder and read it back.

    Later steps then read files that all executors share: a lost executor costs
    a re-read, and values that depend on the layout (row ids) stay as written.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column in ``taken`` has that name."""
    lower = {c.lower() for c in taken}
    while wanted.lower() in lower:
        wanted += "_"
    return wanted


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str, salts: int = 16) -> DataFrame:
    """Left join of ``rows`` with a small ``table`` on ``key``, where one key may hold much of the rows.

    Its rows are dealt out by a salt from ``spread_by``, and each table row
    goes to every salt.
    """
    salted = rows.withColumn("salt", F.coalesce(F.pmod(F.xxhash64(spread_by), F.lit(salts)), F.lit(0)).cast("int"))
    copies = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [key, "salt"], "left").drop("salt")

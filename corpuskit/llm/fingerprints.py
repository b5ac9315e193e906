"""Document fingerprints: scaled sketches of word shingles.

A fingerprint holds the hash of every run of five words whose hash lies below
a fixed fraction of the hash range. It grows with the text, so the share of a
short text that a long one contains can be estimated, and the fingerprint of a
collection is the union of its documents' fingerprints.

Defined cases: a NULL text counts as empty; an empty text has an empty
fingerprint; a text whose shingles all lie above the threshold keeps the
smallest one, so only empty texts have empty fingerprints; a text under five
words is one shingle. Other columns of the input are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from corpuskit.llm.text import let, text_or_empty, word_ngrams, words_of

SHINGLE_WORDS = 5
# Share of the hash range that is kept: 2 ** -KEEP_BITS.
KEEP_BITS = 2
LOWEST = -(2**63)


def sketch(text: Column) -> Column:
    """The kept shingle hashes of a text, as distinct numbers below 2**32 in ascending order."""
    return let(words_of(text), lambda words: let(word_ngrams(words, SHINGLE_WORDS), _kept))


def _kept(shingles: Column) -> Column:
    """Apply the threshold to an array of 64-bit shingle hashes."""
    below = F.filter(shingles, lambda h: h < F.lit(LOWEST + 2 ** (64 - KEEP_BITS)))
    smallest = F.array_compact(F.array(F.array_min(shingles)))
    chosen = let(below, lambda b: F.when(F.size(b) > 0, b).otherwise(smallest))
    # 32 bits below the threshold tell shingles apart well enough and halve the size.
    short = F.transform(chosen, lambda h: F.shiftrightunsigned(F.shiftleft(h, KEEP_BITS), 32))
    return F.sort_array(F.array_distinct(short))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits for each kept hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shorter document's shingles that the other has too, 0 to 1.

    Two empty documents are alike (1); an empty and a non-empty one are not (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return F.when(smaller > 0, shared / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def merged(fingerprints: DataFrame, keys: list[str], hashes: str) -> DataFrame:
    """Union of sketches by ``keys``: one row for each key and kept hash, without duplicates."""
    return fingerprints.select(*keys, F.explode(hashes).alias(hashes)).distinct()


def beside_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text, hashes, next_text, next_hashes)`` with the next document by descending id.

    After the last document comes the first. NULL ids come last; equal ids are
    ordered by text. The ids are cut into ranges of about equal size, each
    sorted in one task; the top document of a range is also sent to the range
    above it, where it follows the lowest document, so every text moves once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / ranges for i in range(1, ranges)] + [1.0]
    # One number for each range reaches the driver.
    near = docs.select(F.percentile_approx("id", cuts, 100 * ranges)).first()[0] or []
    tops = docs.where("id is not null").groupBy(_place(sorted(set(near))).alias("at")).agg(F.max("id").alias("top"))
    tops = sorted(r.top for r in tops.collect())

    place = _place(tops)
    is_top = F.col("id").isin(tops) if tops else F.lit(False)

    def copy(at: Column, guest: int) -> Column:
        return F.struct(at.cast("int").alias("range"), F.lit(guest).alias("guest"))

    highest = F.lit(tops[-1] if tops else None).cast("bigint")
    top = F.col("id").isin(tops) if tops else F.lit(False)
    above = F.when(top & (F.col("id") < highest), copy(place + 1, 1))
    # The first document also follows the very last one. Without ids there is one range.
    first = F.when(F.col("id") == highest if tops else F.lit(True), copy(F.lit(0), 2))
    own = copy(place, 0)
    dealt = docs.withColumn("to", F.explode(F.array_compact(F.array(own, above, first)))).select(
        F.col("to.range").alias("range"), F.col("to.guest").alias("guest"), "id", "text"
    )
    hashed = dealt.repartition("range").withColumn("hashes", sketch(F.col("text")))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("id"), "text")
    following = hashed.withColumns({"next_text": F.lead("text").over(order), "next_hashes": F.lead("hashes").over(order)})
    return following.where("guest = 0").select("id", "text", "hashes", "next_text", "next_hashes")


def _place(tops: list[int]) -> Column:
    """Number of range tops below the id; NULL ids go to the lowest range."""
    if not tops:
        return F.lit(0)
    bounds = F.split(F.lit(" ".join(map(str, tops))), " ").cast("array<bigint>")
    return F.when(F.col("id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b < F.col("id"))))

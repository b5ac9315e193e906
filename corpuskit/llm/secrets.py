"""Secret scans: credential patterns judged by who else holds the same value.

Fixed patterns find assignments (``password = ...``), access keys and long
hexadecimal strings. Other long opaque strings are candidates: each value's
hash is counted over the whole collection by distinct owners and documents. A
value that many owners hold is a widely copied example; one that stays with an
owner or two looks like a live credential and is reported too.

Positions are in code points, ends exclusive. Defined cases: a NULL text counts
as empty; a NULL owner is an owner of its own; repeated rows each get their
findings and count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.text import free_name, let, look_up, stored, text_or_empty

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
OPAQUE = r"[A-Za-z0-9+/_-]{20,}"
# Kind, pattern, group that holds the value (it ends the match), fewest characters of the value.
PATTERNS = (
    ("assign", ASSIGNED, 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# A text without any match of this has no finding of any kind.
ANY = rf"""{ASSIGNED}|AKIA[A-Z0-9]{{16}}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{20}}"""
SPAN = "struct<start:int,kind_no:int,end:int,kind:string,value:string>"
# Values held by more owners than this are examples.
MAX_OWNERS = 2


def spans_of(text: Column, kind_no: int, kind: str, pattern: str, group: int, min_chars: int) -> Column:
    """Leftmost non-overlapping matches as spans, without those whose value is too short."""

    def locate(gaps: Column) -> Column:
        # The text is gap, match, gap, match, ..., gap; a fold adds up the lengths.
        pairs = F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
            gaps.alias("gap"),
        )

        def step(state: Column, m: Column) -> Column:
            start = state["at"] + F.char_length(m["gap"])
            end = start + F.char_length(m["whole"])
            span = F.struct(
                start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"),
                m["value"].alias("value"),
            ).cast(SPAN)
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        # The last gap has no match behind it.
        matches = F.filter(pairs, lambda m: m["whole"].isNotNull())
        return F.aggregate(matches, empty, step, lambda state: state["spans"])

    found = let(F.split(text, pattern), locate)
    return F.filter(found, lambda s: F.char_length(s["value"]) >= min_chars)


def _candidates(text: Column) -> Column:
    """Long strings that mix letters and digits, as secrets do and words do not."""
    found = spans_of(text, len(PATTERNS), "opaque", OPAQUE, 0, 20)
    return F.filter(found, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))


def findings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", max_owners: int = MAX_OWNERS
) -> DataFrame:
    """One row for each document: id, text_key, base and spans (sorted arrays), n_live, n_copied.

    ``base`` has the spans of the fixed patterns, ``spans`` those and the live
    opaque strings. ``text_key`` is the hash of the text, to tell rows with
    equal ids apart. n_live and n_copied count the spans by who holds the value.
    """
    text = F.col("text")
    none = F.array().cast(f"array<{SPAN}>")
    base = F.sort_array(F.concat(*[spans_of(text, i, *p) for i, p in enumerate(PATTERNS)]))
    found = docs.select(F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), text_or_empty(text_col).alias("text"))
    found = found.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        "owner",
        F.xxhash64("text").alias("text_key"),
        F.when(text.rlike(ANY), F.struct(base.alias("base"), _candidates(text).alias("more")))
        .otherwise(F.struct(none.alias("base"), none.alias("more")))
        .alias("found"),
    )
    found = stored(found.select("row", "id", "owner", "text_key", "found.base", "found.more"), "secret-candidates")

    apart = F.filter(
        "more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    )
    each = found.select("row", "id", "owner", F.explode(F.concat("base", apart)).alias("span")).withColumn(
        "value", F.xxhash64("span.value")
    )
    copied = (
        each.select("value", F.struct("owner").alias("owner"), F.struct("id").alias("id"))
        .groupBy("value")
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("id").alias("holders"))
        .where(F.col("owners") > max_owners)
    )
    judged = look_up(each, copied, "value", "row")
    live = F.col("owners").isNull()
    by_row = (
        judged.where(live | (F.col("span.kind_no") < len(PATTERNS)))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list("span")).alias("spans"),
            F.count_if(live).alias("n_live"),
            F.count_if(~live).alias("n_copied"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return found.join(by_row, "row", "left").select(
        "id", "text_key", "base", F.coalesce("spans", none).alias("spans"),
        F.coalesce("n_live", zero).alias("n_live"), F.coalesce("n_copied", zero).alias("n_copied"),
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """All documents with the columns of ``docs``; the value of each finding is masked by asterisks.

    Texts without any match pass through unchanged and are not shuffled.
    """
    found = findings(docs, id_col, text_col, owner_col).where(F.size("spans") > 0)
    found = found.select(F.struct("id", "text_key").alias("key"), "spans").dropDuplicates(["key"])
    suspect = F.coalesce(F.col(text_col).rlike(ANY), F.lit(False))
    key, spans = free_name(docs.columns, "key"), free_name(docs.columns, "spans")
    keyed = docs.where(suspect).withColumn(key, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")))
    both = keyed.join(found.select(F.col("key").alias(key), F.col("spans").alias(spans)), key, "left")

    def mask(text: Column, s: Column) -> Column:
        chars = F.char_length(s["value"])
        return F.overlay(text, F.repeat(F.lit("*"), chars), s["end"] - chars + 1, chars)

    masked = F.aggregate(F.coalesce(F.col(spans), F.array().cast(f"array<{SPAN}>")), F.col(text_col), mask)
    return docs.where(~suspect).unionByName(both.withColumn(text_col, masked).select(docs.columns))

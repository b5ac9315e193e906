"""Word counting, top-k selection and per-record term counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions.text import count_token, tokens
from corpuskit.operators.sizing import broadcast_if_small

# Rows whose words one task sorts for their keywords.
KEYWORD_TASK_ROWS = 20_000


def empty_tokens() -> Column:
    """An empty array of strings, standing in for the tokens of a NULL text."""
    return F.array().cast("array<string>")


def all_tokens(columns: Sequence[str]) -> Column:
    """Tokens of the listed clean columns, concatenated as a bag (NULL texts add none)."""
    return F.concat(*[F.coalesce(tokens(c), empty_tokens()) for c in columns])


def word_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Occurrences of each token over all rows and listed columns: ``(word, frequency)``.

    Every input row counts; merge first to count each distinct text once. The
    count is aggregated per map task before the shuffle, so very common words
    cost one row per task.
    """
    return (
        df.select(F.explode(all_tokens(columns)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def word_frequency_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Occurrences per text column and token: ``(text_column, word, frequency)``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("text_column"), F.coalesce(tokens(c), empty_tokens()).alias("toks")) for c in columns])
    exploded = df.select(F.explode(pairs).alias("p")).select(
        F.col("p.text_column").alias("text_column"), F.explode("p.toks").alias("word")
    )
    return exploded.groupBy("text_column", "word").agg(F.count(F.lit(1)).alias("frequency"))


def add_frequencies(*tables: DataFrame) -> DataFrame:
    """Bag union of frequency tables: ``frequency`` summed per word, a missing side as 0."""
    stacked = tables[0].select("word", F.col("frequency").cast("bigint"))
    for t in tables[1:]:
        stacked = stacked.unionByName(t.select("word", F.col("frequency").cast("bigint")))
    return stacked.groupBy("word").agg(F.sum("frequency").cast("bigint").alias("frequency"))


def frequency_lookup(words: DataFrame, freq: DataFrame, word_col: str = "word") -> DataFrame:
    """Attach ``frequency`` to each row of ``words``, matching exactly; unseen words read 0."""
    found = freq.select(F.col("word").alias(word_col), "frequency")
    return words.join(found, word_col, "left").withColumn("frequency", F.coalesce("frequency", F.lit(0)).cast("bigint"))


def check_top_k_arguments(top_k: int | None, min_letters: int | None) -> None:
    """Reject a NULL or negative ``top_k`` or ``min_letters`` before any job runs."""
    if top_k is None or min_letters is None or top_k < 0 or min_letters < 0:
        raise ValueError("top_k and min_letters must be positive integers")


def eligible_words(freq: DataFrame, min_letters: int = 5, stop_words: DataFrame | None = None) -> DataFrame:
    """Words of at least ``min_letters`` characters (digits count), minus exact stop words."""
    kept = freq.where(F.length("word") >= min_letters)
    if stop_words is not None:
        kept = kept.join(broadcast_if_small(stop_words.select("word")), "word", "left_anti")
    return kept


def top_k_words(
    freq: DataFrame,
    top_k: int,
    min_letters: int = 5,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """The ``top_k`` most frequent eligible words: ``(word_rank, word, frequency)``.

    Order is frequency descending, then word descending in binary order, so a
    tie at the cut-off goes to the later word. Spark plans the sort and limit
    as a bounded top-k per task, not a full sort.
    """
    check_top_k_arguments(top_k, min_letters)
    picked = (
        eligible_words(freq, min_letters, stop_words)
        .orderBy(F.col("frequency").desc(), F.col("word").desc())
        .limit(top_k)
    )
    return picked.select(
        F.row_number().over(_single_rank_window()).cast("int").alias("word_rank"),
        "word",
        F.col("frequency").cast("bigint"),
    )


def _single_rank_window():
    from pyspark.sql import Window

    # The input has at most top_k rows, so a window over one partition is bounded.
    return Window.orderBy(F.col("frequency").desc(), F.col("word").desc())


def top_k_per_group(
    freq: DataFrame,
    group: str,
    top_k: int,
    min_letters: int = 5,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Top-k eligible words within each value of ``group``: ``(group, word_rank, word, frequency)``."""
    from pyspark.sql import Window

    check_top_k_arguments(top_k, min_letters)
    w = Window.partitionBy(group).orderBy(F.col("frequency").desc(), F.col("word").desc())
    ranked = eligible_words(freq, min_letters, stop_words).withColumn("word_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("word_rank") <= top_k).select(group, "word_rank", "word", F.col("frequency").cast("bigint"))


def collect_words(ranked_words: DataFrame) -> list[str]:
    """The words of a small ranked list, in rank order (at most top_k rows reach the driver)."""
    return [r["word"] for r in ranked_words.orderBy("word_rank").select("word").collect()]


def target_counts_long(
    df: DataFrame,
    targets: Sequence[tuple[int, str]],
    columns: Sequence[str],
    id_col: str,
    rank_name: str = "word_rank",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per row and target, the count of whole-token matches over ``columns``, zeros included.

    ``targets`` is a list of (rank, word). One output row per input row and
    target: ``(id, *carry, rank, word, n)``, where ``carry`` names input
    columns kept alongside. Rows are expanded in place by ``explode``, with no
    join and no shuffle.
    """
    keep = [id_col, *carry]
    if not targets:
        return df.select(*keep, F.lit(None).cast("int").alias(rank_name), F.lit(None).cast("string").alias("word"), F.lit(None).cast("bigint").alias("n")).limit(0)
    toks = all_tokens(columns)
    pairs = F.array(*[F.struct(F.lit(r).cast("int").alias(rank_name), F.lit(w).alias("word")) for r, w in targets])
    with_toks = df.select(*keep, toks.alias("_toks"))
    per_target = F.transform(
        pairs,
        lambda p: F.struct(p[rank_name].alias(rank_name), p["word"].alias("word"), count_token(F.col("_toks"), p["word"]).alias("n")),
    )
    return with_toks.select(*keep, F.explode(per_target).alias("t")).select(
        *keep, F.col(f"t.{rank_name}").alias(rank_name), F.col("t.word").alias("word"), F.col("t.n").alias("n")
    )


def listed_word_counts(df: DataFrame, listed: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Per row and listed word, the count of whole-token matches, zeros included: ``(id, entry_no, word, n)``.

    ``listed`` is a table ``(word, entry_no)`` of any size. Each row's tokens are
    read once, for a map of the listed words it uses; the result, which has a row
    for every pair by its definition, is looked up in these maps.
    """
    wanted = broadcast_if_small(listed.select("word").distinct())
    used = record_term_counts(df, columns, id_col, wanted)
    maps = used.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("_counts"))
    pairs = df.select(id_col).join(maps, id_col, "left").crossJoin(listed.select("entry_no", "word"))
    return pairs.select(id_col, "entry_no", "word", F.coalesce(F.try_element_at("_counts", "word"), F.lit(0)).cast("bigint").alias("n"))


def target_counts_wide(df: DataFrame, words: Sequence[str], columns: Sequence[str], id_col: str) -> DataFrame:
    """The term matrix: the id, then one BIGINT column per word in the given order.

    The tokens are split once per row; the counts are then built in a single
    ``select`` so a word named like an input column cannot overwrite it.
    """
    seen: list[str] = []
    for w in words:
        if w not in seen:
            seen.append(w)
    with_toks = df.select(F.col(id_col).alias("_id"), all_tokens(columns).alias("_toks"))
    return with_toks.select(F.col("_id").alias(id_col), *[count_token(F.col("_toks"), w).alias(w) for w in seen])


def record_term_counts(df: DataFrame, columns: Sequence[str], id_col: str, wanted: DataFrame | None = None) -> DataFrame:
    """Sparse term counts: ``(id, word, n)`` for each word a row uses (of ``wanted`` if given), ``n >= 1``."""
    exploded = df.select(id_col, F.explode(all_tokens(columns)).alias("word"))
    if wanted is not None:
        exploded = exploded.join(wanted, "word", "left_semi")
    return exploded.groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("n"))


def row_term_counts(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """The same as :func:`record_term_counts` where no two rows share an id: counted within each row, without a shuffle."""
    # In a sorted text each word is one run; its count is the distance to the next run.
    words = df.select(id_col, F.sort_array(all_tokens(columns)).alias("_words"))
    is_first = F.transform("_words", lambda w, i: F.when((i == 0) | (w != F.get("_words", i - 1)), i))
    starts = words.withColumn("_starts", F.filter(is_first, lambda i: i.isNotNull()))
    counted = F.transform(
        "_starts",
        lambda at, i: F.struct(F.get("_words", at).alias("word"), (F.coalesce(F.get("_starts", i + 1), F.size("_words")) - at).cast("bigint").alias("n")),
    )
    return starts.select(id_col, F.explode(counted).alias("_t")).select(id_col, "_t.word", "_t.n")


def word_document_frequency(df: DataFrame, columns: Sequence[str], measure: str | None = None) -> DataFrame:
    """Per word, rows using it at least once (``petitions``), and their summed ``measure``.

    Each row contributes its distinct tokens once, so the aggregate stays
    partial before the shuffle.
    """
    distinct = F.array_distinct(all_tokens(columns))
    cols = [F.explode(distinct).alias("word")]
    if measure:
        cols.append(F.coalesce(F.col(measure), F.lit(0)).alias("_m"))
    exploded = df.select(*cols)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("petitions")]
    if measure:
        aggs.append(F.sum("_m").cast("bigint").alias("signatures"))
    return exploded.groupBy("word").agg(*aggs)


def record_keywords(
    df: DataFrame, columns: Sequence[str], id_col: str, top: int = 5, min_letters: int = 5, stop_words: DataFrame | None = None
) -> DataFrame:
    """The eligible words that best tell each row apart: ``(id, keyword_rank, word, score)``.

    The score is the word's count in the row times the logarithm of all rows by
    the rows that have the word. Scores that differ by rounding alone count as
    equal; of equal ones the later word comes first. No two rows may share an id.

    All words of a task's rows are sorted by their score, so the number of tasks
    grows with the rows and not the memory of each.
    """
    from pyspark.sql import Window

    spread = eligible_words(word_document_frequency(df, columns), min_letters, stop_words)
    rows = df.count()
    weights = spread.select("word", F.log(F.lit(rows) / F.col("petitions")).alias("_weight"))
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / KEYWORD_TASK_ROWS))
    counts = row_term_counts(df.repartition(parts, id_col), columns, id_col).join(broadcast_if_small(weights), "word")
    scored = counts.select(id_col, "word", (F.col("n") * F.col("_weight")).alias("score"))
    order = Window.partitionBy(id_col).orderBy(F.round("score", 9).desc(), F.col("word").desc())
    ranked = scored.withColumn("keyword_rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("keyword_rank") <= top).select(id_col, "keyword_rank", "word", "score")

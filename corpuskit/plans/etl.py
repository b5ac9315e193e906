"""The end-to-end corpus job.

Raw petition records become three artefacts:

1. ``summary``: one row per merged petition, ``petition_id, abstract_length,
   label_length, numberOfSignatures``, ordered by petition_id (CSV, header).
2. ``frequencies``: every word of the merged petitions with its number of
   occurrences, short words and stop words included (Parquet), for reuse.
3. ``term_matrix``: per merged petition, the count of each of the top-k words,
   one column per word in rank order (CSV, header).

Rejected records (a NULL text wrapper or value) are written apart with the
reason. The plan, and why it holds at scale:

- latest version per record: grouped ``max_by`` with a map-side partial
  aggregate, so a record delivered many times is reduced before the shuffle;
- a first merge on the clean texts pre-aggregates copies and re-proposals of a
  hot petition before lemmatisation, which only has to rewrite distinct texts;
- lemmatisation runs over the distinct vocabulary, and its changed-word map is
  broadcast only when its row count is checked to be small;
- the final merge on the lemmatised texts is again partially aggregated;
- ids come from range partitions plus per-partition offsets (no single-task
  window) and a reliable checkpoint fixes the ranked layout, which all three
  outputs then read;
- top-k is a bounded per-task top-k, and only k words reach the driver to
  name the matrix columns; the matrix is a narrow projection.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators.lemmas import Lexicon, lemmatise_texts
from corpuskit.operators.records import (
    MEASURE,
    PETITION_ID,
    TEXT_COLUMNS,
    extract_text,
    latest_versions,
    merge_duplicates,
    rank_petitions,
    record_summary,
    split_rejected,
)
from corpuskit.operators.sizing import checkpoint_root
from corpuskit.operators.terms import (
    check_top_k_arguments,
    collect_words,
    target_counts_wide,
    top_k_words,
    word_frequency,
)
from corpuskit.sources.artefacts import load_frequency_table, save_frequency_table, write_csv, write_parquet

log = logging.getLogger(__name__)

SUMMARY = "summary"
FREQUENCIES = "frequencies"
TERM_MATRIX = "term_matrix"
REJECTED = "rejected"


@dataclass(frozen=True)
class JobSettings:
    """Settings of the corpus job; the defaults are those of the production run."""

    columns: Sequence[str] = TEXT_COLUMNS
    measure: str = MEASURE
    id_col: str = PETITION_ID
    lemmatise: bool = True
    ignore_stop_words: bool = True
    top_k: int = 20
    min_letters: int = 5
    single_file: bool = False


def merged_petitions(
    records: DataFrame,
    lexicon: Lexicon | None,
    columns: Sequence[str] = TEXT_COLUMNS,
    measure: str = MEASURE,
    latest: bool = True,
    keep_base: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Wrapped records to ``(merged, rejected)``.

    ``merged`` has one row per distinct tuple of clean (lemmatised) texts with
    the measure summed (NULL as 0) and ``records``, the number of records it
    combines. With ``latest``, only the latest version of each ``record_id``
    counts. ``rejected`` holds the records with a NULL text and a ``reason``.
    With ``keep_base`` the current records are persisted, for callers that
    use both results, so the latest-version aggregate runs once.
    """
    base = latest_versions(records) if latest else records
    if keep_base:
        base = base.persist(StorageLevel.MEMORY_AND_DISK)
    accepted, rejected = split_rejected(base, columns)
    clean = extract_text(accepted.select(*columns, measure), columns)
    merged = merge_duplicates(clean, columns, measure)
    if lexicon is not None:
        merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
        lemmatised = lemmatise_texts(merged, lexicon, columns)
        merged = merge_duplicates(lemmatised, columns, measure, count_col="records", count_from="records")
    return merged, rejected


def ranked_petitions(
    records: DataFrame,
    lexicon: Lexicon | None,
    columns: Sequence[str] = TEXT_COLUMNS,
    measure: str = MEASURE,
    id_col: str = PETITION_ID,
    latest: bool = True,
) -> DataFrame:
    """Merged petitions numbered from 0 by measure descending, then texts ascending.

    Columns: id, the text columns, the measure and ``records``.
    """
    merged, _ = merged_petitions(records, lexicon, columns, measure, latest)
    return rank_petitions(merged, columns, measure, id_col)


@dataclass
class JobResult:
    summary: DataFrame
    ranked: DataFrame
    frequencies: DataFrame
    top_words: list[str]
    paths: dict[str, str]


def run_corpus_job(
    spark: SparkSession,
    records: DataFrame,
    out_dir: str,
    stop_words: DataFrame | None,
    lexicon: Lexicon | None,
    settings: JobSettings = JobSettings(),
    latest: bool = True,
) -> JobResult:
    """Run the whole job on wrapped ``records`` and write its artefacts under ``out_dir``.

    Returns the written artefacts read back, so callers see exactly what was
    saved. Rerunning into the same folder replaces every artefact whole.
    """
    check_top_k_arguments(settings.top_k, settings.min_letters)
    if settings.lemmatise and lexicon is None:
        raise ValueError("lemmatisation needs a lexicon of nouns and irregular forms")
    if settings.ignore_stop_words and stop_words is None:
        raise ValueError("the stop-word filter needs a stop-word table")
    checkpoint_root(spark)
    cols = list(settings.columns)
    rejected_path = os.path.join(out_dir, REJECTED)

    merged, rejected = merged_petitions(
        records, lexicon if settings.lemmatise else None, cols, settings.measure, latest, keep_base=True
    )
    write_parquet(rejected, rejected_path)

    ranked = rank_petitions(merged, cols, settings.measure, settings.id_col)
    totals = ranked.agg(F.count(F.lit(1)).alias("merged"), F.sum("records").alias("accepted")).first()
    log.info("records before the merge: %s; merged petitions: %s", totals["accepted"] or 0, totals["merged"])
    result = write_outputs(ranked, word_frequency(ranked, cols), stop_words, out_dir, settings)
    result.paths[REJECTED] = rejected_path
    return result


def write_outputs(
    ranked: DataFrame, frequencies: DataFrame, stop_words: DataFrame | None, out_dir: str, settings: JobSettings
) -> JobResult:
    """Write output 1, the word-frequency table and the term matrix of ranked petitions; each replaces the one before."""
    spark, cols = ranked.sparkSession, list(settings.columns)
    paths = {name: os.path.join(out_dir, name) for name in (SUMMARY, FREQUENCIES, TERM_MATRIX)}
    write_csv(record_summary(ranked, cols, settings.measure, settings.id_col), paths[SUMMARY], settings.single_file)

    save_frequency_table(frequencies, paths[FREQUENCIES])
    saved = load_frequency_table(spark, paths[FREQUENCIES])

    top = top_k_words(
        saved,
        settings.top_k,
        settings.min_letters,
        stop_words if settings.ignore_stop_words else None,
    )
    words = collect_words(top)
    matrix = target_counts_wide(ranked, words, cols, settings.id_col)
    write_csv(matrix, paths[TERM_MATRIX], settings.single_file)

    summary_schema = ", ".join([f"{settings.id_col} bigint"] + [f"{c}_length bigint" for c in cols] + [f"{settings.measure} bigint"])
    summary = spark.read.option("header", True).schema(summary_schema).csv(paths[SUMMARY])
    return JobResult(summary=summary, ranked=ranked, frequencies=saved, top_words=words, paths=paths)


def read_term_matrix(spark: SparkSession, path: str, words: Sequence[str], id_col: str = PETITION_ID) -> DataFrame:
    """Read a written term matrix back with its data-dependent columns typed."""
    schema = ", ".join([f"`{id_col}` bigint"] + [f"`{w}` bigint" for w in words])
    return spark.read.option("header", True).schema(schema).csv(path)


def term_matrix_long(matrix: DataFrame, words: Sequence[str], id_col: str = PETITION_ID) -> DataFrame:
    """Unpivot a wide term matrix to ``(id, word_rank, word, n)``."""
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("word_rank"), F.lit(w).alias("word"), F.col(f"`{w}`").alias("n")) for i, w in enumerate(words)])
    if not words:
        return matrix.select(id_col, F.lit(None).cast("int").alias("word_rank"), F.lit(None).cast("string").alias("word"), F.lit(None).cast("bigint").alias("n")).limit(0)
    return matrix.select(id_col, F.explode(pairs).alias("p")).select(
        id_col, F.col("p.word_rank").cast("int").alias("word_rank"), F.col("p.word").alias("word"), F.col("p.n").cast("bigint").alias("n")
    )

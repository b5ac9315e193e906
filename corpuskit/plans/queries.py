"""Named queries over a collection folder.

Each function takes a session and the folder holding the tables
(``petition_records``, ``petition_feed``, ``lemma_nouns``,
``lemma_exceptions``, ``stop_words``, ``saved_frequencies``,
``watch_words``, ``documents``) and returns a DataFrame. Jobs that write
artefacts write them under the session's checkpoint folder.

Shared vocabulary of the docstrings:

- *current records*: per record_id, the row with the latest retrieved_at;
- *accepted*: current records whose label and abstract wrappers and values
  are all non-NULL;
- *clean*: lower-cased, all but a-z, 0-9 and space deleted, space runs
  collapsed, trimmed;
- *merged petitions*: one row per distinct (abstract, label) of accepted,
  clean, lemmatised texts, signatures summed with NULL as 0, numbered from 0
  by signatures descending, then abstract, then label.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuskit.functions.text import clean_text, tokens, word_count
from corpuskit.operators import families, profiles, sketches, terms
from corpuskit.operators.lemmas import Lexicon, apply_lemmas, changed_words, lemmatise_texts, lemmatise_words, vocabulary
from corpuskit.operators.records import (
    MEASURE,
    PETITION_ID,
    RECORD_KEY,
    TEXT_COLUMNS,
    VERSION,
    extract_text,
    latest_versions,
    merge_duplicates,
    null_text_reason,
    rank_order,
    rank_petitions,
    split_rejected,
    unwrap_values,
)
from corpuskit.operators.sizing import stored, work_folder
from corpuskit.plans import batches, changes, refresh
from corpuskit.plans.etl import (
    JobSettings,
    merged_petitions,
    ranked_petitions as rank_merged,
    read_term_matrix,
    run_corpus_job,
    term_matrix_long,
)
from corpuskit.sources import tables
from corpuskit.sources.artefacts import write_parquet

COLS = list(TEXT_COLUMNS)
TOP_K = 20
MIN_LETTERS = 5
UPSERT_BATCHES = 3
# Parts an earlier state of the petitions from what came later.
CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _lexicon(spark: SparkSession, folder: str) -> Lexicon:
    return Lexicon(tables.read_nouns(spark, folder), tables.read_exceptions(spark, folder))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return latest_versions(tables.read_records(spark, folder))


def _accepted_clean(spark: SparkSession, folder: str) -> DataFrame:
    accepted, _ = split_rejected(_current(spark, folder), COLS)
    return extract_text(accepted, COLS)


def _ranked(spark: SparkSession, folder: str, lemmatise: bool = True) -> DataFrame:
    lexicon = _lexicon(spark, folder) if lemmatise else None
    return rank_merged(tables.read_records(spark, folder), lexicon, COLS)


def _frequency(ranked: DataFrame) -> DataFrame:
    return terms.word_frequency(ranked, COLS)


def _watch_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct watch words as typed, each at its lowest entry_no."""
    return tables.read_watch_words(spark, folder).groupBy("word").agg(F.min("entry_no").alias("entry_no"))


# Records, merging and ranking


def unwrap_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with label and abstract replaced by their ``_value`` (NULL stays NULL)."""
    return unwrap_values(tables.read_records(spark, folder), COLS).select(
        "record_id", "label", "abstract", "numberOfSignatures", "retrieved_at"
    )


def extract_current_text(spark: SparkSession, folder: str) -> DataFrame:
    """Current records with clean label and abstract (no lemmas)."""
    return extract_text(_current(spark, folder), COLS).select("record_id", "label", "abstract", "numberOfSignatures")


def extract_current_text_lemmatised(spark: SparkSession, folder: str) -> DataFrame:
    """Current records with clean, lemmatised label and abstract; NULL texts stay NULL."""
    clean = extract_text(_current(spark, folder), COLS).select("record_id", "label", "abstract", "numberOfSignatures")
    changes = changed_words(vocabulary(clean, COLS), _lexicon(spark, folder))
    return apply_lemmas(clean, changes, COLS)


def clean_letters_only(spark: SparkSession, folder: str) -> DataFrame:
    """Current records cleaned with digits deleted too."""
    return extract_text(_current(spark, folder), COLS, keep_digits=False).select(
        "record_id", "label", "abstract", "numberOfSignatures"
    )


def tokenise_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of the clean texts of current records, numbered from 1 per text."""
    clean = extract_text(_current(spark, folder), COLS)
    per_col = F.array(*[F.struct(F.lit(c).alias("text_column"), tokens(c).alias("toks")) for c in COLS])
    exploded = clean.select("record_id", F.explode(per_col).alias("t")).select(
        "record_id", F.col("t.text_column").alias("text_column"), F.posexplode("t.toks").alias("pos", "token")
    )
    return exploded.select("record_id", "text_column", (F.col("pos") + 1).cast("int").alias("token_no"), "token")


def current_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each clean text of current records: pieces split at single spaces."""
    clean = extract_text(_current(spark, folder), COLS)
    return clean.select("record_id", word_count("label").alias("label_length"), word_count("abstract").alias("abstract_length"))


def merged_without_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted current records merged on clean (abstract, label): signatures and record counts."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), None, COLS)
    return merged.select("abstract", "label", "numberOfSignatures", "records")


def merged_with_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted current records merged on clean, lemmatised (abstract, label)."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    return merged.select("abstract", "label", "numberOfSignatures", "records")


def ranked_petition_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Merged petitions with their texts and gap-free ids."""
    return _ranked(spark, folder).select(PETITION_ID, "abstract", "label", "numberOfSignatures")


def top_petitions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` first merged petitions in rank order, with their ids.

    Only the first ``n`` rows of the order matter, so this is a bounded top-n
    per task rather than a full ranking.
    """
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    order = rank_order(COLS)
    top = merged.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint").alias(PETITION_ID),
        "abstract", "label", F.col("numberOfSignatures").cast("bigint"),
    )


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, current records, rejected current records and merged petitions, in one row."""
    records = tables.read_records(spark, folder)
    merged, _ = merged_petitions(records, _lexicon(spark, folder), COLS)
    # Whether a record is rejected takes no texts along.
    is_rejected = F.max_by(null_text_reason(COLS).isNotNull(), VERSION)
    by_record = records.groupBy(RECORD_KEY).agg(F.count(F.lit(1)).alias("rows"), is_rejected.alias("rejected"))
    counts = by_record.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("raw_rows"),
        F.count(F.lit(1)).alias("current_records"),
        F.count_if("rejected").alias("rejected"),
    )
    return counts.join(F.broadcast(merged.agg(F.count(F.lit(1)).alias("merged"))))


def duplicate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Clean labels shared by two or more accepted current records."""
    return profiles.duplicate_label_profile(_accepted_clean(spark, folder))


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Clean labels that come from two or more distinct raw spellings."""
    return profiles.label_variants(_current(spark, folder))


def redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once: copies, versions and the change in signatures."""
    return profiles.redelivery_profile(tables.read_records(spark, folder))


def non_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column: how much raw text lies outside ASCII and is deleted by cleaning."""
    return profiles.non_ascii_profile(_current(spark, folder), COLS)


def empty_text_petitions(spark: SparkSession, folder: str) -> DataFrame:
    """Merged petitions whose clean abstract or label is empty."""
    return profiles.empty_texts(_ranked(spark, folder), PETITION_ID)


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of text lengths over merged petitions, with summed signatures."""
    ranked = _ranked(spark, folder)
    summary = ranked.select(*[word_count(c).alias(f"{c}_length") for c in COLS], MEASURE)
    return profiles.length_histogram(summary, COLS)


def petition_family_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Families of merged petitions linked by a shared non-empty label or abstract."""
    return families.petition_families(_ranked(spark, folder), PETITION_ID, COLS)


def family_signature_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per petition family: its smallest petition_id, its petitions and their summed signatures.

    Support for one cause is often split over re-proposals that share a title
    or a text; the family total is that cause's support.
    """
    ranked = _ranked(spark, folder)
    fam = families.petition_families(ranked, PETITION_ID, COLS)
    with_sigs = fam.join(ranked.select(PETITION_ID, MEASURE), PETITION_ID)
    return with_sigs.groupBy("family_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("petitions"),
        F.coalesce(F.sum(MEASURE), F.lit(0)).cast("bigint").alias(MEASURE),
    )


def merge_audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted current record: ``(petition_id, record_id, raw_label)``.

    The long form of the merge audit: which merged petition each record went
    into. Unlike the per-petition arrays of :func:`merge_audit`, no row grows
    with the size of a petition, so it suits petitions that merge very many
    records.
    """
    records = tables.read_records(spark, folder)
    lexicon = _lexicon(spark, folder)
    current = latest_versions(records)
    accepted, _ = split_rejected(current, COLS)
    clean = extract_text(accepted.withColumn("raw_label", F.col("label._value")), COLS).select(
        "record_id", "raw_label", *COLS, MEASURE
    )
    # The records are cleaned once and lemmatised once, for the petitions and the audit.
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    # Records find their petition by a digest of its texts, which is shorter than most texts.
    lemmatised = stored(lemmatise_texts(clean, lexicon, COLS).withColumn("digest", _pair_digest()), "audited-records")
    clean.unpersist()
    members = lemmatised.select("record_id", "raw_label", "digest")
    ranked = rank_petitions(merge_duplicates(lemmatised, COLS), COLS).select(PETITION_ID, _pair_digest())
    return members.join(ranked, "digest").select(PETITION_ID, "record_id", "raw_label")


def _pair_digest() -> Column:
    # Clean texts hold only a-z, 0-9 and space, so "|" joins the pair without ambiguity.
    return F.unhex(F.sha2(F.concat_ws("|", *COLS), 256)).alias("digest")


def merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged petition: its current records, their ids, and distinct raw labels.

    ``record_ids`` holds every id of a petition in one array value, built from
    per-task partial sets; see :func:`merge_audit_records` for the long form.
    """
    audited = merge_audit_records(spark, folder)
    return audited.groupBy(PETITION_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sort_array(F.collect_set("record_id")).alias("record_ids"),
        F.count_distinct("raw_label").cast("bigint").alias("raw_labels"),
    )


def lemma_merge_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Merged petitions formed from two or more distinct un-lemmatised clean pairs."""
    pairs, _ = merged_petitions(tables.read_records(spark, folder), None, COLS)
    lemmatised = lemmatise_texts(pairs.persist(StorageLevel.MEMORY_AND_DISK), _lexicon(spark, folder), COLS)
    merged = merge_duplicates(lemmatised, COLS, count_col="pairs")
    return rank_petitions(merged, COLS).where(F.col("pairs") >= 2).select(PETITION_ID, "pairs")


# Changes over time


def petition_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The id and signatures of every merged petition before 2026 and now, since new deliveries change the ids."""
    return changes.petition_crosswalk(tables.read_records(spark, folder), _cutoff(), _lexicon(spark, folder), COLS)


def screen_new_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Each record first delivered since 2026 against the petitions before: a repeat, a known title or new."""
    records, lexicon = tables.read_records(spark, folder), _lexicon(spark, folder)
    existing = rank_merged(records.where(F.col("retrieved_at") < _cutoff()), lexicon, COLS)
    index = changes.PetitionIndex(existing, work_folder(spark, "petition-index"))
    return index.screened(changes.clean_proposals(changes.new_records(records, _cutoff()), lexicon))


def _cutoff() -> Column:
    return F.timestamp_seconds(F.lit(CUTOFF.timestamp()))


# Word counts and top-k


def word_frequency_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies of merged petitions without lemmas."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), None, COLS)
    return terms.word_frequency(merged, COLS)


def word_frequency_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies of merged petitions (no lemmas), per text column."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), None, COLS)
    return terms.word_frequency_by_column(merged, COLS)


def corpus_frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies of merged, lemmatised petitions: the table the job saves."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    return terms.word_frequency(merged, COLS)


def watch_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Each watch-list entry with its corpus frequency, matched exactly; unseen words read 0."""
    watch = tables.read_watch_words(spark, folder)
    return terms.frequency_lookup(watch, corpus_frequency_table(spark, folder)).select("entry_no", "word", "frequency")


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words, total tokens and words seen once in the corpus frequency table."""
    freq = corpus_frequency_table(spark, folder)
    return freq.agg(
        F.count(F.lit(1)).cast("bigint").alias("words"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count_if(F.col("frequency") == 1).cast("bigint").alias("singletons"),
    )


def top_words(
    spark: SparkSession, folder: str, top_k: int | None = TOP_K, min_letters: int | None = MIN_LETTERS
) -> DataFrame:
    """The ``top_k`` most common words of ``min_letters`` or more characters, stop words left out.

    NULL and negative arguments are rejected before any data is read.
    """
    terms.check_top_k_arguments(top_k, min_letters)
    return terms.top_k_words(corpus_frequency_table(spark, folder), top_k, min_letters, tables.read_stop_words(spark, folder))


def top_words_short(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most common words of 2 or more characters with the stop list off."""
    return terms.top_k_words(corpus_frequency_table(spark, folder), TOP_K, 2, None)


def top_words_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most common eligible words of titles and of texts (no lemmas), ranked separately."""
    freq = word_frequency_per_column(spark, folder)
    return terms.top_k_per_group(freq, "text_column", TOP_K, MIN_LETTERS, tables.read_stop_words(spark, folder))


def top_words_from_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Top words picked from the saved frequency table, without recounting."""
    saved = tables.read_saved_frequencies(spark, folder)
    return terms.top_k_words(saved, TOP_K, MIN_LETTERS, tables.read_stop_words(spark, folder))


def incremental_frequency_update(spark: SparkSession, folder: str) -> DataFrame:
    """Saved frequencies plus the counts of the current corpus, which replace the saved table.

    The sums are written beside the table first, as a table cannot be read and
    overwritten at once; a run that stops in between leaves one of them whole.
    """
    from corpuskit.sources.artefacts import load_frequency_table, save_frequency_table

    target = work_folder(spark, "frequencies")
    save_frequency_table(tables.read_saved_frequencies(spark, folder), target)
    combined = terms.add_frequencies(load_frequency_table(spark, target), corpus_frequency_table(spark, folder))
    updated = work_folder(spark, "frequencies-updated")
    save_frequency_table(combined, updated)
    save_frequency_table(load_frequency_table(spark, updated), target)
    return load_frequency_table(spark, target)


def watch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per merged petition and distinct watch word, its whole-token count, zeros included."""
    return terms.listed_word_counts(_ranked(spark, folder), _watch_targets(spark, folder), COLS, PETITION_ID)


def word_petition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, the number of merged petitions using it at least once."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    return terms.word_document_frequency(merged, COLS)


def word_signature_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, the petitions using it and their summed signatures (each petition once)."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    return terms.word_document_frequency(merged, COLS, measure=MEASURE)


def top_words_by_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 eligible words with the most signatures behind them, each petition counted once per word.

    Eligible as in the job's top-k (5 or more characters, not a stop word);
    ordered by signatures descending, then word descending.
    """
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    totals = terms.word_document_frequency(merged, COLS, measure=MEASURE)
    eligible = terms.eligible_words(totals, MIN_LETTERS, tables.read_stop_words(spark, folder))
    order = [F.col("signatures").desc(), F.col("word").desc()]
    top = eligible.orderBy(*order).limit(TOP_K)
    # At most TOP_K rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("word_rank"), "word", "signatures", "petitions"
    )


def top_word_reach(spark: SparkSession, folder: str) -> DataFrame:
    """For each top word: petitions using it, its occurrences and those petitions' signatures."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    merged = merged.persist()
    top = terms.top_k_words(terms.word_frequency(merged, COLS), TOP_K, MIN_LETTERS, tables.read_stop_words(spark, folder))
    ranked_words = [(r["word_rank"], r["word"]) for r in top.collect()]
    long = terms.target_counts_long(merged, ranked_words, COLS, COLS[0], carry=[MEASURE])
    return long.groupBy("word_rank", "word").agg(
        F.count_if(F.col("n") > 0).cast("bigint").alias("petitions"),
        F.sum("n").cast("bigint").alias("occurrences"),
        F.coalesce(F.sum(F.when(F.col("n") > 0, F.col(MEASURE))), F.lit(0)).cast("bigint").alias("signatures"),
    )


def petition_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse per-petition term counts over clean, lemmatised texts."""
    return terms.row_term_counts(_ranked(spark, folder), COLS, PETITION_ID)


def petition_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The five words that best tell each merged petition apart from the others."""
    return terms.record_keywords(_ranked(spark, folder), COLS, PETITION_ID, 5, MIN_LETTERS, tables.read_stop_words(spark, folder))


def word_share_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which words petitions use more or less than in the run whose frequency table was saved."""
    return changes.word_share_changes(tables.read_saved_frequencies(spark, folder), corpus_frequency_table(spark, folder))


def stop_word_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stop-word tokens in titles and texts of merged petitions."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    return profiles.stop_word_share(merged, tables.read_stop_words(spark, folder), COLS)


# Lemmas


def _current_clean_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract_text(_current(spark, folder), COLS).select(*COLS)


def lemmatise_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct clean word of current records mapped to its noun lemma."""
    vocab = vocabulary(_current_clean_texts(spark, folder), COLS)
    return lemmatise_words(vocab, _lexicon(spark, folder))


def lemma_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per word the lexicon changes: its lemma and number of tokens in current records."""
    counts = terms.word_frequency(_current_clean_texts(spark, folder), COLS)
    changes = changed_words(counts.select("word"), _lexicon(spark, folder))
    return counts.join(changes, "word").select("word", "lemma", F.col("frequency").cast("bigint").alias("occurrences"))


# Approximate answers


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 top eligible words from mergeable sketches of fixed size, each within 0.01% of all tokens."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    toks = merged.select(F.explode(terms.all_tokens(COLS)).alias("word"))
    eligible = terms.eligible_words(toks, MIN_LETTERS, tables.read_stop_words(spark, folder))
    # At most TOP_K rows reach this window.
    place = F.row_number().over(Window.orderBy(F.col("estimate").desc(), F.col("word").desc()))
    return sketches.frequent_items(eligible, TOP_K).select(place.cast("int").alias("word_rank"), "word", "estimate")


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words of merged petitions, from an HLL sketch (about 0.2% standard error).

    Merging never adds or removes a word, so the merged vocabulary is the set
    of lemmas of the accepted current texts' words; no merge is run.
    """
    clean = _accepted_clean(spark, folder).select(*COLS)
    lemmas = lemmatise_words(vocabulary(clean, COLS), _lexicon(spark, folder)).select("lemma")
    return lemmas.agg(sketches.distinct_estimate(F.col("lemma")).alias("words_estimate"))


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of merged petitions, from lemmatised current texts without merging them."""
    clean = _accepted_clean(spark, folder).select(*COLS)
    lexicon = _lexicon(spark, folder)
    lemmatised = apply_lemmas(clean, changed_words(vocabulary(clean, COLS), lexicon), COLS)
    # Clean texts hold only a-z, 0-9 and space, so "|" joins the pair without ambiguity.
    pair = F.concat_ws("|", *COLS)
    return lemmatised.agg(sketches.distinct_estimate(pair).alias("petitions_estimate"))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of text lengths of merged petitions."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    qs = [0.5, 0.9, 0.99]
    per_col = F.array(*[F.struct(F.lit(c).alias("text_column"), word_count(c).alias("len")) for c in COLS])
    exploded = merged.select(F.explode(per_col).alias("t")).select("t.text_column", "t.len")
    agg = exploded.groupBy("text_column").agg(F.percentile_approx("len", qs, 10000).alias("v"))
    return agg.select(
        "text_column",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z"),
    ).select("text_column", F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("quantile_value"))


def approx_signature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9, 0.99 and 0.999 quantiles of merged signature totals."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    qs = [0.5, 0.9, 0.99, 0.999]
    agg = merged.agg(F.percentile_approx(MEASURE, qs, 100000).alias("v"))
    return agg.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("quantile_value")
    )


def approx_watch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus counts of distinct watch words from a count-min sketch; never below the truth."""
    merged, _ = merged_petitions(tables.read_records(spark, folder), _lexicon(spark, folder), COLS)
    toks = merged.select(F.explode(terms.all_tokens(COLS)).alias("word"))
    depth, width = sketches.sketch_depth(0.001), sketches.sketch_width(0.0005)
    sketch = sketches.count_min_sketch(toks, "word", depth, width)
    watch = tables.read_watch_words(spark, folder).groupBy("word").agg(F.min("entry_no").alias("entry_no"))
    return sketches.sketch_estimates(watch, sketch, "word", depth, width).select("entry_no", "word", "estimate")


# Feed


# Whole jobs


def _run_job(spark: SparkSession, folder: str, lemmatise: bool = True):
    out = work_folder(spark, "corpus-job")
    return run_corpus_job(
        spark,
        tables.read_records(spark, folder),
        out,
        tables.read_stop_words(spark, folder),
        _lexicon(spark, folder) if lemmatise else None,
        JobSettings(lemmatise=lemmatise),
    )


def corpus_job_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job; returns output 1 as written (ids, lengths, signatures)."""
    return _run_job(spark, folder).summary


def corpus_job_summary_without_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with lemmatisation off; returns output 1 as written."""
    return _run_job(spark, folder, lemmatise=False).summary


def corpus_job_frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job; returns the saved word-frequency table as written."""
    return _run_job(spark, folder).frequencies


def corpus_job_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job; returns the written term matrix unpivoted to (petition_id, word_rank, word, n)."""
    result = _run_job(spark, folder)
    matrix = read_term_matrix(spark, result.paths["term_matrix"], result.top_words)
    return term_matrix_long(matrix, result.top_words)


# Shared documents


def _document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in petitions: label is the first line, abstract the rest, signatures n_chars."""
    docs = tables.read_documents(spark, folder, ["text", "n_chars"]).where(F.col("text").isNotNull())
    first_line = F.substring_index("text", "\n", 1)
    rest = F.when(F.instr("text", "\n") > 0, F.expr("substr(text, instr(text, '\n') + 1)")).otherwise(F.lit(""))
    return docs.select(
        F.struct(first_line.alias("_value")).alias("label"),
        F.struct(rest.alias("_value")).alias("abstract"),
        F.col("n_chars").cast("bigint").alias(MEASURE),
    )


def documents_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Output 1 of the job, without lemmas, on stand-in petitions built from documents."""
    ranked = rank_merged(_document_records(spark, folder), None, COLS, latest=False)
    return ranked.select(PETITION_ID, *[word_count(c).alias(f"{c}_length") for c in COLS], F.col(MEASURE).cast("bigint"))


def documents_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over all documents cleaned by the petition rules; nothing merged."""
    docs = tables.read_documents(spark, folder, ["text"]).where(F.col("text").isNotNull())
    return terms.word_frequency(docs.select(clean_text("text").alias("text")), ["text"])


def documents_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text cleaned by the petition rules, with its token count."""
    docs = tables.read_documents(spark, folder, ["doc_id", "text"])
    cleaned = docs.select("doc_id", clean_text("text").alias("text"))
    return cleaned.select("doc_id", "text", F.array_size(tokens("text")).cast("bigint").alias("tokens"))


# Monthly increments


def monthly_frequency_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month (UTC) of retrieval: that month's rows merged and counted as one batch.

    The counts are added to a saved table month by month and returned as saved.
    """
    saved = work_folder(spark, "monthly-frequencies")
    batches.add_months(tables.read_records(spark, folder), _lexicon(spark, folder), saved, COLS)
    return batches.load_increments(spark, saved)


def monthly_corpus_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job's outputs kept current month by month; returns the state after each month."""
    out = work_folder(spark, "corpus-refresh")
    refresh.refresh_corpus(
        tables.read_records(spark, folder), out, tables.read_stop_words(spark, folder), _lexicon(spark, folder), JobSettings()
    )
    return refresh.month_states(spark, out)


def upsert_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """All deliveries upserted into a latest-version table, in several batches that mix older and newer versions."""
    records, table = tables.read_records(spark, folder), work_folder(spark, "latest-records")
    for batch in range(UPSERT_BATCHES):
        batches.upsert_latest(records.where(F.pmod(F.xxhash64("retrieved_at"), F.lit(UPSERT_BATCHES)) == batch), table)
    return batches.read_latest_table(spark, table)

"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is one SELECT over the input tables registered as views under
their own names (``petition_records``, ``petition_feed``, ``lemma_nouns``,
``lemma_exceptions``, ``stop_words``, ``saved_frequencies``, ``watch_words``,
``documents``). The statements are plain and row-at-a-time where that is the
clearest way to say what a result is; they are specifications for tests, not
plans. Shared steps are built once below and composed into each statement.
"""

from __future__ import annotations


def clean(expr: str, keep_digits: bool = True) -> str:
    """Cleaning rule: lower-case, delete all but a-z (0-9) and space, collapse spaces, trim."""
    keep = "[^a-z0-9 ]" if keep_digits else "[^a-z ]"
    return f"trim(regexp_replace(regexp_replace(lower({expr}), '{keep}', '', 'g'), ' +', ' ', 'g'))"


def toks(expr: str) -> str:
    """Non-empty pieces of a clean text split on spaces."""
    return f"list_filter(string_split({expr}, ' '), lambda t: t <> '')"


# Current records (latest retrieved_at per record_id), accepted ones, and their clean texts.
_CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY retrieved_at DESC) AS rn
    FROM petition_records)
  WHERE rn = 1
)"""

_ACCEPTED_CLEAN = f"""
acc AS (
  SELECT record_id, label._value AS raw_label, abstract._value AS raw_abstract, numberOfSignatures
  FROM cur
  WHERE label IS NOT NULL AND label._value IS NOT NULL AND abstract IS NOT NULL AND abstract._value IS NOT NULL
),
cln AS (
  SELECT record_id, raw_label, {clean("raw_abstract")} AS abstract, {clean("raw_label")} AS label, numberOfSignatures
  FROM acc
)"""

# The noun lemma of every word of a vocabulary CTE named ``vocab(word)``.
_LEMMAS = """
rules(old, new, ri) AS (
  VALUES ('s', '', 1), ('ses', 's', 2), ('ves', 'f', 3), ('xes', 'x', 4), ('zes', 'z', 5),
         ('ches', 'ch', 6), ('shes', 'sh', 7), ('men', 'man', 8), ('ies', 'y', 9)
),
rr(word, round, path, form) AS (
  SELECT v.word, 1, [r.ri], left(v.word, length(v.word) - length(r.old)) || r.new
  FROM vocab v JOIN rules r ON suffix(v.word, r.old)
  WHERE v.word NOT IN (SELECT word FROM lemma_exceptions)
  UNION ALL
  SELECT rr.word, rr.round + 1, list_append(rr.path, r.ri), left(rr.form, length(rr.form) - length(r.old)) || r.new
  FROM rr JOIN rules r ON suffix(rr.form, r.old)
),
allc AS (
  SELECT word, 1 AS round, [0] AS path, word AS form FROM vocab
  UNION ALL SELECT word, round, path, form FROM rr
  UNION ALL SELECT e.word, 1, [e.ord], e.lemma FROM lemma_exceptions e WHERE e.word IN (SELECT word FROM vocab)
),
best AS (
  SELECT word, first(form ORDER BY round, length(form), path) AS form
  FROM allc WHERE form IN (SELECT lemma FROM lemma_nouns)
  GROUP BY word
),
lem AS (
  SELECT v.word, coalesce(b.form, v.word) AS lemma FROM vocab v LEFT JOIN best b USING (word)
),
lmap AS (
  SELECT coalesce(map_from_entries(list((word, lemma))), map_from_entries([('', '')][1:0])) AS m
  FROM lem WHERE lemma <> word
)"""


def _lemmatised(src: str, key_cols: str) -> str:
    """CTE ``lemc``: rows of ``src`` with abstract and label replaced token by token by their lemma."""
    return f"""
lemc AS (
  SELECT {key_cols},
    CASE WHEN s.abstract IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(s.abstract, ' '), lambda t: coalesce(map_extract_value(lmap.m, t), t)), ' ') END AS abstract,
    CASE WHEN s.label IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(s.label, ' '), lambda t: coalesce(map_extract_value(lmap.m, t), t)), ' ') END AS label
  FROM {src} s, lmap
)"""


def _vocab_of(src: str) -> str:
    return f"""
vocab AS (
  SELECT DISTINCT w AS word FROM (
    SELECT unnest({toks("abstract")}) AS w FROM {src}
    UNION ALL SELECT unnest({toks("label")}) FROM {src})
)"""


# Merged petitions with lemmas (``merged``), ranked (``ranked``), and their word frequencies (``freq``).
_MERGED_LEMMATISED = (
    "WITH RECURSIVE"
    + _CURRENT
    + ","
    + _ACCEPTED_CLEAN
    + ","
    + _vocab_of("cln")
    + ","
    + _LEMMAS
    + ","
    + _lemmatised("cln", "s.record_id, s.raw_label, s.numberOfSignatures")
    + """,
merged AS (
  SELECT abstract, label, sum(coalesce(numberOfSignatures, 0))::BIGINT AS numberOfSignatures, count(*)::BIGINT AS records
  FROM lemc GROUP BY abstract, label
),
ranked AS (
  SELECT (row_number() OVER (ORDER BY numberOfSignatures DESC, abstract, label) - 1)::BIGINT AS petition_id, *
  FROM merged
),
ptok AS (
  SELECT petition_id, numberOfSignatures, unnest(list_concat("""
    + toks("abstract")
    + ", "
    + toks("label")
    + """)) AS word FROM ranked
),
freq AS (
  SELECT word, count(*)::BIGINT AS frequency FROM ptok GROUP BY word
),
eligible AS (
  SELECT * FROM freq WHERE length(word) >= 5 AND word NOT IN (SELECT word FROM stop_words)
),
topw AS (
  SELECT row_number() OVER (ORDER BY frequency DESC, word DESC)::INTEGER AS word_rank, word, frequency
  FROM eligible ORDER BY frequency DESC, word DESC LIMIT 20
)"""
)

_MERGED_PLAIN = (
    "WITH"
    + _CURRENT
    + ","
    + _ACCEPTED_CLEAN
    + """,
merged AS (
  SELECT abstract, label, sum(coalesce(numberOfSignatures, 0))::BIGINT AS numberOfSignatures, count(*)::BIGINT AS records
  FROM cln GROUP BY abstract, label
),
ranked AS (
  SELECT (row_number() OVER (ORDER BY numberOfSignatures DESC, abstract, label) - 1)::BIGINT AS petition_id, *
  FROM merged
),
coltok AS (
  SELECT 'abstract' AS text_column, unnest("""
    + toks("abstract")
    + """) AS word FROM merged
  UNION ALL SELECT 'label', unnest("""
    + toks("label")
    + """) FROM merged
),
freq AS (
  SELECT word, count(*)::BIGINT AS frequency FROM coltok GROUP BY word
)"""
)

_SUMMARY = """
SELECT petition_id, len(string_split(abstract, ' '))::BIGINT AS abstract_length,
       len(string_split(label, ' '))::BIGINT AS label_length, numberOfSignatures
FROM ranked"""

# Feed lines classified by the first failing rule, with the record of valid lines.
_FEED = """
WITH f AS (SELECT feed_file, line_no, payload, try_cast(payload AS JSON) AS j FROM petition_feed),
t AS (
  SELECT *, json_type(j) AS jt,
    json_type(j, '$.label') AS lt, json_type(j, '$.label._value') AS lv,
    json_type(j, '$.abstract') AS at_, json_type(j, '$.abstract._value') AS av,
    json_type(j, '$.numberOfSignatures') AS nt
  FROM f
),
c AS (
  SELECT *, CASE
    WHEN j IS NULL OR jt IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN lt IS DISTINCT FROM 'OBJECT' OR at_ IS DISTINCT FROM 'OBJECT' OR lv IS NULL OR av IS NULL
         OR lv = 'NULL' OR av = 'NULL' THEN 'missing_text'
    WHEN lv NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR av NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_text'
    WHEN nt IS NOT NULL AND nt <> 'NULL' AND NOT (
         (nt = 'UBIGINT' AND try_cast(json_extract_string(j, '$.numberOfSignatures') AS BIGINT) IS NOT NULL)
      OR (nt = 'BIGINT' AND try_cast(json_extract_string(j, '$.numberOfSignatures') AS BIGINT) >= 0)
      OR (nt = 'DOUBLE' AND try_cast(json_extract_string(j, '$.numberOfSignatures') AS DOUBLE) >= 0
          AND try_cast(json_extract_string(j, '$.numberOfSignatures') AS DOUBLE) = floor(try_cast(json_extract_string(j, '$.numberOfSignatures') AS DOUBLE))))
      THEN 'bad_signatures'
  END AS reason
  FROM t
),
recs AS (
  SELECT feed_file, line_no, json_extract_string(j, '$.label._value') AS label,
         json_extract_string(j, '$.abstract._value') AS abstract,
         CASE WHEN nt IS NULL OR nt = 'NULL' THEN NULL ELSE try_cast(try_cast(json_extract_string(j, '$.numberOfSignatures') AS DOUBLE) AS BIGINT) END AS numberOfSignatures
  FROM c WHERE reason IS NULL
)"""

_DOC_RECORDS = f"""
docs AS (
  SELECT {clean("split_part(text, chr(10), 1)")} AS label,
         {clean("CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, strpos(text, chr(10)) + 1) ELSE '' END")} AS abstract,
         n_chars AS numberOfSignatures
  FROM documents WHERE text IS NOT NULL
)"""


MERGE_DUPLICATES_SQL = (
    "WITH" + _CURRENT + "," + _ACCEPTED_CLEAN + """
SELECT abstract, label, sum(coalesce(numberOfSignatures, 0))::BIGINT AS numberOfSignatures, count(*)::BIGINT AS records
FROM cln GROUP BY abstract, label"""
)

MERGE_DUPLICATES_LEMMATISED_SQL = (
    _MERGED_LEMMATISED + "\nSELECT abstract, label, numberOfSignatures, records FROM merged"
)

RECORD_COUNTS_SQL = (
    _MERGED_LEMMATISED + """
SELECT (SELECT count(*) FROM petition_records)::BIGINT AS raw_rows,
       (SELECT count(DISTINCT record_id) FROM petition_records)::BIGINT AS current_records,
       (SELECT count(*) FROM cur WHERE label IS NULL OR label._value IS NULL OR abstract IS NULL OR abstract._value IS NULL)::BIGINT AS rejected,
       (SELECT count(*) FROM merged)::BIGINT AS merged"""
)

DUPLICATE_LABEL_PROFILE_SQL = (
    "WITH" + _CURRENT + "," + _ACCEPTED_CLEAN + """
SELECT label, count(*)::BIGINT AS records, count(DISTINCT abstract)::BIGINT AS distinct_abstracts,
       sum(coalesce(numberOfSignatures, 0))::BIGINT AS signatures
FROM cln GROUP BY label HAVING count(*) >= 2"""
)

RANKED_PETITIONS_SQL = (
    _MERGED_LEMMATISED + "\nSELECT petition_id, abstract, label, numberOfSignatures FROM ranked"
)

TOP_PETITIONS_BY_SIGNATURES_SQL = (
    _MERGED_LEMMATISED
    + "\nSELECT petition_id, abstract, label, numberOfSignatures FROM ranked WHERE petition_id < 10"
)

WORD_FREQUENCY_SQL = (
    _MERGED_PLAIN + "\nSELECT word, frequency FROM freq"
)

WORD_FREQUENCY_BY_COLUMN_SQL = (
    _MERGED_PLAIN
    + "\nSELECT text_column, word, count(*)::BIGINT AS frequency FROM coltok GROUP BY text_column, word"
)

FREQUENCY_LOOKUP_SQL = (
    _MERGED_LEMMATISED + """
SELECT w.entry_no, w.word, coalesce(f.frequency, 0)::BIGINT AS frequency
FROM watch_words w LEFT JOIN freq f ON f.word = w.word"""
)

VOCABULARY_SIZE_SQL = (
    _MERGED_LEMMATISED + """
SELECT count(*)::BIGINT AS words, coalesce(sum(frequency), 0)::BIGINT AS tokens,
       count(*) FILTER (WHERE frequency = 1)::BIGINT AS singletons FROM freq"""
)

READ_RECORDS_JSON_SQL = (
    _FEED + "\nSELECT feed_file, line_no, label, abstract, numberOfSignatures FROM recs"
)

REJECT_BAD_FEED_LINES_SQL = (
    _FEED + "\nSELECT feed_file, line_no, reason, payload FROM c WHERE reason IS NOT NULL"
)

FEED_FILE_QUALITY_SQL = (
    _FEED + """
SELECT feed_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
  count(*) FILTER (WHERE reason = 'malformed')::BIGINT AS malformed,
  count(*) FILTER (WHERE reason = 'missing_text')::BIGINT AS missing_text,
  count(*) FILTER (WHERE reason = 'bad_text')::BIGINT AS bad_text,
  count(*) FILTER (WHERE reason = 'bad_signatures')::BIGINT AS bad_signatures
FROM c GROUP BY feed_file"""
)

CORPUS_ETL_SQL = (
    _MERGED_LEMMATISED + _SUMMARY
)

CORPUS_ETL_TERM_MATRIX_SQL = (
    _MERGED_LEMMATISED + """
SELECT r.petition_id, w.word_rank, w.word,
  (len(list_filter(list_concat(""" + toks("r.abstract") + ", " + toks("r.label") + """), lambda x: x = w.word)))::BIGINT AS n
FROM ranked r, topw w"""
)

CORPUS_ETL_FREQUENCY_TABLE_SQL = (
    _MERGED_LEMMATISED + "\nSELECT word, frequency FROM freq"
)

CORPUS_ETL_WITHOUT_LEMMAS_SQL = (
    _MERGED_PLAIN + _SUMMARY
)

UPSERT_LATEST_RECORDS_SQL = (
    """
WITH v AS (SELECT record_id, count(DISTINCT retrieved_at)::BIGINT AS versions FROM petition_records GROUP BY record_id),""" + _CURRENT[1:] + """
SELECT cur.record_id, cur.label._value AS label, cur.abstract._value AS abstract, cur.numberOfSignatures,
       cur.retrieved_at, v.versions
FROM cur JOIN v USING (record_id)"""
)

INCREMENTAL_FREQUENCY_UPDATE_SQL = (
    _MERGED_LEMMATISED + """
SELECT word, sum(frequency)::BIGINT AS frequency FROM (
  SELECT word, frequency FROM saved_frequencies UNION ALL SELECT word, frequency FROM freq)
GROUP BY word"""
)

LABEL_VARIANTS_SQL = (
    "WITH" + _CURRENT + """
SELECT """ + clean("label._value") + """ AS label, count(DISTINCT label._value)::BIGINT AS variants, count(*)::BIGINT AS records
FROM cur WHERE label IS NOT NULL AND label._value IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT label._value) >= 2"""
)

EMPTY_TEXT_PETITIONS_SQL = (
    _MERGED_LEMMATISED + """
SELECT petition_id,
  CASE WHEN abstract = '' AND label = '' THEN 'both' WHEN abstract = '' THEN 'abstract' ELSE 'label' END AS empty,
  numberOfSignatures
FROM ranked WHERE abstract = '' OR label = ''"""
)

LENGTH_HISTOGRAM_SQL = (
    _MERGED_LEMMATISED + """
SELECT text_column, length, count(*)::BIGINT AS petitions, sum(numberOfSignatures)::BIGINT AS signatures FROM (
  SELECT 'abstract' AS text_column, len(string_split(abstract, ' '))::BIGINT AS length, numberOfSignatures FROM ranked
  UNION ALL
  SELECT 'label', len(string_split(label, ' '))::BIGINT, numberOfSignatures FROM ranked)
GROUP BY text_column, length"""
)

REDELIVERY_PROFILE_SQL = (
    """
SELECT record_id, count(*)::BIGINT AS n_rows, count(DISTINCT retrieved_at)::BIGINT AS versions,
  min(retrieved_at) AS first_retrieved, max(retrieved_at) AS last_retrieved,
  (arg_max({'m': numberOfSignatures}, retrieved_at).m - arg_min({'m': numberOfSignatures}, retrieved_at).m)::BIGINT AS signature_change
FROM petition_records GROUP BY record_id HAVING count(*) >= 2"""
)

LEMMA_MERGE_EFFECT_SQL = (
    _MERGED_LEMMATISED + """,
pairs AS (
  SELECT l.abstract, l.label, count(DISTINCT (c.abstract, c.label))::BIGINT AS pairs
  FROM cln c JOIN lemc l ON c.record_id = l.record_id
  GROUP BY l.abstract, l.label
)
SELECT r.petition_id, p.pairs FROM ranked r JOIN pairs p USING (abstract, label) WHERE p.pairs >= 2"""
)

CORPUS_SUMMARY_FROM_DOCUMENTS_SQL = (
    "WITH" + _DOC_RECORDS + """,
merged AS (
  SELECT abstract, label, sum(coalesce(numberOfSignatures, 0))::BIGINT AS numberOfSignatures FROM docs GROUP BY abstract, label
),
ranked AS (
  SELECT (row_number() OVER (ORDER BY numberOfSignatures DESC, abstract, label) - 1)::BIGINT AS petition_id, * FROM merged
)""" + _SUMMARY
)

DOCUMENT_WORD_FREQUENCY_SQL = (
    """
SELECT word, count(*)::BIGINT AS frequency FROM (
  SELECT unnest(""" + toks(clean("text")) + """) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word"""
)

NON_ASCII_PROFILE_SQL = (
    "WITH" + _CURRENT + """,
raw AS (
  SELECT 'abstract' AS text_column, abstract._value AS t FROM cur
  UNION ALL SELECT 'label', label._value FROM cur
),
n AS (SELECT text_column, (length(t) - length(regexp_replace(t, '[^\\x00-\\x7F]', '', 'g'))) AS k FROM raw WHERE t IS NOT NULL)
SELECT text_column, count(*)::BIGINT AS texts, count(*) FILTER (WHERE k > 0)::BIGINT AS non_ascii_texts,
       coalesce(sum(k), 0)::BIGINT AS non_ascii_chars
FROM n GROUP BY text_column"""
)

MONTHLY_FREQUENCY_INCREMENTS_SQL = (
    """
WITH RECURSIVE
bm AS (SELECT *, strftime(timezone('UTC', retrieved_at), '%Y-%m') AS batch_month FROM petition_records),
mcur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_month, record_id ORDER BY retrieved_at DESC) AS rn FROM bm)
  WHERE rn = 1
),
mcln AS (
  SELECT batch_month, record_id, """ + clean("abstract._value") + """ AS abstract, """ + clean("label._value") + """ AS label
  FROM mcur
  WHERE label IS NOT NULL AND label._value IS NOT NULL AND abstract IS NOT NULL AND abstract._value IS NOT NULL
),""" + _vocab_of("mcln")[1:] + "," + _LEMMAS + "," + _lemmatised("mcln", "s.batch_month") + """,
mmerged AS (SELECT DISTINCT batch_month, abstract, label FROM lemc)
SELECT batch_month, word, count(*)::BIGINT AS n FROM (
  SELECT batch_month, unnest(list_concat(""" + toks("abstract") + ", " + toks("label") + """)) AS word FROM mmerged)
GROUP BY batch_month, word"""
)

TOP_K_WORDS_SQL = (
    _MERGED_LEMMATISED + "\nSELECT word_rank, word, frequency FROM topw"
)

TOP_K_WORDS_SHORT_MIN_LENGTH_SQL = (
    _MERGED_LEMMATISED + """
SELECT row_number() OVER (ORDER BY frequency DESC, word DESC)::INTEGER AS word_rank, word, frequency
FROM freq WHERE length(word) >= 2 ORDER BY frequency DESC, word DESC LIMIT 20"""
)

TOP_K_WORDS_PER_COLUMN_SQL = (
    _MERGED_PLAIN + """,
bycol AS (SELECT text_column, word, count(*)::BIGINT AS frequency FROM coltok GROUP BY text_column, word),
ranked_words AS (
  SELECT text_column, row_number() OVER (PARTITION BY text_column ORDER BY frequency DESC, word DESC)::INTEGER AS word_rank,
         word, frequency
  FROM bycol WHERE length(word) >= 5 AND word NOT IN (SELECT word FROM stop_words)
)
SELECT text_column, word_rank, word, frequency FROM ranked_words WHERE word_rank <= 20"""
)

TOP_K_FROM_SAVED_FREQUENCIES_SQL = (
    """
SELECT row_number() OVER (ORDER BY frequency DESC, word DESC)::INTEGER AS word_rank, word, frequency::BIGINT AS frequency
FROM saved_frequencies WHERE length(word) >= 5 AND word NOT IN (SELECT word FROM stop_words)
ORDER BY frequency DESC, word DESC LIMIT 20"""
)

TARGET_WORD_COUNTS_SQL = (
    _MERGED_LEMMATISED + """,
targets AS (SELECT word, min(entry_no) AS entry_no FROM watch_words GROUP BY word)
SELECT r.petition_id, t.entry_no, t.word,
  (len(list_filter(list_concat(""" + toks("r.abstract") + ", " + toks("r.label") + """), lambda x: x = t.word)))::BIGINT AS n
FROM ranked r, targets t"""
)

WORD_DOCUMENT_FREQUENCY_SQL = (
    _MERGED_LEMMATISED + """
SELECT word, count(DISTINCT petition_id)::BIGINT AS petitions FROM ptok GROUP BY word"""
)

SIGNATURE_WEIGHTED_WORD_TOTALS_SQL = (
    _MERGED_LEMMATISED + """
SELECT word, count(*)::BIGINT AS petitions, sum(numberOfSignatures)::BIGINT AS signatures
FROM (SELECT DISTINCT petition_id, word, numberOfSignatures FROM ptok) GROUP BY word"""
)

PETITIONS_PER_TOP_WORD_SQL = (
    _MERGED_LEMMATISED + """,
per AS (SELECT petition_id, word, numberOfSignatures, count(*) AS n FROM ptok GROUP BY ALL)
SELECT w.word_rank, w.word, count(p.petition_id)::BIGINT AS petitions, coalesce(sum(p.n), 0)::BIGINT AS occurrences,
       coalesce(sum(p.numberOfSignatures), 0)::BIGINT AS signatures
FROM topw w LEFT JOIN per p USING (word) GROUP BY w.word_rank, w.word"""
)

MERGE_AUDIT_SQL = (
    _MERGED_LEMMATISED + """
SELECT r.petition_id, count(*)::BIGINT AS records, list(DISTINCT l.record_id ORDER BY l.record_id) AS record_ids,
       count(DISTINCT l.raw_label)::BIGINT AS raw_labels
FROM lemc l JOIN ranked r USING (abstract, label) GROUP BY r.petition_id"""
)

STOP_WORD_SHARE_SQL = (
    _MERGED_LEMMATISED + """,
ct AS (
  SELECT 'abstract' AS text_column, unnest(""" + toks("abstract") + """) AS word FROM merged
  UNION ALL SELECT 'label', unnest(""" + toks("label") + """) FROM merged
),
cols(text_column) AS (VALUES ('abstract'), ('label')),
agg AS (SELECT text_column, count(*) AS tokens, count(*) FILTER (WHERE word IN (SELECT word FROM stop_words)) AS stop_tokens FROM ct GROUP BY text_column)
SELECT c.text_column, coalesce(a.tokens, 0)::BIGINT AS tokens, coalesce(a.stop_tokens, 0)::BIGINT AS stop_tokens,
       CASE WHEN coalesce(a.tokens, 0) > 0 THEN a.stop_tokens / a.tokens END::DOUBLE AS share
FROM cols c LEFT JOIN agg a USING (text_column)"""
)

UNWRAP_VALUES_SQL = (
    """
SELECT record_id, label._value AS label, abstract._value AS abstract, numberOfSignatures, retrieved_at FROM petition_records"""
)

EXTRACT_TEXT_SQL = (
    "WITH" + _CURRENT + """
SELECT record_id, """ + clean("label._value") + """ AS label, """ + clean("abstract._value") + """ AS abstract, numberOfSignatures FROM cur"""
)

NORMALISE_TEXT_LETTERS_ONLY_SQL = (
    "WITH" + _CURRENT + """
SELECT record_id, """ + clean("label._value", False) + """ AS label, """ + clean("abstract._value", False) + """ AS abstract, numberOfSignatures FROM cur"""
)

EXTRACT_TEXT_LEMMATISED_SQL = (
    "WITH RECURSIVE" + _CURRENT + """,
ccl AS (SELECT record_id, """ + clean("label._value") + """ AS label, """ + clean("abstract._value") + """ AS abstract, numberOfSignatures FROM cur),"""
    + _vocab_of("ccl")[1:] + "," + _LEMMAS + "," + _lemmatised("ccl", "s.record_id, s.numberOfSignatures") + """
SELECT record_id, label, abstract, numberOfSignatures FROM lemc"""
)

TOKENISE_TEXT_SQL = (
    "WITH" + _CURRENT + """,
ccl AS (SELECT record_id, """ + clean("label._value") + """ AS label, """ + clean("abstract._value") + """ AS abstract FROM cur),
lists AS (
  SELECT record_id, 'abstract' AS text_column, """ + toks("abstract") + """ AS l FROM ccl
  UNION ALL SELECT record_id, 'label', """ + toks("label") + """ FROM ccl
)
SELECT record_id, text_column, generate_subscripts(l, 1)::INTEGER AS token_no, unnest(l) AS token FROM lists"""
)

TEXT_LENGTHS_SQL = (
    "WITH" + _CURRENT + """
SELECT record_id, len(string_split(""" + clean("label._value") + """, ' '))::BIGINT AS label_length,
       len(string_split(""" + clean("abstract._value") + """, ' '))::BIGINT AS abstract_length FROM cur"""
)

LEMMATISE_VOCABULARY_SQL = (
    "WITH RECURSIVE" + _CURRENT + """,
ccl AS (SELECT """ + clean("label._value") + """ AS label, """ + clean("abstract._value") + """ AS abstract FROM cur),"""
    + _vocab_of("ccl")[1:] + "," + _LEMMAS + """
SELECT word, lemma, lemma <> word AS changed FROM lem"""
)

LEMMA_CHANGE_COUNTS_SQL = (
    "WITH RECURSIVE" + _CURRENT + """,
ccl AS (SELECT """ + clean("label._value") + """ AS label, """ + clean("abstract._value") + """ AS abstract FROM cur),
occ AS (
  SELECT w AS word, count(*)::BIGINT AS occurrences FROM (
    SELECT unnest(""" + toks("abstract") + """) AS w FROM ccl UNION ALL SELECT unnest(""" + toks("label") + """) FROM ccl)
  GROUP BY w
),
vocab AS (SELECT word FROM occ),""" + _LEMMAS + """
SELECT o.word, l.lemma, o.occurrences FROM occ o JOIN lem l USING (word) WHERE l.lemma <> l.word"""
)

NORMALISE_DOCUMENT_TEXT_SQL = (
    """
SELECT doc_id, """ + clean("text") + """ AS text, len(""" + toks(clean("text")) + """)::BIGINT AS tokens FROM documents"""
)

RECORD_TERM_COUNTS_SQL = (
    _MERGED_LEMMATISED + """
SELECT petition_id, word, count(*)::BIGINT AS n FROM ptok GROUP BY petition_id, word"""
)

# The feed job: valid lines as records (no record id), cleaned, lemmatised, merged and ranked.
CORPUS_ETL_FROM_FEED_SQL = (
    "WITH RECURSIVE"
    + _FEED[len("\nWITH"):]
    + """,
fcl AS (SELECT line_no, """ + clean("abstract") + """ AS abstract, """ + clean("label") + """ AS label, numberOfSignatures FROM recs),"""
    + _vocab_of("fcl")[1:] + "," + _LEMMAS + "," + _lemmatised("fcl", "s.numberOfSignatures") + """,
merged AS (
  SELECT abstract, label, sum(coalesce(numberOfSignatures, 0))::BIGINT AS numberOfSignatures FROM lemc GROUP BY abstract, label
),
ranked AS (
  SELECT (row_number() OVER (ORDER BY numberOfSignatures DESC, abstract, label) - 1)::BIGINT AS petition_id, * FROM merged
)""" + _SUMMARY
)

# Streams: every row of petition_records, no latest-version step and no merge.
_STREAM_CLEAN = f"""
WITH scl AS (
  SELECT record_id, retrieved_at, numberOfSignatures, {clean("abstract._value")} AS abstract, {clean("label._value")} AS label
  FROM petition_records
  WHERE label IS NOT NULL AND label._value IS NOT NULL AND abstract IS NOT NULL AND abstract._value IS NOT NULL
)"""

STREAMING_WORD_FREQUENCY_SQL = _STREAM_CLEAN + f""",
w AS (SELECT unnest(list_concat({toks("abstract")}, {toks("label")})) AS word FROM scl)
SELECT word, count(*)::BIGINT AS frequency FROM w GROUP BY word"""

STREAMING_DISTINCT_TEXT_FREQUENCY_SQL = _STREAM_CLEAN + f""",
d AS (SELECT DISTINCT abstract, label FROM scl),
w AS (SELECT unnest(list_concat({toks("abstract")}, {toks("label")})) AS word FROM d)
SELECT word, count(*)::BIGINT AS frequency FROM w GROUP BY word"""

STREAMING_TOP_K_WORDS_SQL = _STREAM_CLEAN + f""",
w AS (SELECT unnest(list_concat({toks("abstract")}, {toks("label")})) AS word FROM scl),
f AS (SELECT word, count(*)::BIGINT AS frequency FROM w GROUP BY word),
e AS (SELECT * FROM f WHERE length(word) >= 5 AND word NOT IN (SELECT word FROM stop_words))
SELECT row_number() OVER (ORDER BY frequency DESC, word DESC)::INTEGER AS word_rank, word, frequency
FROM e ORDER BY frequency DESC, word DESC LIMIT 20"""

STREAMING_RECORD_COUNTS_SQL = _STREAM_CLEAN + """
SELECT (SELECT count(*) FROM petition_records)::BIGINT AS n_rows,
       (SELECT count(*) FROM petition_records
         WHERE label IS NULL OR label._value IS NULL OR abstract IS NULL OR abstract._value IS NULL)::BIGINT AS rejected,
       (SELECT count(DISTINCT record_id) FROM petition_records)::BIGINT AS records,
       (SELECT count(*) FROM (SELECT DISTINCT abstract, label FROM scl))::BIGINT AS texts"""

STREAMING_SIGNATURE_TOTALS_SQL = _STREAM_CLEAN + """,
lat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY retrieved_at DESC) AS rn FROM scl)
  WHERE rn = 1
)
SELECT abstract, label, sum(coalesce(numberOfSignatures, 0))::BIGINT AS numberOfSignatures, count(*)::BIGINT AS records
FROM lat GROUP BY abstract, label"""

TOP_K_WORDS_BY_SIGNATURES_SQL = _MERGED_LEMMATISED + """,
pw AS (SELECT DISTINCT petition_id, numberOfSignatures, word FROM ptok),
ws AS (
  SELECT word, sum(coalesce(numberOfSignatures, 0))::BIGINT AS signatures, count(*)::BIGINT AS petitions
  FROM pw WHERE length(word) >= 5 AND word NOT IN (SELECT word FROM stop_words) GROUP BY word
)
SELECT row_number() OVER (ORDER BY signatures DESC, word DESC)::INTEGER AS word_rank, word, signatures, petitions
FROM ws ORDER BY signatures DESC, word DESC LIMIT 20"""

MERGE_AUDIT_RECORDS_SQL = _MERGED_LEMMATISED + """
SELECT r.petition_id, l.record_id, l.raw_label
FROM lemc l JOIN ranked r USING (abstract, label)"""

PETITION_KEYWORDS_SQL = _MERGED_LEMMATISED + """,
counts AS (SELECT petition_id, word, count(*) AS n FROM ptok GROUP BY ALL),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
scored AS (
  SELECT petition_id, word, n * ln((SELECT count(*) FROM ranked) / d) AS score
  FROM counts JOIN spread USING (word) JOIN eligible USING (word)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY petition_id ORDER BY round(score, 9) DESC, word DESC)::INTEGER AS keyword_rank FROM scored
)
SELECT petition_id, keyword_rank, word, score FROM placed WHERE keyword_rank <= 5"""

WORD_SHARE_CHANGES_SQL = _MERGED_LEMMATISED + """,
both_tables AS (
  SELECT word, coalesce(o.frequency, 0)::BIGINT AS old_frequency, coalesce(n.frequency, 0)::BIGINT AS new_frequency
  FROM saved_frequencies o FULL JOIN freq n USING (word)
),
shares AS (
  SELECT *, old_frequency / (SELECT sum(frequency) FROM saved_frequencies) AS old_share,
    new_frequency / (SELECT sum(frequency) FROM freq) AS new_share
  FROM both_tables
)
SELECT *, CASE WHEN old_share > 0 THEN new_share / old_share END AS ratio FROM shares"""

"""The operators applied to whole tables of a folder, with production settings.

Each function takes a session and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from corpuskit.llm import (
    collocations,
    fingerprints,
    hard_negatives,
    html_text,
    licences,
    mixing,
    near_duplicates,
    packing,
    quality,
    secrets,
    token_files,
    toxicity,
    web_archive,
)
from corpuskit.operators.sizing import work_folder
from corpuskit.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents", ["doc_id", "text", *columns])


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each.

    The edit replaces the last third of a text by the beginning of the next
    document in descending order of ids. The likeness columns compare a
    document's fingerprint with the edited text's and the next document's.
    """
    docs = fingerprints.beside_next(_documents(spark, folder), "doc_id", "text")
    chars = F.char_length("text")
    third = F.floor(chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - third), F.substring("next_text", F.lit(1), third))
    docs = docs.select("*", edited.alias("edited")).withColumn("edited_hashes", fingerprints.sketch(F.col("edited")))
    own, changed, following = F.col("hashes"), F.col("edited_hashes"), F.col("next_hashes")
    return docs.select(
        F.col("id").alias("doc_id"),
        chars.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(changed).alias("edited_fingerprint"),
        fingerprints.containment(own, changed).alias("near_edited"),
        fingerprints.containment(own, following).alias("near_next"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    return html_text.extracted(pages).withColumnRenamed("id", "page_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out by a checksum of the id."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out)
    labelled = docs.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", "toxic")
    scored = toxicity.scored(docs, toxicity.fitted(docs, labelled)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _trusted(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels", ["doc_id", "quality"]).where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of every document; documents labelled good are the trusted ones."""
    judged = quality.quality(_documents(spark, folder), _trusted(spark, folder))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    return judged.select("doc_id", *[f"quality.{n}" for n in names])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; the document whose id names the group is the one to keep."""
    groups = near_duplicates.duplicate_groups(_documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), "group_id", F.coalesce(F.col("id") == F.col("group_id"), F.lit(True)).alias("kept"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licences.scanned(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as written to web archives and read back."""
    records = web_archive.archived(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document, as counts, positions and a checksum of the positions."""
    found = secrets.findings(_documents(spark, folder, "source"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), number("assign"), number("access"), number("hex"),
        F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"), "n_live", "n_copied",
    )


@F.arrow_udf(LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of token ids as little-endian 32-bit numbers."""
    values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[i:j]) for i, j in zip(ends, ends[1:])], pa.int64())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2048; the ids of each piece are given as a checksum."""
    pieces = packing.packed(_documents(spark, folder), tokenizer_file())
    return pieces.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", ids_checksum("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes, and into which shards."""
    plan = mixing.mixing_plan(_documents(spark, folder, "source"))
    taken = (F.col("size") * F.size("shards")).cast("bigint")
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "shards")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with components rounded down to 256ths.

    Every seventh row gets the next label, so that labels and vectors do not
    agree everywhere.
    """
    rows = read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite).select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0, "vec_id")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, written to compact files and read back; the ids of each are given as a checksum."""
    files = token_files.written(_documents(spark, folder), tokenizer_file(BYTE_TOKENIZER), work_folder(spark, "token-files"))
    docs = token_files.read_back(files)
    return docs.select(
        F.col("id").alias("doc_id"), "start", F.size("ids").cast("bigint").alias("n_tokens"), ids_checksum("ids").alias("ids_crc32")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language in the documents whose words belong together most."""
    return collocations.collocations(_documents(spark, folder, "lang"))

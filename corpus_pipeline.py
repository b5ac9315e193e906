"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns a DataFrame. It is written as Parquet and read again for
the next stage, so a failed stage is repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuskit.llm import mixing, near_duplicates, packing, quality, secrets
from corpuskit.llm.queries import tokenizer_file
from corpuskit.llm.text import stored
from corpuskit.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled good are the trusted ones."""
    trusted = read_table(spark, sf_dir, "labels", ["doc_id", "quality"]).where("quality = 1")
    return quality.keep_good(docs, trusted)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return secrets.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens with their places in training sequences."""
    return packing.packed(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

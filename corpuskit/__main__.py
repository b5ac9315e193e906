"""Command line: run the corpus job on a file of petition records.

    spark-submit -m corpuskit etl --records PATH --format json --lexicon FOLDER --out DIR
    python -m corpuskit etl --records PATH --format parquet --lexicon FOLDER --out DIR

``--format json`` reads files holding a JSON array of records, ``jsonl`` JSON
Lines, ``parquet`` a records table with ``record_id`` and ``retrieved_at``
(where only the latest version of each record counts). JSON lines that
cannot become records are written to ``DIR/quarantine`` with their reason.
``--lexicon`` is a folder with the ``lemma_nouns``, ``lemma_exceptions`` and
``stop_words`` tables. The artefacts go to ``DIR/summary`` (CSV),
``DIR/frequencies`` (Parquet), ``DIR/term_matrix`` (CSV) and ``DIR/rejected``.
"""

from __future__ import annotations

import argparse
import os

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from corpuskit.operators.lemmas import Lexicon
from corpuskit.plans.etl import JobSettings, run_corpus_job
from corpuskit.sources import feed, json_arrays, json_files, tables
from corpuskit.sources.artefacts import write_parquet


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="corpuskit")
    sub = p.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="records to ranked summary, frequency table and term matrix")
    etl.add_argument("--records", required=True)
    etl.add_argument("--format", choices=["json", "jsonl", "parquet"], default="json")
    etl.add_argument("--lexicon", required=True, help="folder with lemma_nouns, lemma_exceptions, stop_words")
    etl.add_argument("--out", required=True)
    etl.add_argument("--no-lemmas", action="store_true")
    etl.add_argument("--keep-stop-words", action="store_true")
    etl.add_argument("--top-k", type=int, default=20)
    etl.add_argument("--min-letters", type=int, default=5)
    etl.add_argument("--single-file", action="store_true", help="one CSV part file per output (small outputs only)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("corpuskit-etl").getOrCreate()
    if args.format == "parquet":
        records, latest = spark.read.parquet(args.records), True
    else:
        if args.format == "json":
            parsed = json_arrays.parse_json_arrays(json_arrays.read_export_lines(spark, args.records))
        else:
            parsed = feed.parse_feed(json_files.read_json_lines(spark, args.records))
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        write_parquet(feed.feed_rejects(parsed), os.path.join(args.out, "quarantine"))
        records, latest = feed.wrap_records(feed.feed_records(parsed)), False
    settings = JobSettings(
        lemmatise=not args.no_lemmas,
        ignore_stop_words=not args.keep_stop_words,
        top_k=args.top_k,
        min_letters=args.min_letters,
        single_file=args.single_file,
    )
    lexicon = Lexicon(tables.read_nouns(spark, args.lexicon), tables.read_exceptions(spark, args.lexicon))
    result = run_corpus_job(spark, records, args.out, tables.read_stop_words(spark, args.lexicon), lexicon, settings, latest)
    print(f"top words: {', '.join(result.top_words)}")


if __name__ == "__main__":
    main()

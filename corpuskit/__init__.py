"""corpuskit: a text analytics engine for petition-style record collections on Spark.

The package cleans, lemmatises, merges, ranks and counts the words of large
record collections with DataFrame operators. Sub-packages:

- ``functions``: column expressions (unwrap, clean, tokenise, lengths).
- ``sources``: readers and writers (tables, JSON Lines feeds, CSV and
  Parquet artefacts, saved frequency tables).
- ``operators``: DataFrame to DataFrame steps (latest versions, merge,
  lemmatisation, ranking, word counts, top-k, profiles, sketches).
- ``plans``: the end-to-end jobs and named queries over a folder of tables.
- ``streaming``: Structured Streaming forms of ingest and running counts.
"""

__version__ = "0.1.0"

"""Licence scans: a trained paragraph classifier, confirmed by templates.

A multinomial logistic regression over words and word pairs, held sparse by an
L1 penalty, learns the licence families from their usual notices and an unknown
class from paragraphs of the collection. Its few non-zero weights are then
applied by joins. Paragraphs without any word that speaks for a licence are
unknown by the model itself and are not looked at further. A family is reported
where its probability reaches a limit set on paragraphs the model has not seen,
and where the paragraph holds most of the words of one of the family's notices.

A paragraph is the text between blank lines, without comment marks and with its
wrapped lines joined. As a short notice may be one line of a long paragraph, each
line is judged by itself as well.

Defined cases: a NULL text counts as empty; a document without a licence has an
empty list; rows that repeat an id each get a row.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.text import let, stored, text_or_empty

UNKNOWN = "unknown"
# Usual notices of each family.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd-3-clause": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "cc-by-nc-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GPL version 3 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
}
FAMILIES = (UNKNOWN, *NOTICES)
# Paragraphs of the collection that stand for text without a licence: half to learn from, half to set the limit.
MAX_BACKGROUND = 4_000
FEATURES = 2**18
MIN_SHARED = 0.75
WORDS = r"[^\p{L}\p{N}]+"
COMMENT_MARKS = r"(?m)^[ \t]*(?:<!--|[#*/;%-]+)"


@dataclass(frozen=True)
class LicenceModel:
    """Non-zero weights by n-gram and family, intercepts by family, and the least probability."""

    weights: dict[str, dict[str, float]]
    intercepts: dict[str, float]
    limit: float


def ngrams(paragraph: Column) -> Column:
    """Distinct lower-case words and pairs of neighbouring words."""
    words = F.array_remove(F.split(F.lower(paragraph), WORDS), "")

    def with_pairs(w: Column) -> Column:
        pairs = F.transform(w, lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1)))
        return F.array_distinct(F.concat(w, pairs))

    return let(words, with_pairs)


def passages(text: Column, speaking: str) -> Column:
    """``(part, paragraph)``: the paragraphs and lines that match a pattern, each with the number of its paragraph."""

    def of_part(part: Column, i: Column) -> Column:
        joined = F.array(F.replace(part, F.lit("\n"), F.lit(" ")))
        found = F.filter(F.array_distinct(F.concat(joined, F.split(part, "\n"))), lambda p: p.rlike(speaking))
        return F.transform(found, lambda p: F.struct(i.alias("part"), p.alias("paragraph")))

    parts = F.split(F.regexp_replace(text, COMMENT_MARKS, ""), r"\n\s*\n")
    return F.when(text.rlike(speaking), F.flatten(F.transform(parts, of_part)))


def paragraphs(docs: DataFrame, text_col: str) -> DataFrame:
    """Lines of all texts that hold a letter."""
    lines = docs.select(F.explode(F.split(text_or_empty(text_col), "\n")).alias("paragraph"))
    return lines.where(F.col("paragraph").rlike(r"\p{L}"))


def fitted(docs: DataFrame, text_col: str = "text") -> LicenceModel:
    """Train on the notices, each also with text around it, and on background paragraphs."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer

    spark = docs.sparkSession
    lines = paragraphs(docs, text_col).where(~F.lower("paragraph").rlike("licen[sc]|spdx|copyright|permission"))
    # By hash, so that reruns learn from the same paragraphs; at most MAX_BACKGROUND of them.
    # The hashes alone tell first how far to go, so that few paragraphs are compared as texts.
    key = F.xxhash64("paragraph")
    last = lines.select(key.alias("key")).distinct().orderBy("key").limit(MAX_BACKGROUND).agg(F.max("key")).first()[0]
    background = lines.where(key <= F.lit(last)).select("paragraph").distinct().orderBy(key).limit(MAX_BACKGROUND)
    background = stored(background.withColumn("half", F.pmod(F.hash("paragraph"), F.lit(2))), "licence-background")
    notices = F.explode(F.array(*[F.struct(F.lit(i).alias("label"), F.lit(n).alias("paragraph")) for i, f in enumerate(FAMILIES) for n in NOTICES.get(f, ())]))
    known = spark.range(1).select(notices.alias("n")).select(F.col("n.label").cast("double").alias("label"), "n.paragraph")
    around = background.where("half = 0").orderBy(F.xxhash64("paragraph")).limit(10).select(F.substring("paragraph", 1, 80).alias("around"))
    inside = known.join(F.broadcast(around)).select("label", F.concat_ws(" ", "around", "paragraph").alias("paragraph"))
    unknown = background.where("half = 0").select(F.lit(0.0).alias("label"), "paragraph")
    rows = known.union(inside).union(unknown).select("label", ngrams(F.col("paragraph")).alias("grams")).coalesce(1)
    rows = stored(rows, "licence-training")

    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", minDF=2.0, binary=True, vocabSize=FEATURES).fit(rows)
    balance = F.when(F.col("label") == 0, 1.0).otherwise(10.0)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.9, maxIter=60, weightCol="weight").fit(
        vocabulary.transform(rows).withColumn("weight", balance)
    )
    weights: dict[str, dict[str, float]] = defaultdict(dict)
    matrix = model.coefficientMatrix.toArray()
    for family, row in zip(FAMILIES, matrix):
        for at in row.nonzero()[0]:
            weights[vocabulary.vocabulary[at]][family] = float(row[at])
    learned = LicenceModel(dict(weights), dict(zip(FAMILIES, map(float, model.interceptVector))), 0.5)
    # The limit lets at most one in a thousand background paragraphs pass.
    unseen = background.where("half = 1").select(likeliest(ngrams(F.col("paragraph")), learned)["probability"].alias("probability"))
    passed = unseen.agg(F.percentile("probability", 0.999)).first()[0]
    return LicenceModel(learned.weights, learned.intercepts, max(0.5, min(0.95, passed or 0.0)))


def likeliest(grams: Column, model: LicenceModel) -> Column:
    """``(family, probability)``: the likeliest licence family of a paragraph by its n-grams, NULL where none is known."""
    # A few hundred weights, written into the plan.
    known = sorted(model.weights)
    vectors = [F.array(*[F.lit(model.weights[g].get(f, 0.0)) for f in FAMILIES]) for g in known]
    table = F.map_from_arrays(F.array(*map(F.lit, known)).cast("array<string>"), F.array(*vectors).cast("array<array<double>>"))

    def judged(scores: Column) -> Column:
        total = sum((F.exp(scores[i]) for i in range(1, len(FAMILIES))), F.exp(scores[0]))
        best = F.greatest(*[F.struct(scores[i].alias("s"), F.lit(f).alias("family")) for i, f in enumerate(FAMILIES) if i])
        return let(best, lambda b: F.struct(b["family"].alias("family"), (F.exp(b["s"]) / total).alias("probability")))

    def summed(found: Column) -> Column:
        intercepts = F.array(*[F.lit(model.intercepts[f]) for f in FAMILIES])
        return F.aggregate(found, intercepts, lambda s, g: F.zip_with(s, F.element_at(table, g), lambda x, w: x + w))

    return let(F.filter(grams, lambda g: g.isin(known)), lambda found: F.when(F.size(found) > 0, let(summed(found), judged)))


def _speaking_words(model: LicenceModel) -> list[str]:
    """Words without which no licence family can be likelier than the unknown class."""
    words = set()
    for gram, weights in model.weights.items():
        if any(w > weights.get(UNKNOWN, 0.0) for f, w in weights.items() if f != UNKNOWN):
            words.add(max(gram.split(), key=len))
    return sorted(words)


def scanned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: LicenceModel | None = None) -> DataFrame:
    """``(id, licences, n_paragraphs)`` for each row: sorted families and the number of paragraphs that state one."""
    model = model or fitted(docs, text_col)
    words = "|".join(_speaking_words(model)) or "(?!)"
    speaking = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{words})(?![\p{{L}}\p{{N}}])"
    notices = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(n).alias("notice")) for f, ns in NOTICES.items() for n in ns])

    def stated(grams: Column) -> Column:
        def confirmed(likely: Column) -> Column:
            # Confirmed where most words of one notice of the family stand in the paragraph.
            shared = F.exists(
                F.filter(notices, lambda n: n["family"] == likely["family"]),
                lambda n: let(ngrams(n["notice"]), lambda g: F.size(F.array_intersect(g, grams)) >= MIN_SHARED * F.size(g)),
            )
            return F.when(likely["probability"] >= model.limit, F.when(shared, likely["family"]))

        return let(likeliest(grams, model), confirmed)

    lines = F.coalesce(passages(text_or_empty(text_col), speaking), F.array().cast("array<struct<part:int,paragraph:string>>"))
    judged = F.transform(lines, lambda p: F.struct(p["part"].alias("part"), let(ngrams(p["paragraph"]), stated).alias("family")))

    def summary(found: Column) -> Column:
        families = F.array_distinct(F.transform(found, lambda p: p["family"]))
        parts = F.array_distinct(F.transform(found, lambda p: p["part"]))
        return F.struct(F.sort_array(families).alias("licences"), F.size(parts).cast("bigint").alias("n_paragraphs"))

    found = let(F.filter(judged, lambda p: p["family"].isNotNull()), summary)
    return docs.select(F.col(id_col).alias("id"), found.alias("found")).select("id", "found.licences", "found.n_paragraphs")

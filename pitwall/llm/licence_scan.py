"""Find licence statements in documents and name their family.

Each paragraph is scored by logistic regression over words and word pairs, one weight vector
per licence family and one for "unknown".  The weights are trained on the statements below
and on ordinary paragraphs of the corpus.  A temperature, fitted on statements and paragraphs
kept out of training, calibrates the scores.  A prediction stands only if the paragraph also
holds enough of one of the family's templates.

Scoring is a join: the words of a paragraph meet the weight table, which is as small as the
templates' vocabulary.  Paragraphs without a word that only templates use cannot be
licence statements and leave before that join.

A statement may be wrapped over several lines.  So each line is judged alone and together with the
words that follow it in its paragraph, and a statement found more than once counts once.

Defined results: null and empty texts have no licence; a paragraph repeated in a document is
judged each time; repeated rows get the same answer; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# The usual statements by which a text says under which licence it is.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.", "Released under the Apache 2.0 license.", "SPDX-License-Identifier: Apache-2.0"),
    "mit": ("Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "SPDX-License-Identifier: MIT"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation.", "Licensed under the GPL version 2 or later.",
            "SPDX-License-Identifier: GPL-3.0-or-later"),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL.",
             "SPDX-License-Identifier: LGPL-2.1-only"),
    "bsd": ("Licensed under the BSD 3-Clause License.", "Released under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "SPDX-License-Identifier: BSD-3-Clause"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the MPL 2.0.", "SPDX-License-Identifier: MPL-2.0"),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc0": ("Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright."),
    "proprietary": ("All rights reserved.", "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited."),
}
# Every template holds one of these stems or names; ordinary paragraphs rarely do.
STEMS = (r"(?i:licen[cs]|\bcc[ -]?(?:by|0)|redistribut|permission is|public domain|copyright|rights reserved|proprietary"
         r"|\b(?:l?gpl|mpl|bsd|apache)\b)|\bMIT\b")
WORD = r"[a-z0-9]+"
# Each line with as many words after it as the longest template has, up to a line without words.
LONGEST = max(len(re.findall(WORD, t.lower())) for texts in TEMPLATES.values() for t in texts)
PASSAGE = (r"(?:\A|(?<=\n))(?=([^\n]*+(?:[^\p{L}\p{N}\n]*+\n?+[^\p{L}\p{N}\n]*+[\p{L}\p{N}]++){0,%d}))" % LONGEST)
BACKGROUND = 300
CONFIRMED = 0.6


def grams(text: str) -> list[str]:
    """Distinct words and word pairs."""
    words = re.findall(WORD, text.lower())
    return sorted({*words, *map(" ".join, zip(words, words[1:]))})


def paragraph_grams(text: Column) -> Column:
    """``grams`` as a column expression."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))))


@dataclass(frozen=True)
class Model:
    weights: dict[str, dict[str, float]]  # by n-gram and family
    bias: dict[str, float]
    temperature: float

    def scores(self, features: list[str]) -> dict[str, float]:
        return {f: b + sum(self.weights[g].get(f, 0.0) for g in features if g in self.weights)
                for f, b in self.bias.items()}


def chances(scores: dict[str, float], temperature: float = 1.0) -> dict[str, float]:
    top = max(scores.values())
    powers = {f: math.exp((s - top) / temperature) for f, s in scores.items()}
    return {f: p / sum(powers.values()) for f, p in powers.items()}


def train(background: list[str], epochs: int = 30, rate: float = 0.5, penalty: float = 0.002) -> Model:
    """Fit the classifier to the templates and to ``background``, paragraphs that are no statements."""
    rng = random.Random(5)
    vocabulary = {g for texts in TEMPLATES.values() for t in texts for g in grams(t)}
    examples = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            examples += [(family, text), (family, f"{rng.choice(background or [''])[:200]} {text}")] * 2
    examples += [(UNKNOWN, text) for text in background]
    # Statements that name no family, and parts of templates that say too little.
    examples += [(UNKNOWN, t) for t in ("The license was lost.", "See the license for details.", "Copyright notice.",
                                        "You need a driving licence, version two.", "Ask for permission first.")] * 3
    rows = [(family, [g for g in grams(text) if g in vocabulary]) for family, text in examples]
    rng.shuffle(rows)
    model = Model({g: {} for g in vocabulary}, dict.fromkeys([*TEMPLATES, UNKNOWN], 0.0), 1.0)
    for _ in range(epochs):
        for family, features in rows:
            step = rate / math.sqrt(1 + len(features))
            for f, p in chances(model.scores(features)).items():
                error = (f == family) - p
                if abs(error) > 1e-3:
                    model.bias[f] += step * error
                    for g in features:
                        w = model.weights[g].get(f, 0.0)
                        model.weights[g][f] = w + step * (error - penalty * w)
    # Calibration texts: templates with other words around them, and background.
    held = [(family, grams(f"{t} {rng.choice(background or [''])[:300]}")) for family, texts in TEMPLATES.items() for t in texts]
    held += [(UNKNOWN, grams(t)) for t in background[::5]]
    smooth = 1 / (len(held) + 2)

    def loss(temperature: float) -> float:
        found = [chances(model.scores(g), temperature)[family] for family, g in held]
        return -sum((1 - smooth) * math.log(p + 1e-12) + smooth * math.log(1 - p + 1e-12) for p in found)

    return Model(model.weights, model.bias, min((0.25 * 1.25 ** i for i in range(16)), key=loss))


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``paragraph`` (its number) and ``body`` of the lines of each text."""
    return docs.select(key, F.posexplode(F.split(F.col(text), r"\n")).alias("paragraph", "body"))


def background_sample(docs: DataFrame, key: str, text: str, size: int = BACKGROUND) -> list[str]:
    """At most ``size`` ordinary paragraphs, of documents chosen by a hash of their id."""
    chosen = docs.select(key).orderBy(F.xxhash64(key)).limit(size)
    rows = paragraphs(docs.join(F.broadcast(chosen), key, "left_semi"), key, text) \
        .where(~F.col("body").rlike(STEMS) & (F.length("body") > 0)) \
        .groupBy(key).agg(F.min("body").alias("body")).orderBy(F.xxhash64(key)).limit(size).select("body").collect()
    return [row["body"] for row in rows]


def find_licences(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence statement: ``key``, ``paragraph``, ``family``, ``probability`` and
    ``template_share``, how much of the closest template the paragraph holds."""
    spark = docs.sparkSession
    families = list(model.bias)
    weights = spark.createDataFrame(
        [(g, [by.get(f, 0.0) for f in families]) for g, by in sorted(model.weights.items())],
        "gram string, weights array<double>")
    lines = docs.select(key, F.posexplode(F.arrays_zip(
        F.split(F.col(text), r"\n").alias("line"), F.regexp_extract_all(F.col(text), F.lit(PASSAGE), F.lit(1)).alias("passage")))
        .alias("paragraph", "_found")).select(key, "paragraph", "_found.*").where(F.col("passage").rlike(STEMS))
    last = F.col("paragraph") + F.length("passage") - F.length(F.replace(F.col("passage"), F.lit("\n")))
    bodies = lines.select(key, "paragraph", last.alias("last"), F.explode(F.array(
        F.struct(F.col("line").alias("body"), F.lit(True).alias("alone")),
        F.struct(F.col("passage").alias("body"), F.lit(False).alias("alone")))).alias("_body")) \
        .select(key, "paragraph", "last", "_body.*") \
        .where(F.col("body").rlike(STEMS) & (F.col("alone") | (F.col("last") > F.col("paragraph")))) \
        .withColumn("content", F.xxhash64("body"))
    # Only n-grams that the model knows become rows, so a line costs in proportion to its length.
    known = F.array_intersect(paragraph_grams(F.col("body")), F.array(*map(F.lit, sorted(model.weights))))
    # Rows that repeat a document hold the same paragraph twice; the sums below take it once.
    place = [key, "paragraph", "last", "alone", "content"]
    scored = bodies.select(*place, F.explode(known).alias("gram")).distinct() \
        .join(F.broadcast(weights), "gram") \
        .groupBy(*place).agg(F.collect_list("gram").alias("grams"), *[
            F.sum(F.col("weights")[i]).alias(f"_{i}") for i in range(len(families))])
    scores = [(F.col(f"_{i}") + model.bias[f]) / model.temperature for i, f in enumerate(families)]
    top = F.greatest(*scores)
    best = F.array_max(F.array(*[F.struct(s.alias("score"), F.lit(f).alias("family")) for s, f in zip(scores, families)]))
    judged = scored.select(key, "paragraph", "last", "alone", "grams",
                           best["family"].alias("family"),
                           (1 / sum(F.exp(s - top) for s in scores)).alias("probability"))
    found = judged.withColumn("template_share", template_share(F.col("family"), F.col("grams"))) \
        .where((F.col("family") != UNKNOWN) & (F.col("template_share") >= CONFIRMED)).drop("grams")
    # A wrapped statement counts where no other of its family begins in it or reaches into it.
    order = Window.partitionBy(key, "family").orderBy("paragraph", "alone")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("alone"), F.col("paragraph"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    return found.withColumn("_before", before).withColumn("_after", after) \
        .where(F.col("alone") | (F.coalesce(F.col("_before") < F.col("paragraph"), F.lit(True))
                                 & F.coalesce(F.col("_after") > F.col("last"), F.lit(True)))) \
        .drop("_before", "_after", "last", "alone")


def template_share(family: Column, found: Column) -> Column:
    """The largest share of a template of ``family`` that the n-grams ``found`` hold."""
    share = F.lit(None).cast("double")
    for name, texts in TEMPLATES.items():
        held = [F.size(F.array_intersect(found, F.array(*map(F.lit, grams(t))))) / len(grams(t)) for t in texts]
        share = F.when(family == name, F.greatest(*held, F.lit(0.0))).otherwise(share)
    return share


def document_licences(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``licences`` (families in alphabetical order), ``probability``
    of the surest statement, and ``statements``, their number."""
    found = find_licences(docs, model, key, text).groupBy(key).agg(
        F.array_sort(F.collect_set("family")).alias("licences"), F.max("probability").alias("probability"),
        F.count(F.lit(1)).alias("statements"))
    return docs.select(key).join(found, key, "left").select(
        key, F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "probability",
        F.coalesce("statements", F.lit(0)).cast("long").alias("statements"))

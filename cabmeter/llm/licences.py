"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression on sparse word n-grams tells licence families and ordinary text apart.
It learns from notice templates with words left out.  The unknown class learns from notices of
other licences and from paragraphs of the corpus.  Rows kept out of the fit calibrate the chance
that a paragraph belongs to the likeliest family; below one half it is unknown.  So is a
paragraph that names another version or variant than the predicted family's.  A prediction is
confirmed if the paragraph holds most of the words of one of that family's templates, and all
that name the licence.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("All-rights-reserved", "All rights reserved."),
    ("All-rights-reserved", "Alle Rechte vorbehalten."),
    ("All-rights-reserved", "Todos los derechos reservados."),
    ("All-rights-reserved", "Tous droits réservés."),
    ("Apache-2.0", "Distributed under Apache 2.0"),
    ("Apache-2.0", "Lizenziert unter der Apache-Lizenz, Version 2.0."),
    ("Apache-2.0", "Publicado bajo la licencia Apache 2.0."),
    ("Apache-2.0", "Distribué sous licence Apache 2.0."),
    ("MIT", "Distributed under MIT"),
    ("MIT", "Veröffentlicht unter der MIT-Lizenz."),
    ("MIT", "Publicado bajo la licencia MIT."),
    ("MIT", "Distribué sous licence MIT."),
    ("GPL-3.0", "Distributed under GPL v3"),
    ("GPL-3.0", "Veröffentlicht unter der GPL-Lizenz, Version 3."),
    ("GPL-3.0", "Publicado bajo la licencia GPL versión 3."),
    ("GPL-3.0", "Distribué sous licence GPL version 3."),
)
"""Short notices of common licences in several languages, by family."""
OTHER_LICENCES = (
    "CC BY-SA 4.0", "CC BY-ND 4.0", "GNU General Public License, version 2", "GPL v2", "BSL License", "ISC License",
    "Creative Commons Attribution-ShareAlike 4.0 International License", "CC0 1.0", "Mozilla Public License 2.0",
    "MPL 2.0", "GNU Lesser General Public License", "LGPL 2.1", "GNU Affero General Public License, version 3", "AGPL v3",
    "Eclipse Public License 2.0", "Boost Software License", "Artistic License 2.0", "zlib License", "EUPL", "Unlicense")
"""Licences of no known family: every other one teaches the unknown class, the rest calibrate it."""
PHRASES = ("Licensed under {}.", "Released under the {}.", "Distributed under {}", "This work is licensed under the {}.")
NAMES = "apache mit gpl gnu bsd cc nc noncommercial creative 2 3 4 v3".split()
"""Words of templates that name the licence."""
VARIANTS_OF_OTHERS = (r"-nc\b", r"-sa\b", r"-nd\b", "noncommercial", "sharealike", "noderivatives", r"\blesser general", r"\baffero",
                      r"\b[al]gpl")
"""Patterns that name a variant of a licence; a family whose templates have none of it is another licence."""
VERSION = r"\bv(?:ersi[oó]n)?\.?\s*([0-9]+)"
MENTION = (r"(?i)licen[cszç]|lizenz|copyright|©|permission|redistribut|creative commons|warrant|rights reserved"
           r"|rechte vorbehalten|derechos reservados|droits réservés|(?-i:\b(?:Apache|MIT|[AL]?GPL|GNU|BSD|CC)\b)")
"""Paragraphs with any of these may be notices, so they don't teach the unknown class."""
VARIANTS, HELD_VARIANTS = 40, 10
"""Ways of leaving words out of each template, to learn from and to calibrate with."""
UNKNOWN_PARAGRAPHS = 2_000
"""At most so many paragraphs of the corpus, chosen by hash, teach the unknown class."""
MIN_CHANCE = 0.5
MIN_OVERLAP = 0.7
WORDS = r"[^\p{L}\p{N}]+"


def _labelled_rows(paragraphs: DataFrame, families: list[str]) -> DataFrame:
    """Rows (label, paragraph, held): what the classifier learns from, and what is held back to calibrate it."""
    spark = paragraphs.sparkSession
    known = spark.createDataFrame([(float(families.index(f)), t) for f, t in TEMPLATES], "label double, paragraph string")
    words = known.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS + HELD_VARIANTS - 1)))).withColumn(
        "words", F.split("paragraph", " "))
    kept = F.filter("words", lambda w, i: (F.col("variant") == 0) | (F.pmod(F.xxhash64(w, i, "variant"), F.lit(8)) > 0))
    known = words.select("label", F.array_join(kept, " ").alias("paragraph"), (F.col("variant") >= VARIANTS).alias("held"))
    ordinary = paragraphs.filter(~F.col("paragraph").rlike(MENTION)).select("paragraph").orderBy(
        F.xxhash64("paragraph")).limit(UNKNOWN_PARAGRAPHS).select(
        F.lit(0.0).alias("label"), "paragraph", (F.pmod(F.xxhash64("paragraph", F.lit(1)), F.lit(4)) == 0).alias("held"))
    others = [(0.0, phrase.format(name), k % 2 == 1) for k, name in enumerate(OTHER_LICENCES) for phrase in PHRASES]
    others += [(0.0, t, False) for t in (
        "you need permission to enter", "the licence plate of the car", "a driving license is required",
        "he could not warrant the risk", "copyright law is taught here")]
    return known.union(ordinary).union(spark.createDataFrame(others, known.schema))


def _scored(model: PipelineModel, paragraphs: DataFrame) -> DataFrame:
    """Add ``odds``, the chances of all classes.

    It comes from an explode of one element, past which no filter is moved, so that the
    classifier runs once a paragraph, however often its result is used.
    """
    return model.transform(paragraphs).withColumn("odds", F.explode(F.array(vector_to_array("chances"))))


def _margin() -> Column:
    """Log odds of the likeliest family against the unknown class, which is the first."""
    return F.log(F.array_max(F.slice("odds", 2, 1000)) + 1e-12) - F.log(F.col("odds")[0] + 1e-12)


def _likeliest() -> Column:
    """Index of the likeliest family, the first one if several are equally likely; never unknown."""
    known = F.slice("odds", 2, 1000)
    return F.array_position(known, F.array_max(known)).cast("int")


def fit_licence_model(paragraphs: DataFrame) -> tuple[PipelineModel, list[str], Column]:
    """Fit on the templates, other licences and a bounded sample of ``paragraph`` rows.

    Returns the classifier, its families, and the calibrated chance of the likeliest family, an
    expression over the classifier's output: a logistic curve over the margin, fitted on the
    held-back rows.
    """
    families = [UNKNOWN, *dict.fromkeys(f for f, _ in TEMPLATES)]
    stages = [RegexTokenizer(inputCol="paragraph", outputCol="w1", pattern=WORDS), NGram(n=2, inputCol="w1", outputCol="w2"),
              HashingTF(inputCol="w1", outputCol="f1", numFeatures=4096, binary=True),
              HashingTF(inputCol="w2", outputCol="f2", numFeatures=4096, binary=True),
              VectorAssembler(inputCols=["f1", "f2"], outputCol="f"),
              LogisticRegression(featuresCol="f", regParam=0.001, maxIter=50, family="multinomial",
                                 probabilityCol="chances", predictionCol="family_index")]
    rows = _labelled_rows(paragraphs, families).coalesce(2).persist()
    model = Pipeline(stages=stages).fit(rows.filter(~F.col("held")))
    judged = _scored(model, rows.filter("held")).select(
        (F.col("label") == _likeliest()).cast("double").alias("label"), _margin().alias("margin"))
    curve = LogisticRegression(featuresCol="m", regParam=0.001).fit(
        VectorAssembler(inputCols=["margin"], outputCol="m").transform(judged))
    rows.unpersist()
    return model, families, 1 / (1 + F.exp(-(_margin() * float(curve.coefficients[0]) + curve.intercept)))


def _other_licence(family: Column) -> Column:
    """Whether the paragraph names a version or variant that the family doesn't have."""
    text = F.lower("paragraph")
    version, own = F.regexp_extract(text, VERSION, 1), F.regexp_extract(family, r"-([0-9]+)\.", 1)
    found = (version != "") & (own != "") & (version != own)
    for name in dict.fromkeys(f for f, _ in TEMPLATES):
        templates = " ".join(t.lower() for f, t in TEMPLATES if f == name)
        foreign = "|".join(v for v in VARIANTS_OF_OTHERS if not re.search(v, templates))
        found = found | ((family == name) & text.rlike(foreign))
    return found


def _sampled(documents: DataFrame) -> DataFrame:
    """Documents with the smallest hashes; the bound is found on hashes alone, so that no texts are gathered."""
    picked = documents.filter("text is not null").select("doc_id", "text", F.xxhash64("doc_id", F.length("text")).alias("pick"))
    bound = picked.select("pick").orderBy("pick").limit(UNKNOWN_PARAGRAPHS).agg(F.max("pick")).first()[0]
    return picked.filter(F.col("pick") <= F.lit(bound).cast("long"))


def find_licences(documents: DataFrame) -> DataFrame:
    """Licence notices in documents (columns doc_id and text).

    Returns one row per notice: doc_id, paragraph_index, family, chance (calibrated), overlap,
    confirmed and the paragraph.  Null, empty and ordinary texts, and notices of licences of no
    known family, give no rows; repeated notices each give one.  Of equally likely families the
    one listed first counts.
    """
    lines = lambda rows: rows.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph_index", "paragraph"))
    model, families, chance = fit_licence_model(lines(_sampled(documents)))
    family = F.array(*(F.lit(f) for f in families))[_likeliest()]
    found = _scored(model, lines(documents).filter(F.col("paragraph").rlike(r"[\p{L}\p{N}]"))).withColumn(
        "chance", chance).filter(F.col("chance") >= MIN_CHANCE).withColumn("family", family).filter(
        ~_other_licence(F.col("family")))
    overlaps = []
    for name, template in TEMPLATES:
        words = sorted({w for w in re.split(r"[^\w]+", template.lower()) if w})
        named = reduce(or_, (~F.array_contains("w1", w) for w in words if w in NAMES), F.lit(False))
        shared = F.size(F.array_intersect(F.array(*map(F.lit, words)), "w1")) / len(words)
        overlaps.append(F.when((F.col("family") == name) & ~named, shared))
    return found.withColumn("overlap", F.coalesce(F.greatest(*overlaps), F.lit(0.0))).select(
        "doc_id", "paragraph_index", "family", "chance", "overlap",
        (F.col("overlap") >= MIN_OVERLAP).alias("confirmed"), "paragraph")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))

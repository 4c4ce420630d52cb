"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that its predecessor kept and
returns a DataFrame; ``run`` writes every step's result as Parquet under the cluster's shared
folder and reads it again for the next one.  All steps but the last return the columns of
``documents``.  Null texts, repeated rows, empty tables and extra columns pass as each step
says.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import jaccard, language, mixing, packing, toxicity
from cabmeter.llm.idfilter import may_contain
from cabmeter.session import run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity models score 0.7 or more; null and empty texts stay.

    If the labelled documents aren't of both kinds, there is nothing to tell apart and all stay.
    """
    known = toxicity.training_rows(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    kinds = known.agg(F.min("toxic").alias("least"), F.max("toxic").alias("most")).first()
    if kinds["least"] == kinds["most"]:
        return docs
    model = toxicity.fit_toxicity(known)
    return docs.filter(toxicity.toxicity_score(spark, model, F.col("text")) < toxicity.THRESHOLD)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter and those whose language is ambiguous.

    If no document to learn from has a language label, only those without any letter go.
    """
    model = language.fit_language_model(language.training_rows(docs))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(spark, model, F.col("text"))
    return docs.filter((found["lang"] != language.UNDETERMINED) & ~found["ambiguous"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id stay or go together.  Documents without words all stay.
    """
    groups = jaccard.similar_documents(docs)
    copies = groups.filter("component_id <> doc_id").select("doc_id").distinct().checkpoint()
    maybe = may_contain(copies, "doc_id", F.col("doc_id"))
    return docs.filter(~maybe).union(docs.filter(maybe).join(copies, "doc_id", "left_anti").select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's token pieces, with their ids, in sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, vocabulary)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near_copies", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_path(spark, f"corpus-{name}", sf_dir)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

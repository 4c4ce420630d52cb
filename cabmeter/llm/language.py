"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones.  Each position of the codewords is a
binary classifier over byte n-grams: do these come from a language with plus one here, or
from one with minus one?  A text's margins are held against all codewords.  The codeword
with the smallest loss wins, each position weighted by how well its two sides separate, and
a near tie is flagged as ambiguous.  With more positions than languages need, a few wrong
classifiers don't change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import textbytes

ORDER = 3
SLOT_BITS = 16
"""Byte n-grams are counted in two to the power of so many hash slots."""
MAX_LANGUAGES = 1000
"""A label set beyond this is refused: the labels are then no languages."""
EVIDENCE_BYTES = 60
"""A text's evidence counts as that of at most so many independent n-grams."""
AMBIGUOUS_BELOW = 0.6
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray
    """One row of plus and minus ones per language."""
    weights: np.ndarray
    """Log odds by hash slot and codeword position."""
    trust: np.ndarray
    """Weight of each position in the decoding."""


def make_codewords(count: int) -> np.ndarray:
    """All distinct two-way splits for up to six languages, fixed random ones beyond."""
    if count < 2:
        return np.ones((count, 0), dtype=np.int8)
    if count <= 6:
        splits = np.arange(2 ** (count - 1) - 1)
        bits = (splits[None, :] >> np.arange(count - 1)[:, None]) & 1
        return np.vstack([np.ones((1, len(splits)), int), 2 * bits - 1]).astype(np.int8)
    length = int(np.ceil(10 * np.log2(count)))
    halves = np.tile([1, -1], (length, count // 2 + 1))[:, :count]
    draw = np.random.Generator(np.random.PCG64(count))
    return np.array([draw.permutation(row) for row in halves], dtype=np.int8).T


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams by language and slot, added up within the task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.asarray(batch.column(1).to_pylist(), dtype=object)
        for first, last, data, offsets in textbytes.slices(batch.column(0)):
            clean, starts = textbytes.padded(data, offsets, ORDER - 1)
            slots, own = textbytes.gram_slots(clean, ORDER, SLOT_BITS), names[first:last]
            for name in set(own):
                chosen = np.repeat(own == name, np.diff(starts))
                found = np.bincount(slots[chosen], minlength=1 << SLOT_BITS)
                sums[name] = sums.get(name, 0) + found
    for name, found in sums.items():
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(slots), pa.string()), pa.array(slots.astype(np.int32)),
             pa.array(found[slots].astype(np.int64))], names=["lang", "slot", "n"])


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on columns ``text`` and ``lang``, over all rows where neither is null.

    Without such rows the model knows no language and answers ``und`` for every text.
    """
    textbytes.bound_batches(labelled.sparkSession)
    spark = labelled.sparkSession
    counts = (labelled.select("text", "lang").filter("text is not null and lang is not null")
              .mapInArrow(_slot_counts, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).persist())
    totals = counts.groupBy("lang").agg(F.sum("n").cast("double").alias("total")).orderBy("lang").limit(
        MAX_LANGUAGES + 1).collect()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different languages")
    languages = [r["lang"] for r in totals]
    codewords = make_codewords(len(languages))
    positions = codewords.shape[1]
    weights = np.zeros((1 << SLOT_BITS, positions), dtype=np.float32)
    if positions:
        known = spark.createDataFrame(
            [(r["lang"], r["total"], [int(v) for v in word]) for r, word in zip(totals, codewords, strict=True)],
            "lang string, total double, word array<int>")
        shares = counts.join(F.broadcast(known), "lang").withColumn("share", F.col("n") / F.col("total"))
        sides = shares.groupBy("slot").agg(F.array(*(
            F.sum(F.when(F.col("word")[k] == side, F.col("share")).otherwise(0.0))
            for side in (1, -1) for k in range(positions))).alias("sides")).toArrow()
        table = np.zeros((1 << SLOT_BITS, 2, positions))
        if sides.num_rows:
            table[sides["slot"].to_numpy()] = np.array(sides["sides"].to_pylist()).reshape(-1, 2, positions)
        table /= np.stack([(codewords == side).sum(0) for side in (1, -1)])[None]
        table += 1e-7
        weights = np.log(table[:, 0] / table[:, 1]).astype(np.float32)
        trust = ((table[:, 0] - table[:, 1]) * weights).sum(0)
        trust = trust / max(trust.max(), 1e-9)
    else:
        trust = np.zeros(0)
    counts.unpersist()
    return LanguageModel(languages, codewords, weights, trust)


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest codeword of each row of margins, and its probability."""
    agreement = margins[:, None, :] * model.codewords[None]
    loss = (np.logaddexp(0, -agreement) * model.trust).sum(-1)
    chance = np.exp(loss.min(1, keepdims=True) - loss)
    chance /= chance.sum(1, keepdims=True)
    best = chance.argmax(1)
    return best, chance[np.arange(len(best)), best]


def identify_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    Null text and text without any letter gives ``und`` with score 0, not ambiguous.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = "lang string, score double, ambiguous boolean"

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        best, score = np.zeros(len(texts), int), np.ones(len(texts))
        positions = fitted.codewords.shape[1]
        if positions:
            for first, last, data, offsets in textbytes.slices(texts, textbytes.SLICE_BYTES * 8 // (8 + positions)):
                clean, starts = textbytes.padded(data, offsets, ORDER - 1)
                odds = fitted.weights[textbytes.gram_slots(clean, ORDER, SLOT_BITS)]
                odds[(starts[:-1, None] + np.arange(ORDER - 1)).ravel()] = 0
                sizes = np.maximum(1, np.diff(offsets))
                margins = np.add.reduceat(odds, starts[:-1], axis=0, dtype=np.float64) / sizes[:, None]
                best[first:last], score[first:last] = decode(
                    fitted, margins * np.minimum(sizes, EVIDENCE_BYTES)[:, None])
        names = pa.array(np.asarray(fitted.languages, dtype=object)[best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(score < AMBIGUOUS_BELOW)],
                                          names=["lang", "score", "ambiguous"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    if not model.languages:
        return none
    return F.when(text.rlike(r"\p{L}"), identify(text)).otherwise(none)


def training_rows(documents: DataFrame) -> DataFrame:
    """Texts with a known language, outside the held-out quarter (by checksum of the id)."""
    return documents.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2).select("text", "lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model of the labelled ones.

    Returns doc_id, held_out (kept from training), lang_pred, score and ambiguous.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(training_rows(documents))
    found = documents.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
                             identify_language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")

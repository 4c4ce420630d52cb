"""Toxicity scores from class-conditional Kneser-Ney models.

Two language models over short byte sequences, one of toxic and one of ordinary labelled
texts, share their backoff: a sequence that a class has never or rarely shown is judged by
continuation counts of both classes together, so rare expressions move the score little.
A text's passages are compared by the difference of the two length-normalised
log-likelihoods.  The strongest passage and the whole text's average enter a logistic
calibration, which gives a score between 0 and 1.

Each sequence counts once per text, so that one long or repetitive text can't sway a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm import textbytes
from cabmeter.llm.idfilter import may_contain
from cabmeter.session import shared_dir

ORDER = 6
"""Bytes in a counted sequence: five of context and the one they predict."""
PART_ROWS = 1 << 16
"""The model is dealt over parts of about so many counted sequences; a task reads one at a time."""
DISCOUNT = 0.75
PASSAGE = 8
"""Bytes in a compared passage, about one word."""
CALIBRATION_SHARE = 3
"""The calibration scores one labelled text in so many, by counts of the others only."""
CALIBRATION_ROWS = 20_000
"""At most about so many labelled texts are fetched (two numbers each) for the calibration."""
THRESHOLD = 0.7

_CLASSES = ("toxic", "ordinary", "toxic_other", "ordinary_other")
"""Texts per class; the last two leave out the texts that the calibration scores."""
_COUNTS = "gram long, " + ", ".join(f"{c} long" for c in _CLASSES)
_CONTEXT = 1 << 48
"""Marks a context's code in a table that also holds whole sequences."""
_PRIME = 1_000_003
"""Contexts modulo this prime depend on all their bytes."""
_HELD_ROWS = 400_000
"""A task holds about so many counted rows, to bound its memory."""


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood difference of every counted sequence, and the calibration's weights."""

    parts: list[Broadcast]
    weights: tuple[float, float, float]


def _pack(clean: np.ndarray) -> np.ndarray:
    """Each position's last ``ORDER`` bytes as one integer, the newest lowest."""
    code = np.zeros(len(clean), dtype=np.int64)
    for back in range(ORDER):
        code[back:] |= clean[:len(clean) - back].astype(np.int64) << (8 * back)
    return code


def _slot(codes: np.ndarray, size: int) -> np.ndarray:
    """First place to look for a code in a table of ``size`` slots, a power of two."""
    bits = size.bit_length() - 1
    return ((codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts (a row each) of equal codes."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    at = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, int)
    return codes[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per sequence and class, added up within the task before they are shuffled."""
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))

    def record(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes), *(pa.array(c.astype(np.int64)) for c in counts.T)],
                                          names=["gram", *_CLASSES])

    for batch in batches:
        toxic, scored = (batch.column(k).to_numpy(zero_copy_only=False).astype(bool) for k in (1, 2))
        classes = np.column_stack([toxic, ~toxic, toxic & ~scored, ~toxic & ~scored]).astype(np.int32)
        for first, last, data, offsets in textbytes.slices(batch.column(0)):
            clean, starts = textbytes.padded(data, offsets, ORDER - 1)
            codes, each = _pack(clean), []
            for k in range(last - first):
                own = np.sort(codes[starts[k] + ORDER - 1:starts[k + 1]])
                each.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
            held.append(_summed(np.concatenate(each), np.repeat(classes[first:last], [len(x) for x in each], axis=0)))
            if sum(len(x[0]) for x in held) > _HELD_ROWS:
                held = [merged()]
                if len(held[0][0]) > _HELD_ROWS * 3 // 4:
                    yield record(*held.pop())
    if held:
        yield record(*merged())


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Kneser-Ney log-likelihood differences (toxic minus ordinary) of each counted sequence.

    ``backoff`` is what an uncounted continuation of the same context gets: the two
    classes' shares of discounted mass, as the shared lower-order estimate cancels out.
    """
    shorter = F.col("gram").bitwiseAND(F.lit((1 << (8 * (ORDER - 1))) - 1))
    same_context = Window.partitionBy("context")
    rows = counts.withColumns({"tail": shorter, "context": F.shiftright("gram", 8)}).select(
        "*", *(F.sum(c).over(same_context).alias(f"{c}_sum") for c in ("toxic", "ordinary")),
        *(F.count_if(F.col(c) > 0).over(same_context).alias(f"{c}_kinds") for c in ("toxic", "ordinary")))
    tails = counts.groupBy(shorter.alias("tail")).agg(F.count("*").alias("before"))
    same_tail = Window.partitionBy(F.shiftright("tail", 8))
    shared = tails.select("tail", (
        (F.col("before") - DISCOUNT + DISCOUNT * F.count("*").over(same_tail) / 64)
        / F.sum("before").over(same_tail)).alias("shared"))

    def mass(c: str) -> Column:
        return F.when(F.col(f"{c}_sum") == 0, 1.0).otherwise(
            DISCOUNT * F.col(f"{c}_kinds") / F.greatest(F.col(f"{c}_sum"), F.lit(1)))

    def chance(c: str) -> Column:
        seen = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{c}_sum"), F.lit(1))
        return seen + mass(c) * F.col("shared")

    return rows.join(shared, "tail").select(
        "gram", "context", (F.col("toxic") + F.col("ordinary")).alias("texts"),
        F.ln(chance("toxic") / chance("ordinary")).alias("ratio"),
        F.ln(mass("toxic") / mass("ordinary")).alias("backoff"))


def _hash_table(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and values by slot, at most half of the slots filled (-1: free).

    A code whose slot is taken goes to the next free one.
    """
    size = 1 << max(1, int(2 * len(codes) - 1).bit_length())
    keys, found = np.full(size, -1, np.int64), np.zeros(size, np.float32)
    at = _slot(codes, size)
    while len(codes):
        free = keys[at] < 0
        keys[at[free]] = codes[free]
        placed = keys[at] == codes
        found[at[placed]] = values[placed]
        codes, values, at = codes[~placed], values[~placed], (at[~placed] + 1) % size
    return keys, found


def _look_up(keys: np.ndarray, found: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Value of each code, NaN where the table doesn't have it."""
    values = np.full(len(codes), np.nan, np.float32)
    rows, at = np.arange(len(codes)), _slot(codes, len(keys))
    while len(rows):
        held = keys[at]
        hit = held == codes
        values[rows[hit]] = found[at[hit]]
        on = ~hit & (held >= 0)
        rows, codes, at = rows[on], codes[on], (at[on] + 1) % len(keys)
    return values


def _part_table(rows: pa.Table) -> pa.Table:
    """The hash table of one part: its sequences' ratios and its contexts' backoffs."""
    gram, context, ratio, backoff = (rows[c].to_numpy() for c in ("gram", "context", "ratio", "backoff"))
    contexts, first = np.unique(context, return_index=True)
    table = _hash_table(np.concatenate([gram, contexts | _CONTEXT]), np.concatenate([ratio, backoff[first]]))
    return pa.table({"part": rows["part"][:1], **{
        name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("keys", "found"), table, strict=True)}})


def _parts(counts: DataFrame) -> list[Broadcast]:
    """Deal the ratios of all counted sequences over hash tables of bounded size.

    A sequence is in the part of its context.  The tables pass through the driver one by one
    and lie on the executors' disks.
    """
    sc = counts.sparkSession.sparkContext
    shared_dir(counts.sparkSession)
    ratios = likelihood_ratios(counts).persist()
    parts = 1 + ratios.count() // PART_ROWS
    tables = ratios.select((F.col("context") % _PRIME % parts).cast("int").alias("part"), "gram", "context", "ratio",
                           "backoff").groupBy("part").applyInArrow(
        _part_table, "part int, keys binary, found binary").coalesce(parts).checkpoint()
    ratios.unpersist()
    nothing = sc.broadcast(_hash_table(np.zeros(0, np.int64), np.zeros(0)))
    found = [nothing] * parts
    for row in tables.toLocalIterator():
        found[row["part"]] = sc.broadcast((np.frombuffer(row["keys"], np.int64), np.frombuffer(row["found"], np.float32)))
    return found


def _values(codes: np.ndarray, parts: list[Broadcast]) -> np.ndarray:
    """Each sequence's log-likelihood difference, or its context's backoff, or 0."""
    part = ((codes >> 8) % _PRIME % len(parts)).astype(np.min_scalar_type(len(parts)))
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=len(parts)))
    values = np.zeros(len(codes), np.float32)
    for k, held in enumerate(parts):
        rows = order[ends[k - 1] if k else 0:ends[k]]
        if len(rows):
            # Read from the local disk each time: ``value`` would keep every part in memory.
            path = getattr(held, "_path", None)
            table = held.load_from_path(path) if path else held.value
            asked = codes[rows]
            got = _look_up(*table, asked)
            missing = np.flatnonzero(np.isnan(got))
            got[missing] = np.nan_to_num(_look_up(*table, (asked[missing] >> 8) | _CONTEXT))
            values[rows] = got
    return values


def _evidence(texts: pa.Array, parts: list[Broadcast]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's strongest passage and average, as log-likelihood differences per byte."""
    strongest, average = np.zeros(len(texts)), np.zeros(len(texts))
    held = [(first, last, offsets, textbytes.padded(data, offsets, PASSAGE + ORDER))
            for first, last, data, offsets in textbytes.slices(texts)]
    if not held:
        return strongest, average
    found = _values(np.concatenate([_pack(clean) for *_, (clean, _) in held]), parts)
    done = 0
    for first, last, offsets, (clean, starts) in held:
        values = found[done:done + len(clean)]
        done += len(clean)
        for k in range(PASSAGE + ORDER):  # a text starts anew: nothing before it counts
            values[starts[:-1] + k] = 0
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        average[first:last] = (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(1, np.diff(offsets))
        passages = np.zeros(len(values))
        passages[PASSAGE - 1:] = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
        for k in range(PASSAGE):
            passages[starts[:-1] + k] = 0
        strongest[first:last] = np.maximum.reduceat(passages, starts[:-1])
    return strongest, average


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Newton steps for a lightly penalised logistic regression on two columns."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([1e-2, 1e-2, 1e-6])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def _evidence_column(parts: list[Broadcast], text: Column) -> Column:
    @F.arrow_udf("strongest double, average double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(v) for v in _evidence(texts, parts)],
                                          names=["strongest", "average"])

    return evidence(text)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit both language models and the calibration on columns ``text`` and ``toxic`` (0 or 1).

    Rows with a null label are left out; null text reads as empty.  Without any rows, or
    with one class only, the model scores every text by the share of toxic labels.
    """
    textbytes.bound_batches(labelled.sparkSession)
    known = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    known = known.filter("toxic in (0, 1)").withColumn(
        "scored", F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0)
    counts = known.mapInArrow(_count_batches, _COUNTS).groupBy("gram").agg(
        *(F.sum(c).alias(c) for c in _CLASSES)).persist()
    others = counts.select("gram", F.col("toxic_other").alias("toxic"), F.col("ordinary_other").alias("ordinary"))
    other_parts = _parts(others.filter("toxic + ordinary > 0"))
    found = _evidence_column(other_parts, F.col("text"))
    rows = (known.filter("scored").select("toxic", found.alias("found"), F.xxhash64("text", F.lit(1)).alias("h"))
            .orderBy("h").limit(CALIBRATION_ROWS).select("toxic", "found.*").toPandas())
    for part in other_parts:
        part.unpersist()
    parts = _parts(counts.select("gram", "toxic", "ordinary"))
    counts.unpersist()
    y = rows["toxic"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        share = min(max(y.mean() if len(y) else 0.0, 1e-3), 1 - 1e-3)
        return ToxicityModel(parts, (0.0, 0.0, float(np.log(share / (1 - share)))))
    return ToxicityModel(parts, _logistic(rows[["strongest", "average"]].to_numpy(), y))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score of a text column, 0 to 1; null and empty texts get the score of no evidence."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        strongest, average = _evidence(texts, model.parts)
        a, b, c = model.weights
        return pa.array(1 / (1 + np.exp(-np.clip(a * strongest + b * average + c, -30, 30))))

    return score(text)


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the held-out third (by checksum of the id)."""
    known = labels.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).filter("toxic is not null")
    return documents.select("doc_id", "text").filter(may_contain(known, "doc_id", F.col("doc_id"))).join(known, "doc_id").select("text", "toxic")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model of the labelled ones.

    Returns doc_id, held_out (kept from training), score and predicted (1 from 0.7 up).
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(training_rows(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
    scored = documents.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
        toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

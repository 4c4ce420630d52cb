"""Model fitting with MLlib, and scoring as plain projections.

Fits run on a narrow, persisted feature table that is released afterwards.
Linear models come back as an intercept and weights, and score rows with a
projection (``linear_prediction``), so scoring stays in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.geo import with_nearest
from cabmeter.session import shared_dir

FIT_ROWS = 500_000
"""Rows per partition of a fit."""
RUN_POINTS = 64
"""Neighbouring points that k-means takes together where it can."""


@contextmanager
def persisted(df: DataFrame, partitions: int | None = None):
    """Persist a (narrow) table for an iterative fit and release it afterwards."""
    if partitions:
        df = df.repartition(partitions)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def default_parallelism(df: DataFrame) -> int:
    """As many partitions as shuffles take, but at least one and at most two per core.

    Every task of a fit sends its own sums, so more only cost.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * cores))


def sized_partitions(df: DataFrame, rows_per_partition: int, least: int) -> int:
    """Partitions of about ``rows_per_partition`` rows, as many as the table needs and at
    least ``least``."""
    return max(least, -(-df.count() // rows_per_partition))


# ---------------------------------------------------------------- k-means


def _near_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Points (x, y) as bytes, in blocks of about ``FIT_ROWS`` where each run of ``RUN_POINTS`` lies close together."""

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        points = np.stack([np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1)], 1)
        points = points[np.argsort(points[:, 0], kind="stable")]
        strip = np.arange(len(points)) // (RUN_POINTS * math.ceil(math.sqrt(len(points) / RUN_POINTS)))
        return pa.RecordBatch.from_arrays([pa.array([points[np.lexsort((points[:, 1], strip))].tobytes()])], names=["points"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= FIT_ROWS:
            yield block(held)
            held = []
    if sum(map(len, held)):
        yield block(held)


Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
"""The points of a block, and per run of them the corners of its box, its sums and its size."""


def _runs(data: bytes) -> Runs:
    points = np.frombuffer(data).reshape(-1, 2)
    starts = np.arange(0, len(points), RUN_POINTS)
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    corners = np.stack([np.stack([x[:, 0], y[:, 1]], 1) for x in (low, high) for y in (low, high)])
    return points, corners, np.add.reduceat(points, starts), np.diff(np.append(starts, len(points)))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point; ties go to the first."""
    found, least = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    for i, (x, y) in enumerate(centres):
        d = (points[:, 0] - x)**2 + (points[:, 1] - y)**2
        closer = d < least
        found[closer] = i
        np.minimum(least, d, out=least)
    return found


def _centre_sums(blocks: Iterator[Runs], centres: np.ndarray) -> Iterator[np.ndarray]:
    """Per centre the sums and the number of its points.

    The places nearest one centre form a convex area.  A run whose four corners have the same nearest centre
    therefore counts as a whole, and only the other runs' points are looked at.
    """
    total = np.zeros((len(centres), 3))
    for points, corners, sums, sizes in blocks:
        at = np.stack([_nearest(corner, centres) for corner in corners])
        whole = (at == at[0]).all(0)
        single = points[np.repeat(~whole, sizes)]
        for own, values, count in ((at[0][whole], sums[whole], sizes[whole]), (_nearest(single, centres), single, None)):
            for column, weights in enumerate((values[:, 0], values[:, 1], count)):
                total[:, column] += np.bincount(own, weights, len(centres))
    yield total


def fit_kmeans(df: DataFrame, lat: str, lon: str, k: int = 15, seed: int = 1,
               max_iter: int = 10_000, tol: float = 0.0) -> list[tuple[int, float, float]]:
    """Fit k centres to (lat, lon) points by k-means; ids follow ascending (lat, lon).

    The fit iterates until no centre moves (by more than ``tol``), so the
    centres are the means of their points; a fit that is still moving after
    ``max_iter`` rounds is an error.  MLlib chooses the first centres.  The rounds add up sums in a
    fixed order, as centres whose last digits change with the order of tasks would never stand still.
    Renumbering by position makes the ids independent of the fit's internal order.
    """
    pts = VectorAssembler(inputCols=[lat, lon], outputCol="features").transform(
        df.select(F.col(lat).cast("double").alias(lat), F.col(lon).cast("double").alias(lon)))
    partitions = sized_partitions(df, FIT_ROWS, default_parallelism(df))
    with persisted(pts.select("features"), partitions) as cached:
        first = KMeans(k=k, seed=seed, maxIter=1, tol=tol, distanceMeasure="euclidean").fit(cached)
        centres = np.array(first.clusterCenters())
        xy = cached.select(vector_to_array("features").alias("p")).select(F.col("p")[0].alias("x"), F.col("p")[1].alias("y"))
        runs = xy.mapInArrow(_near_points, "points binary").rdd.map(lambda row: _runs(row["points"])).persist(
            StorageLevel.MEMORY_AND_DISK)
        runs.count()
    try:
        for _ in range(1, max_iter):
            total = sum(runs.mapPartitions(lambda blocks, now=centres: _centre_sums(blocks, now)).collect())
            before, filled = centres, total[:, 2] > 0
            centres = np.where(filled[:, None], total[:, :2] / np.maximum(total[:, 2:], 1), before)
            if (((centres - before)**2).sum(1) <= tol**2).all():
                break
        else:
            raise RuntimeError(f"centres still move after {max_iter} rounds; allow more, or set tol")
    finally:
        runs.unpersist()
    return [(i, la, lo) for i, (la, lo) in enumerate(sorted((float(c[0]), float(c[1])) for c in centres))]


def cluster_summary(df: DataFrame, centres: Sequence[tuple[int, float, float]],
                    lat: str, lon: str) -> DataFrame:
    """Per centre: id, position, points nearest it (ties to the smaller id), and their cost."""
    spark = df.sparkSession
    labelled = with_nearest(df.select(lat, lon), lat, lon, centres, "cluster_id", "d2")
    stats = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("points"),
                                               F.sum("d2").alias("cost"))
    pos = spark.createDataFrame([(c, la, lo) for c, la, lo in centres],
                                "cluster_id int, centre_lat double, centre_lon double")
    return (pos.join(stats, "cluster_id", "left")
            .select("cluster_id", "centre_lat", "centre_lon",
                    F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost")))


# ---------------------------------------------------------------- linear models


@dataclass(frozen=True)
class LinearFit:
    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept)] + list(zip(self.features, self.weights))


def fit_linear(df: DataFrame, features: Sequence[str], label: str = "label",
               reg_param: float = 0.0) -> LinearFit:
    """Least squares with intercept and an optional ridge penalty, by normal equations.

    A first aggregation pass gathers counts, means and ranges; a second sums
    the products of centred values, so coordinates far from zero lose no
    precision.  The small system is solved on the driver.  Weights solve (C + (reg / sd_y) diag(C)) w = c,
    with C the feature covariances, c their covariances with the label and
    sd_y the label's population deviation; reg = 0 is ordinary least squares.
    Texts are read as numbers; rows with a missing or unreadable value are left out.
    This is the standardised ridge penalty of MLlib's linear regression.  A
    constant feature (min = max) gets weight 0; the intercept is
    mean(y) - w . mean(x).
    """
    feats = list(features)
    k = len(feats)
    x = [F.col(c).try_cast("double") for c in feats]
    y = F.col(label).try_cast("double")
    rows = df.select(*[xi.alias(f"x{i}") for i, xi in enumerate(x)], y.alias("y")).dropna()
    xs = [F.col(f"x{i}") for i in range(k)]
    first = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"),
                     *[F.avg(xs[i]).alias(f"m{i}") for i in range(k)],
                     *[F.min(xs[i]).alias(f"lo{i}") for i in range(k)],
                     *[F.max(xs[i]).alias(f"hi{i}") for i in range(k)]).first()
    if not first["n"]:
        raise ValueError("no complete rows to fit")
    dx = [xs[i] - F.lit(first[f"m{i}"]) for i in range(k)]
    dy = F.col("y") - F.lit(first["my"])
    sums = [F.sum(dy * dy).alias("syy")]
    sums += [F.sum(dx[i] * dy).alias(f"cy{i}") for i in range(k)]
    sums += [F.sum(dx[i] * dx[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    second = rows.agg(*sums).first()
    n = float(first["n"])
    C = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            C[i, j] = C[j, i] = second[f"c{i}_{j}"] / n
    c = np.array([second[f"cy{i}"] / n for i in range(k)])
    sd_y = float(np.sqrt(second["syy"] / n))
    means = np.array([first[f"m{i}"] for i in range(k)])
    varies = np.array([first[f"lo{i}"] < first[f"hi{i}"] for i in range(k)])
    w = np.zeros(k)
    if varies.any():
        A = C[np.ix_(varies, varies)]
        if reg_param > 0 and sd_y > 0:
            A = A + (reg_param / sd_y) * np.diag(np.diag(A))
        w[varies] = np.linalg.lstsq(A, c[varies], rcond=None)[0]
    intercept = float(first["my"] - w @ means)
    return LinearFit(tuple(feats), intercept, tuple(float(v) for v in w))


def linear_prediction(fit: LinearFit, cast: str = "double") -> Column:
    """intercept + sum of weight * feature, as one projection."""
    expr = F.lit(fit.intercept)
    for name, w in zip(fit.features, fit.weights):
        expr = expr + F.lit(w) * F.col(name).cast(cast)
    return expr


# ---------------------------------------------------------------- tree ensembles


def _assembled(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.select(*keep, F.col(label).cast("double").alias("label"),
                  *[F.col(c).cast("double").alias(c) for c in features]))


def fit_random_forest(train: DataFrame, features: Sequence[str], label: str = "label",
                      num_trees: int = 100, max_depth: int = 10, max_bins: int = 32,
                      seed: int = 42) -> PipelineModel:
    """Bootstrap forest of regression trees, every feature considered at each split.

    Deep trees cache each row's node id, which is checkpointed periodically
    into the shared folder.
    """
    shared_dir(train.sparkSession)
    data = _assembled(train, features, label, [])
    rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees,
                               maxDepth=max_depth, maxBins=max_bins, seed=seed,
                               featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
                               impurity="variance", maxMemoryInMB=256, cacheNodeIds=True)
    partitions = sized_partitions(train, FIT_ROWS, default_parallelism(train))
    with persisted(data.select("features", "label"), partitions) as cached:
        model = rf.fit(cached)
    return PipelineModel(stages=[VectorAssembler(inputCols=list(features), outputCol="features"),
                                 model])

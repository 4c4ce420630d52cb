"""Centroid clustering of embedding vectors in whole numbers.

Vectors are turned into integers, and every distance that decides something is computed in
integers, so results don't depend on how rows are spread over tasks.  To compare fewer pairs,
each vector also keeps its leading coordinates after a PCA rotation and the norm of what they
leave out.  The distance of the leading coordinates plus the squared difference of the two norms is
never above the true distance.  Centroids for which this bound exceeds the distance to a first candidate are
skipped; the others are compared in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.session import run_path

COMPONENTS, CENTROIDS, ROUNDS, SCALE = 64, 40, 5, 256
LEADING = 16
"""Rotated coordinates stored per vector."""
LIMIT = 1 << 27
"""Largest whole component whose squared distances fit 64 bits."""
_PAIRS = 1 << 14


def _whole(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``size`` finite components, and those vectors as integers."""
    column = column.cast(pa.list_(pa.float64()))
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False)
    values = column.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(1)
    whole = np.floor(values[finite] * scale)
    if len(whole) and np.abs(whole).max() > LIMIT:
        raise ValueError(f"components beyond {LIMIT / scale:.0f} give distances that don't fit 64 bits")
    fits[fits] = finite
    return fits, whole.astype(np.int64)


def _table(names: list[str], *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=names)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1]).cast(
        pa.list_(pa.from_numpy_dtype(matrix.dtype)))


def _moments(size: int, scale: int):
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            whole = _whole(batch.column(0), size, scale)[1].astype(np.float64)
            rows = np.column_stack([whole, np.ones(len(whole))])
            total += rows.T @ rows
        yield _table(["sums"], _lists(total.reshape(1, -1)))

    return moments


def principal_axes(vectors: DataFrame, column: str, size: int = COMPONENTS, scale: int = SCALE) -> np.ndarray:
    """All principal axes of the whole-number vectors, the widest first, as columns."""
    sums = vectors.select(column).mapInArrow(_moments(size, scale), "sums array<double>").select(
        F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2)
    for row in sums.collect():
        total[row["at"]] = row["value"]
    total = total.reshape(size + 1, size + 1) / max(1.0, total[-1])
    return np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))[1][:, ::-1]


def _bounds(whole: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading rotated coordinates, and the norm of the remaining ones."""
    turned = whole @ axes
    return turned[:, :LEADING].copy(), np.linalg.norm(turned[:, LEADING:], axis=1)


def _prepared(axes: np.ndarray, scale: int):
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, whole = _whole(batch.column(1), len(axes), scale)
            lead, rest = _bounds(whole, axes)
            yield _table(["id", "whole", "lead", "rest"], batch.column(0).filter(pa.array(fits)),
                         _lists(whole.astype(np.int32)), _lists(lead), pa.array(rest))

    return prepare


def nearest_centroids(whole: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                      axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of every vector's nearest centroid, ties to the smaller number."""
    centre_lead, centre_rest = _bounds(centroids, axes)
    least = ((lead**2).sum(1)[:, None] - 2 * lead @ centre_lead.T + (centre_lead**2).sum(1)
             + (rest[:, None] - centre_rest) ** 2)
    # Rounding may lift a bound slightly above the true distance.
    size = (lead**2).sum(1)[:, None] + (centre_lead**2).sum(1) + rest[:, None] ** 2 + centre_rest**2
    least -= 1e-9 * size + 1
    first = least.argmin(1)
    reach = ((whole - centroids[first]) ** 2).sum(1)
    distances = np.full(least.shape, np.iinfo(np.int64).max)
    rows, candidates = np.nonzero(least <= reach[:, None])
    for low in range(0, len(rows), _PAIRS):
        r, c = rows[low:low + _PAIRS], candidates[low:low + _PAIRS]
        distances[r, c] = ((whole[r] - centroids[c]) ** 2).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(best)), best]


def _read(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    whole, lead, rest = (batch.column(c) for c in ("whole", "lead", "rest"))
    return (whole.flatten().to_numpy().reshape(-1, size).astype(np.int64), lead.flatten().to_numpy().reshape(len(rest), -1),
            rest.to_numpy())


def _sums(centroids: np.ndarray, axes: np.ndarray):
    """Componentwise sums and the count of every cluster's vectors, one row per task and cluster."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), len(axes) + 1), dtype=np.int64)
        for batch in batches:
            vectors = _read(batch, len(axes))
            best, _ = nearest_centroids(*vectors, centroids, axes)
            np.add.at(total, best, np.column_stack([vectors[0], np.ones(len(best), np.int64)]))
        yield _table(["cluster", "sums"], pa.array(np.arange(len(total), dtype=np.int32)), _lists(total))

    return sums


def _labels(centroids: np.ndarray, axes: np.ndarray):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest_centroids(*_read(batch, len(axes)), centroids, axes)
            yield _table(["id", "cluster", "distance"], batch.column("id"), pa.array(best.astype(np.int32)),
                         pa.array(distance))

    return label


def _moved(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The rounded-down means of all clusters; empty clusters keep their centroid."""
    totals = vectors.select("whole", "lead", "rest").mapInArrow(
        _sums(centroids, axes), "cluster int, sums array<long>").select(
        "cluster", F.posexplode("sums").alias("at", "value")).groupBy("cluster", "at").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    sums = {(row["cluster"], row["at"]): int(row["value"]) for row in totals.collect()}
    size = len(axes)
    return np.array([[sums[i, at] // sums[i, size] for at in range(size)] if sums.get((i, size)) else old
                     for i, old in enumerate(centroids.tolist())], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CENTROIDS, rounds: int = ROUNDS, size: int = COMPONENTS,
                    scale: int = SCALE, seed: int = 2) -> DataFrame:
    """Cluster the vectors of ``size`` finite components (columns vec_id, embedding).

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the vectors
    with the smallest SHA-256 of ``seed:vec_id``.  Every round assigns all vectors to the
    nearest centroid and moves each centroid to its vectors' rounded-down mean.

    Returns per vector vec_id, cluster, distance (squared), cluster_inertia and inertia (the
    distances summed over its cluster and over all) and centroid_sha256.  Vectors that are null,
    of another length or with null or non-finite components are left out; repeated rows count each
    time, and equal hashes are ordered by components.  With fewer vectors than clusters there
    are fewer clusters, and without vectors no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").alias("id"), "embedding")
    axes = principal_axes(rows, "embedding", size, scale)
    path = run_path(spark, "whole-vectors")
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_prepared(axes, scale), f"id {kind}, whole array<int>, lead array<double>, rest double").write.parquet(path)
    stored = spark.read.parquet(path)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = stored.select(order.alias("order"), "whole").orderBy("order", "whole").limit(clusters).collect()
    centroids = np.array([row["whole"] for row in first], dtype=np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(stored, centroids, axes)
    found = stored.mapInArrow(_labels(centroids, axes), f"id {kind}, cluster int, distance long").checkpoint()
    inertia = {row["cluster"]: int(row["total"]) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), name) for i, name in enumerate(names) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

"""Approximate nearest neighbours by inner product, with randomly rotated one-bit codes.

Every vector is rotated and each coordinate reduced to its sign.  From the packed bits and two
correction scalars, a query's inner product with the vector is estimated together with an
error bound.  Only vectors whose upper bound reaches the k-th best lower bound are ranked by
their original coordinates.

All vectors are indexed, in blocks of bounded size.  Each block meets all query blocks, and
the best of all blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.vectors import to_matrix, usable

NEIGHBOURS = 20
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
ERROR_FACTOR = 4.0
"""Width of the error bound in standard deviations; recall rises with it."""


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    draw = np.random.Generator(np.random.PCG64(size)).standard_normal((size, size))
    q, r = np.linalg.qr(draw)
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, and the scalars for estimate and error."""
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn
    agreement = np.abs(turned).sum(1) / length / np.sqrt(vectors.shape[1])
    codes = np.packbits(turned > 0, axis=1)
    return (codes, length / (np.sqrt(vectors.shape[1]) * agreement),
            length * np.sqrt(np.maximum(0, 1 - agreement**2)) / agreement / np.sqrt(max(1, vectors.shape[1] - 1)))


def estimate(queries: np.ndarray, turn: np.ndarray, codes: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Estimated inner products of all queries with all codes, by table lookups per byte."""
    turned = queries @ turn
    turned = np.pad(turned, ((0, 0), (0, 8 * codes.shape[1] - turned.shape[1])))
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1
    tables = np.einsum("qbj,vj->qbv", turned.reshape(len(queries), -1, 8), signs)
    total = np.zeros((len(queries), len(codes)))
    for k in range(codes.shape[1]):
        total += tables[:, k][:, codes[:, k]]
    return total * scale


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (query id, ids, inner products) of each query's nearest other vectors."""
    turn = rotation(vectors.shape[1])
    codes, scale, error = encode(vectors, turn)
    for low in range(0, len(queries), 64):
        part = queries[low:low + 64]
        near = estimate(part, turn, codes, scale)
        for query, query_id, row in zip(part, query_ids[low:low + 64], near, strict=True):
            slack = ERROR_FACTOR * np.linalg.norm(query) * error
            own = ids == query_id
            floor = np.where(own, -np.inf, row - slack)
            least = np.partition(floor, -count)[-count] if len(floor) > count else -np.inf
            chosen = np.flatnonzero((row + slack >= least) & ~own)
            # A sum along rows adds every row in the same order, so equal vectors get equal scores.
            exact = (vectors[chosen] * query).sum(1)
            order = np.lexsort((ids[chosen], -exact))[:count]
            yield int(query_id), ids[chosen][order], exact[order]


def _search(count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                vectors, queries = (np.frombuffer(row[k]).reshape(-1, size) for k in ("vectors", "queries"))
                found = list(nearest(queries, np.frombuffer(row["query_ids"], np.int64), vectors,
                                     np.frombuffer(row["ids"], np.int64), count))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                     pa.array(np.concatenate([s for _, _, s in found]), pa.float64())],
                    names=["query_id", "vec_id", "score"])

    return search


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of rows with the same block: its ids and vectors as bytes."""
    held: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        block, size = (batch.column(k).to_numpy() for k in (0, 1))
        for key in set(zip(block.tolist(), size.tolist(), strict=True)):
            part = batch.filter(pa.array((block == key[0]) & (size == key[1])))
            held.setdefault(key, []).append((part.column(2).to_numpy(), to_matrix(part.column(3))))
    for (block, size), parts in held.items():
        ids, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([size], pa.int32()), pa.array([ids.astype(np.int64).tobytes()]),
             pa.array([vectors.tobytes()])], names=["block", "size", "ids", "vectors"])


def _blocks(rows: DataFrame, limit: int) -> tuple[DataFrame, int]:
    number = 1 + rows.count() // limit
    block = F.pmod(F.xxhash64("id"), F.lit(number)).cast("int").alias("block")
    return rows.select(block, F.size("vector").alias("size"), "id", "vector").repartition(number, "block").mapInArrow(
        _packed, "block int, size int, ids binary, vectors binary"), number


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` vectors of largest inner product for each query (columns vec_id, embedding).

    Returns query_id, rank, vec_id and score, nearest first, ties to the smaller id.  A query
    never finds its own id.  Null and zero vectors and those with null or non-finite
    components take no part, and vectors only meet others of their length.
    """
    known, asked = (rows.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")) for rows in (vectors, queries))
    index, number = _blocks(known, BLOCK_ROWS)
    asked, _ = _blocks(asked, QUERY_ROWS)
    asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                         F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias("block"))
    found = index.join(asked, ["block", "size"]).mapInArrow(_search(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))

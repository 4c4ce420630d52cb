"""Near-duplicate embeddings, found with hierarchical navigable small-world graphs.

Vectors of one label are dealt over shards of bounded size, and each shard gets a layered graph.
Every vector is then searched in every shard of its label.  A search descends the layers,
keeps a beam of the best vectors found, and spreads from there through all close ones.  Two
shards meet once and are searched from both sides: each link can be found from either end, so
links found from one end only show what searches miss.  Beams widen until both sides agree and
a sample compared in full misses nothing.  Links count only if the cosine in double precision
reaches the threshold.  Tasks return link counts and spanning links, from which components are
joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.vectors import to_matrix, usable
from cabmeter.session import shared_dir

THRESHOLD = 0.93
SHARD_ROWS = 16_384
DEGREE = 16
BEAM = 24
WIDEST = 384
AUDITED = 64
"""So many searches of each task are audited."""
_BATCH = 256


def _diverse(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Pick up to ``degree`` candidates per row.

    First come those closer to the row than to the ones already picked, which keeps far parts
    of the graph in reach; then the closest others, which knits groups of near copies together.
    """
    order = np.argsort(-near, axis=1, kind="stable")[:, :3 * degree]
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[ids]
    between = own @ own.transpose(0, 2, 1)
    kept = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        blocked = (kept & (between[:, k] > near[:, k, None])).any(1)
        kept[:, k] = ~blocked & (near[:, k] > -2) & (kept.sum(1) < degree // 2)
    place = np.argsort(~kept, axis=1, kind="stable")[:, :degree]
    out = np.where(np.take_along_axis(near, place, 1) > -2, np.take_along_axis(ids, place, 1), -1)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1)


def _beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Search many queries in step; returns the best ids and cosines of each (-1: none)."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[rows, entry] = True
    seen[:, -1] = True
    ids = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -3.0, np.float32)
    ids[:, 0], near[:, 0] = entry, np.einsum("qd,qd->q", vectors[entry], queries)
    fresh = ids >= 0
    while True:
        best = np.where(fresh, near, -3).argmax(1)
        active = rows[fresh[rows, best]]
        if not len(active):
            return ids, near
        fresh[active, best[active]] = False
        found = links[ids[active, best[active]]]
        new = ~seen[active[:, None], found]
        seen[active[:, None], found] = True
        close = np.where(new, np.einsum("qmd,qd->qm", vectors[found], queries[active]), -3)
        all_ids = np.hstack([ids[active], np.where(new, found, -1)])
        all_near = np.hstack([near[active], close.astype(np.float32)])
        all_fresh = np.hstack([fresh[active], new])
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        ids[active], near[active], fresh[active] = (np.take_along_axis(x, order, 1) for x in (all_ids, all_near, all_fresh))


def _heights(count: int) -> np.ndarray:
    """Highest layer of each vector, the same for every graph of this size."""
    draw = np.random.Generator(np.random.PCG64(count)).random(count)
    return np.floor(-np.log(np.maximum(draw, 1e-12)) / np.log(DEGREE)).astype(int)


def build_graph(vectors: np.ndarray, degree: int = DEGREE) -> list[np.ndarray]:
    """Links of each layer, the top one first; layer rows of absent vectors are -1.

    A vector is in each higher layer with a chance of one in ``DEGREE``.  Batches of vectors
    are inserted together: each is linked with the best of a search and of its own batch.
    """
    count = len(vectors)
    height = _heights(count)
    order = np.argsort(-height, kind="stable")
    layers: list[np.ndarray] = []
    for level in range(height.max(), -1, -1):
        width = 2 * degree
        links = np.full((count, width), -1)
        members = order[:int((height >= level).sum())]
        done = 1
        while done < len(members):
            batch = members[done:done + min(_BATCH, done)]
            entry = np.full(len(batch), order[0])
            for upper in layers:
                entry = _beam_search(vectors, upper, vectors[batch], entry, 1)[0][:, 0]
            entry = np.where(np.isin(entry, members[:done]), entry, order[0])
            ids, near = _beam_search(vectors, links, vectors[batch], entry, 2 * degree)
            peers = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(peers, -3)
            top = np.argsort(-peers, axis=1)[:, :degree]
            ids = np.hstack([ids, batch[top]])
            near = np.hstack([near, np.take_along_axis(peers, top, 1)])
            links[batch, :degree] = _diverse(vectors, np.maximum(ids, 0), np.where(ids >= 0, near, -3), degree)
            _link_back(vectors, links, batch, degree)
            done += len(batch)
        layers.append(links)
    return layers


def _link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray, degree: int) -> None:
    """Add the reverse of the batch's links, keeping the diverse best where rows are full."""
    source, target = np.repeat(batch, degree), links[batch, :degree].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("nd,nd->n", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target, near = source[order], target[order], near[order]
    starts = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
    rank = np.arange(len(target)) - np.repeat(starts, np.diff(np.append(starts, len(target))))
    keep = rank < degree
    nodes = target[starts]
    extra = np.full((len(nodes), degree), -1)
    extra[np.searchsorted(nodes, target[keep]), rank[keep]] = source[keep]
    extra = np.where((extra[:, :, None] == links[nodes][:, None]).any(2), -1, extra)
    ids = np.hstack([links[nodes], extra])
    near = np.where(ids >= 0, np.einsum("nmd,nd->nm", vectors[ids], vectors[nodes]), -3)
    links[nodes] = _diverse(vectors, np.maximum(ids, 0), near, links.shape[1])


def close_pairs(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, threshold: float,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of about the threshold or more that a search with this beam finds."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    margin = threshold - 0.002 * beam
    for low in range(0, len(queries), _BATCH):
        part = queries[low:low + _BATCH]
        # The top layer may have a single member, which has no links there.
        entry = np.full(len(part), _heights(len(vectors)).argmax())
        for upper in layers[:-1]:
            entry = _beam_search(vectors, upper, part, entry, 1)[0][:, 0]
        ids, near = _beam_search(vectors, layers[-1], part, entry, beam)
        row, at = np.nonzero(near >= margin)
        node = ids[row, at]
        seen = np.zeros((len(part), len(vectors) + 1), bool)
        seen[row, node] = seen[:, -1] = True
        while len(row):  # spread through close vectors
            found.append((row + low, node))
            more = layers[-1][node]
            row, node = np.repeat(row, more.shape[1]), more.ravel()
            new = ~seen[row, node]
            row, node = row[new], node[new]
            _, once = np.unique(row * len(vectors) + node, return_index=True)
            row, node = row[once], node[once]
            seen[row, node] = True
            close = np.einsum("nd,nd->n", vectors[node], part[row]) >= margin
            row, node = row[close], node[close]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


Shard = tuple[np.ndarray, list[np.ndarray]]
"""A shard's unit vectors in double precision and the layers of its graph."""


def _linked(left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], threshold: float) -> np.ndarray:
    """The pairs whose cosine reaches the threshold, as sorted numbers: row of left times rows of right, plus row of right."""
    a, b = pairs
    near = [np.einsum("nd,nd->n", left[a[k:k + 100_000]], right[b[k:k + 100_000]]) for k in range(0, len(a), 100_000)]
    kept = np.concatenate(near or [np.zeros(0)]) >= threshold
    return np.unique(a[kept] * len(right) + b[kept])


def audited_pairs(left: Shard, right: Shard, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs (row of left, row of right) of two shards, or of a shard with itself.

    The beam doubles until searches from both sides find the same links and a sample misses
    none.  Shards whose graphs fail at the widest beam are compared in full.
    """
    (one, one_graph), (two, two_graph) = left, right
    small = one.astype(np.float32), two.astype(np.float32)
    sample = np.arange(0, len(one), max(1, len(one) // AUDITED))
    truth = (one[sample] @ two.T >= threshold).sum(1)
    beam = BEAM
    while beam <= WIDEST:
        ahead = close_pairs(small[1], two_graph, small[0], threshold, beam)
        back = (ahead if one is two else close_pairs(small[0], one_graph, small[1], threshold, beam))[::-1]
        ahead, back = (_linked(one, two, x, threshold) for x in (ahead, back))
        if np.array_equal(ahead, back):
            a, b = np.divmod(ahead, len(two))
            if (np.bincount(a, minlength=len(one))[sample] >= truth).all():
                return a, b
        beam *= 2
    every = [np.nonzero(one[k:k + _BATCH] @ two.T >= threshold) for k in range(0, len(one), _BATCH)]
    return (np.concatenate([x[0] + k * _BATCH for k, x in enumerate(every)]), np.concatenate([x[1] for x in every]))


def _graph_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: ids, copies, unit vectors and graph as bytes."""
    held: dict[tuple[int, int, int], list[pa.RecordBatch]] = {}
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True))
        for key in set(keys):
            held.setdefault(key, []).append(batch.filter(pa.array([k == key for k in keys])))
    for (label, size, shard), parts in held.items():
        table = pa.Table.from_batches(parts)
        vectors = to_matrix(table["vector"])
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        layers = build_graph(vectors.astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [pa.array([label], pa.int64()), pa.array([size], pa.int32()), pa.array([shard], pa.int32()),
             *(pa.array([x.tobytes()], pa.binary()) for x in (
                 table["vec_id"].to_numpy().astype(np.int64), table["copies"].to_numpy().astype(np.int64), vectors,
                 np.stack(layers).astype(np.int32)))],
            names=["label", "size", "shard", "ids", "copies", "vectors", "graph"])


def _shard(vectors: bytes, graph: bytes, rows: int) -> Shard:
    return np.frombuffer(vectors).reshape(rows, -1), list(np.frombuffer(graph, np.int32).reshape(-1, rows, 2 * DEGREE))


def _search_rows(threshold: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies, other_ids, other_copies = (
                    np.frombuffer(row[k], np.int64) for k in ("ids", "copies", "other_ids", "other_copies"))
                left = _shard(row["vectors"], row["graph"], len(ids))
                right = left if row["same"] else _shard(row["other_vectors"], row["other_graph"], len(other_ids))
                a, b = audited_pairs(left, right, threshold)
                apart = ids[a] != other_ids[b]
                a, b = a[apart], b[apart]
                nodes, place = np.unique(np.concatenate([ids, other_ids]), return_inverse=True)
                count = np.zeros(len(nodes), np.int64)
                np.add.at(count, place[a], other_copies[b])
                left, right = place[a], place[len(ids):][b]
                if not row["same"]:  # within a shard each link is there in both directions
                    np.add.at(count, right, copies[a])
                root = np.arange(len(nodes))
                while True:
                    low = np.minimum(root[left], root[right])
                    before = root.copy()
                    np.minimum.at(root, left, low)
                    np.minimum.at(root, right, low)
                    root = root[root]
                    if (root == before).all():
                        break
                keep = (count > 0) | (root != np.arange(len(nodes)))
                yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (nodes, count, nodes[root])],
                                                 names=["vec_id", "links", "root"])

    return search


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors of equal label by cosine (columns vec_id, embedding, label).

    Returns vec_id, n_links, component_id and kept, a row per input row.  Rows with a null
    label or an unusable vector link with nothing, and vectors only with others of their length.
    Rows that repeat an id count as one vector; of different vectors under one id, n_links is the largest.
    """
    shared_dir(vectors.sparkSession)
    known = vectors.filter(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64(F.col("label").cast("string")).alias("label"),
        F.size("embedding").alias("size"), F.col("embedding").alias("vector")).dropDuplicates()
    same = ["label", "size", "vector"]
    classes = known.groupBy(same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    shards = classes.groupBy("label", "size").agg((1 + F.floor(F.count("*") / SHARD_ROWS)).cast("int").alias("shards"))
    dealt = classes.join(shards, ["label", "size"]).select(
        "label", "size", F.pmod(F.xxhash64("first"), "shards").cast("int").alias("shard"),
        F.col("first").alias("vec_id"), "copies", "vector", "shards")
    kinds = "label long, size int, shard int, ids binary, copies binary, vectors binary, graph binary"
    graphs = dealt.drop("shards").repartition("label", "size", "shard").mapInArrow(_graph_rows, kinds).checkpoint()
    others = graphs.select("label", "size", F.col("shard").alias("other"), *(
        F.col(c).alias(f"other_{c}") for c in ("ids", "copies", "vectors", "graph")))
    pairs = graphs.join(others, ["label", "size"]).filter("shard <= other").withColumn(
        "same", F.col("shard") == F.col("other")).repartition("label", "size", "shard", "other")
    found = pairs.mapInArrow(_search_rows(threshold), "vec_id long, links long, root long").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    members = known.join(classes, same).select("vec_id", "first", "copies")
    copies = members.filter("vec_id <> first").select("vec_id", F.col("first").alias("root"))
    component = connected_components(found.select("vec_id", "root").union(copies), "vec_id", "root")
    counted = members.join(links.withColumnRenamed("vec_id", "first"), "first", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).groupBy(
        "vec_id").agg(F.max("n_links").alias("n_links"))
    label = F.coalesce("component", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(counted, "vec_id", "left")
            .join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    label.alias("component_id"), (label == F.col("vec_id")).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings of equal label: cosine 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

"""Exact Jaccard similarity join of word n-gram sets, with PartEnum signatures.

Sets of similar size share a size band.  In a band, the domain of hashed n-grams is cut into
parts, and every part into three pieces.  Each choice of two pieces of a part gives one signature,
unless both are empty.  Sets over the similarity threshold differ in so few n-grams that in some part
at most one piece differs, and both sets have the signature of the other two.  This takes more
parts with two filled pieces than can hold two differences each.  A set with too few of them also signs a
second cut, and so on; the last resort is one signature for the band.

Documents with a signature in common are candidates.  A small sketch of each set, one
fingerprint per bin of the domain, bounds from below in how many n-grams two sets differ, and
drops pairs that can't be similar.  What remains is compared exactly.  Tasks return spanning
links, never all pairs, and hold groups in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import textbytes
from cabmeter.llm.components import connected_components
from cabmeter.llm.idfilter import may_contain
from cabmeter.session import shared_dir

WORDS = 5
PERCENT = 75
CUTS = 6
"""So many cuts of the domain are tried before the band's common signature."""
PART_SIZE = 5.4
"""Mean n-grams per part of the largest sets of a band."""
BLOCK_NGRAMS = 1_000_000
"""A comparing task holds about two blocks of so many n-grams at once."""
BUCKET_NGRAMS = 1_000_000
"""Signatures are compared in buckets of those of about so many n-grams."""
CODE_BYTES, NODE_BYTES = 4, 5
"""Bytes kept of signatures and set codes; chance matches only add candidates."""
_FLUSH = 1_000_000
_U = np.uint64


def ngram_sets(texts: pa.Array, words: int = WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first, last, hashes, counts): each text's distinct n-grams as sorted hashes.

    A text with fewer words has one n-gram, its whole sequence.  One without words has none.
    """
    for first, last, data, offsets in textbytes.slices(texts):
        codes, counts = textbytes.word_hashes(data, offsets)
        grams = np.zeros(len(codes), dtype=np.uint64)
        for k in range(words):
            shifted = codes[k:] * _U(pow(0x9FB21C651E98DF25, k + 1, 2**64))
            grams[:len(shifted)] += shifted
        grams = textbytes.scramble(grams)
        at, sets = np.concatenate([[0], np.cumsum(counts)]), []
        for k, n in enumerate(counts):
            if n >= words:
                own = np.sort(grams[at[k]:at[k] + n - words + 1])
                sets.append(own[np.append(True, own[1:] != own[:-1])])
            elif n:
                steps = np.array([pow(0xC2B2AE3D27D4EB4F, j + 1, 2**64) for j in range(n)], dtype=np.uint64)
                sets.append(textbytes.scramble((codes[at[k]:at[k] + n] * steps).sum(keepdims=True) + _U(n)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield first, last, np.concatenate(sets), np.array([len(s) for s in sets])


def _set_codes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One code per set, equal for equal sets; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(textbytes.scramble(hashes + _U(1)))])
    ends = np.cumsum(counts)
    codes = textbytes.scramble(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))
    return np.where(counts > 0, codes, _U(0)).astype(np.int64)


PIECES, SPARED = 3, 1
"""Pieces of a part, and how many of them a signature leaves out."""


def _part_signatures(hashes: np.ndarray, counts: np.ndarray, band: np.ndarray, parts: np.ndarray,
                     cut: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all choices that aren't empty, their sets, and each set's parts with two filled pieces."""
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(parts) - parts
    piece = PIECES * first[owner] + (((hashes >> _U(32)) * (PIECES * parts).astype(np.uint64)[owner]) >> _U(32)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
    pieces = np.zeros(PIECES * int(parts.sum()), np.uint64)
    pieces[piece[starts]] = textbytes.scramble(np.add.reduceat(textbytes.scramble(hashes + _U(3)), starts)
                                               + (piece[starts] % PIECES).astype(np.uint64))
    pieces = pieces.reshape(-1, PIECES)
    owner = np.repeat(np.arange(len(counts)), parts)
    place = (np.arange(len(pieces)) - first[owner]).astype(np.uint64)
    tags = textbytes.scramble(place * _U(2**16) + band[owner].astype(np.uint64) * _U(64) + _U(cut))
    found, owners = [], []
    for choice in combinations(range(PIECES), PIECES - SPARED):
        sums = pieces[:, choice].sum(1)
        filled = np.flatnonzero(sums)
        found.append(textbytes.scramble(sums[filled] + tags[filled] + _U(sum(1 << k for k in choice))))
        owners.append(owner[filled])
    sound = np.bincount(owner, (pieces != 0).sum(1) > SPARED, len(counts))
    return np.concatenate(found), np.concatenate(owners), sound


def signatures(hashes: np.ndarray, counts: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of many sets, with the index of each signature's set."""
    likeness = percent / 100
    step = -np.log(likeness)
    own = np.floor(np.log(np.maximum(counts, 1)) / step + 1e-9).astype(int)
    found, owners = [], []
    for shift in (0, 1):  # a set also signs the next band if a similar set may lie there
        band = own + shift
        low = np.exp(band * step)
        chosen = np.flatnonzero((counts > 0) & ((shift == 0) | (counts >= likeness * low - 1e-6)))
        for cut in range(CUTS + 1):
            if not len(chosen):
                break
            keep = np.repeat(np.isin(np.arange(len(counts)), chosen), counts)
            sizes, values = counts[chosen], hashes[keep]
            if cut == CUTS:
                found.append(textbytes.scramble(band[chosen].astype(np.uint64) + _U(2**40)))
                owners.append(chosen)
                break
            if cut:
                values = textbytes.scramble(values + _U(cut * 2**33 + 1))
                values = values[np.lexsort((values, np.repeat(np.arange(len(sizes)), sizes)))]
            parts = np.ceil(np.exp((band[chosen] + 1) * step) / PART_SIZE).astype(int) + 2
            codes, signers, sound = _part_signatures(values, sizes, band[chosen], parts, cut)
            found.append(codes)
            owners.append(chosen[signers])
            # At most (100 - percent) * size / percent n-grams differ between the set and any similar one.
            chosen = chosen[sound <= (100 - percent) * sizes // percent // (SPARED + 1)]
    return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros(0, np.uint64), np.zeros(0, int))


def _signature_packs(buckets: int, words: int, percent: int):
    """Signatures of a task's distinct sets, packed by bucket, with nine bytes per signature."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        seen: set[int] = set()

        def flush() -> pa.RecordBatch:
            codes, nodes = (np.concatenate(x) for x in zip(*held, strict=True))
            bucket = ((codes >> _U(40)) * _U(buckets)) >> _U(24)
            order = np.argsort(bucket, kind="stable")
            codes, nodes, bucket = codes[order], nodes[order], bucket[order]
            edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            codes, nodes = (x.view(np.uint8).reshape(-1, 8)[:, :size] for x, size in ((codes, CODE_BYTES), (nodes, NODE_BYTES)))
            packed = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]) for x in (codes, nodes)]
            return pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]].astype(np.int32)), *packed],
                                              names=["bucket", "codes", "nodes"])

        for batch in batches:
            for _, _, hashes, counts in ngram_sets(batch.column(0), words):
                ids = _set_codes(hashes, counts)
                fresh = np.array([i not in seen and not seen.add(i) for i in ids.tolist()], dtype=bool)
                hashes, counts, ids = hashes[np.repeat(fresh, counts)], counts[fresh], ids[fresh]
                codes, owners = signatures(hashes, counts, percent)
                held.append((codes, ids[owners]))
                if sum(len(x[0]) for x in held) > _FLUSH:
                    yield flush()
                    held, seen = [], set()
        if any(len(x[0]) for x in held):
            yield flush()

    return pack


def _widened(data: bytes, size: int) -> np.ndarray:
    """Numbers of ``size`` bytes as 64-bit ones."""
    wide = np.zeros((len(data) // size, 8), np.uint8)
    wide[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return wide.view(np.int64).ravel()


def _shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of different sets with a common signature, for rows sorted by bucket.

    One bucket is held at a time, and equal groups appear once per bucket.
    """
    bucket, codes, nodes = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != bucket:
                yield from _groups(codes, nodes)
                bucket, codes, nodes = row["bucket"], [], []
            codes.append(_widened(row["codes"], CODE_BYTES))
            nodes.append(_widened(row["nodes"], NODE_BYTES))
    yield from _groups(codes, nodes)


def _groups(codes: list[np.ndarray], nodes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The sets that share a signature, from the signatures of one bucket; empties both lists."""
    if not codes:
        return
    code, node = np.concatenate(codes), np.concatenate(nodes)
    codes.clear()
    nodes.clear()
    order = np.argsort(code)
    code, node = code[order], node[order]
    same = code[1:] == code[:-1]
    paired = np.append(same, False) | np.append(False, same)
    code, node = code[paired], node[paired]
    order = np.lexsort((node, code))
    code, node = code[order], node[order]
    if not len(code):
        return
    once = np.append(True, (code[1:] != code[:-1]) | (node[1:] != node[:-1]))
    code, node = code[once], node[once]
    starts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    sizes = np.diff(np.append(starts, len(code)))
    groups = textbytes.scramble(np.add.reduceat(textbytes.scramble(node.astype(np.uint64)), starts)).astype(np.int64)
    _, first = np.unique(groups, return_index=True)
    keep = np.zeros(len(starts), bool)
    keep[first] = True
    keep &= sizes > 1
    rows = np.repeat(keep, sizes)
    group, size, node = np.repeat(groups, sizes)[rows], np.repeat(sizes, sizes)[rows], node[rows]
    for a in range(0, len(group), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(x[a:a + 100_000]) for x in (group, size, node)],
                                         names=["set_group", "members", "node"])


def sketch_sets(hashes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A four-bit fingerprint per bin of the domain; about one n-gram falls into each bin."""
    levels = np.where(counts > 1, np.floor(np.log2(np.maximum(counts, 1))), 1).astype(int)
    sizes = np.where(counts > 0, 1 << levels, 0)
    starts = np.cumsum(sizes) - sizes
    bins = np.repeat(starts, counts) + (hashes >> np.repeat(64 - levels, counts).astype(np.uint64)).astype(int)
    prints = np.bincount(bins, weights=(textbytes.scramble(hashes + _U(7)) % _U(15)).astype(float) + 1,
                         minlength=int(sizes.sum())).astype(np.int64).astype(np.uint8) & 15
    packed = prints[::2] | (prints[1::2] << 4)
    return [packed[a // 2:(a + n) // 2].tobytes() for a, n in zip(starts, sizes, strict=True)]


def _unpack(sketches: list[bytes], level: int) -> np.ndarray:
    """Fingerprints of sketches of one length, folded to two to the power of ``level`` bins."""
    packed = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    prints = np.stack([packed & 15, packed >> 4], axis=2).reshape(len(sketches), 1 << level, -1)
    return prints.sum(2, dtype=np.uint8) & 15


def _merge(labels: np.ndarray, partners) -> np.ndarray:
    """Join labels over all links; ``partners(i, others)`` says which others i links with.

    An item is held only against items that aren't yet in its component, so a group of many
    near copies takes few comparisons.  The largest component needn't ask: others ask it.
    """
    names, first = np.unique(labels, return_inverse=True)
    largest = np.bincount(first).argmax()
    for i in np.argsort(first == largest, kind="stable"):
        others = np.flatnonzero(labels != labels[i])
        if not len(others):
            break
        for name in np.unique(labels[others[partners(i, others)]]):
            low, high = sorted((name, labels[i]))
            labels[labels == high] = low
    return labels


def possible_links(labels: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Components of the items that the sketches can't rule out to be similar."""
    levels = np.array([(2 * len(x)).bit_length() - 1 for x in sketches])
    place, tables = np.zeros(len(sketches), int), {}
    for level in np.unique(levels):
        own = np.flatnonzero(levels == level)
        place[own] = np.arange(len(own))
        for low in np.unique(levels[levels <= level]):
            tables[level, low] = _unpack([sketches[k] for k in own], low)

    def partners(i: int, others: np.ndarray) -> np.ndarray:
        near = np.zeros(len(others), bool)
        for level in np.unique(levels[others]):
            at = np.flatnonzero(levels[others] == level)
            low = min(level, levels[i])
            differ = (tables[level, low][place[others[at]]] != tables[levels[i], low][place[i]]).sum(1)
            near[at] = (100 + percent) * differ <= (100 - percent) * (sizes[i] + sizes[others[at]])
        return near & (100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others]))

    return _merge(labels.copy(), partners)


def exact_links(labels: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Components of the items whose sets are similar, by exact intersections."""
    sizes = np.array([len(s) for s in sets])

    def partners(i: int, others: np.ndarray) -> np.ndarray:
        near = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
        chosen = others[near]
        if len(chosen):
            values = np.concatenate([sets[k] for k in chosen])
            at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
            shared = np.add.reduceat((sets[i][at] == values).astype(int), np.cumsum(sizes[chosen]) - sizes[chosen])
            near[near] = 100 * shared >= percent * (sizes[i] + sizes[chosen] - shared)
        return near

    return _merge(labels.copy(), partners)


def _compare(exact: bool, percent: int):
    """Links of each item to its component's label, for runs of rows with the same key."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def links() -> pa.RecordBatch | None:
            ids, labels, sizes, data = zip(*rows, strict=True)
            labels = np.array(labels)
            if exact:
                found = exact_links(labels, [np.frombuffer(x, np.uint64) for x in data], percent)
            else:
                found = possible_links(labels, np.array(sizes), list(data), percent)
            moved = found != labels
            return pa.RecordBatch.from_arrays([pa.array(np.array(ids)[moved]), pa.array(found[moved])], names=["a", "b"])

        for batch in batches:
            for k, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if k != key:
                    if len(rows) > 1:
                        yield links()
                    key, rows = k, []
                rows.append(row)
        if len(rows) > 1:
            yield links()

    return compare


def _linked(groups: DataFrame, sets: DataFrame, exact: bool, percent: int) -> DataFrame:
    """Compare all items within each group (set_group, doc_id, label, n), in pairs of blocks."""
    blocks = groups.groupBy("set_group").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    spread = groups.join(blocks, "set_group").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    other = F.explode(F.when(F.col("blocks") < 2, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own"))))
    spread = spread.select("set_group", "doc_id", "label", "n", "own", other.alias("other"))
    keyed = spread.select("doc_id", "label", "n", F.xxhash64(
        "set_group", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    rows = keyed.join(sets, "doc_id").select("key", "doc_id", "label", "n", "data")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(exact, percent), "a long, b long")


def _labelled(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Give each row of the groups its component, and keep groups of several components."""
    found = connected_components(links, "a", "b").select(F.col("node").alias("doc_id"), "component")
    placed = groups.drop("label").join(found, "doc_id", "left").withColumn(
        "label", F.coalesce("component", "doc_id")).drop("component")
    split = placed.groupBy("set_group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return placed.join(split.filter("low <> high").select("set_group"), "set_group")


def similar_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Takes columns ``doc_id`` and ``text``; others are ignored.  Returns doc_id, n_shingles and
    component_id (the smallest doc_id that links reach), one row per input row.  Null, empty
    and blank texts have no n-grams and link with nothing.  Rows that repeat a doc_id count as
    one document; different texts under one id are all compared.  A null doc_id stays null.
    """
    textbytes.bound_batches(documents.sparkSession)
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    @F.arrow_udf("n long, set_code long, data binary")
    def summarise(column: pa.Array) -> pa.Array:
        codes, sizes, sketches = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64), []
        for first, last, hashes, counts in ngram_sets(column, words):
            codes[first:last], sizes[first:last] = _set_codes(hashes, counts), counts
            sketches += sketch_sets(hashes, counts)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(codes), pa.array(sketches, pa.binary())],
                                          names=["n", "set_code", "data"])

    @F.arrow_udf("binary")
    def gram_bytes(column: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for _, _, hashes, counts in ngram_sets(column, words):
            ends = np.cumsum(counts)
            out += [hashes[e - n:e].tobytes() for e, n in zip(ends, counts, strict=True)]
        return pa.array(out, pa.binary())

    known = texts.select("doc_id", summarise("text").alias("s")).select("doc_id", "s.*").checkpoint()
    filled = known.filter("n > 0 and doc_id is not null")
    classes = filled.groupBy("set_code").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    ngrams = classes.agg(F.sum("n")).first()[0] or 0
    buckets = 1 + ngrams // BUCKET_NGRAMS
    packs = texts.filter("doc_id is not null").select("text").mapInArrow(
        _signature_packs(buckets, words, percent), "bucket int, codes binary, nodes binary")
    groups = packs.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _shared_signatures, "set_group long, members long, node long")
    node = F.col("set_code").bitwiseAND(F.lit((1 << 8 * NODE_BYTES) - 1))
    groups = groups.dropDuplicates(["set_group", "node"]).join(classes.withColumn("node", node), "node").select(
        "set_group", "members", "doc_id", F.col("doc_id").alias("label"), "n").checkpoint()

    # The largest group of each document settles most near copies; then the other groups.
    sketches = filled.select("doc_id", "data").dropDuplicates(["doc_id", "data"])
    largest = groups.groupBy("doc_id", "label", "n").agg(
        F.max_by("set_group", F.struct("members", "set_group")).alias("set_group"))
    first = _linked(largest, sketches, False, percent).checkpoint()
    rest = _linked(_labelled(groups, first), sketches, False, percent)
    possible = connected_components(first.union(rest), "a", "b").select(
        F.col("node").alias("doc_id"), F.col("component").alias("set_group")).checkpoint()

    similar = possible.join(filled.groupBy("doc_id").agg(F.max("n").alias("n")), "doc_id").withColumn(
        "label", F.col("doc_id"))
    sets = texts.filter(may_contain(possible, "doc_id", F.col("doc_id"))).select(
        "doc_id", gram_bytes("text").alias("data")).filter("length(data) > 0").dropDuplicates(["doc_id", "data"])
    exact = _linked(similar, sets, True, percent)
    copies = filled.join(classes.select("set_code", F.col("doc_id").alias("b")), "set_code").select(
        F.col("doc_id").alias("a"), "b").filter("a <> b")
    component = connected_components(exact.union(copies), "a", "b")
    return known.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: five-word n-grams, Jaccard similarity 0.75 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

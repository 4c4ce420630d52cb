"""Pack tokenized documents into training sequences by best fit and local search.

A document's tokens stay together unless it is longer than a sequence.  Then it is cut into
full pieces, the first of which may be shorter.  Each packing task places its pieces best
fit first, longest first.  It then tries to empty the emptiest sequences: pieces move to
others that have room, or one or two of them change places with a shorter piece there.
Each exchange fills the fuller sequence further, which raises the sum of squared fills, so
the search ends.
"""

from __future__ import annotations

import base64
import binascii
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import textbytes
from cabmeter.session import shared_dir

LENGTH = 1024
END_OF_TEXT = 2
PIECES_PER_TASK = 200_000
"""Tasks pack about so many pieces each; a task leaves less than one sequence unfilled."""
CACHED_CHUNKS = 20_000
"""Words whose ids a worker remembers; frequent ones are soon back after it starts anew."""
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
"""The byte-level vocabulary's published split pattern."""


class Tokenizer(dict):
    """Token ids of texts as little-endian 32-bit bytes, with a bounded cache of words.

    A blank between two visible characters always starts a new token, so that texts can be
    cut there and each chunk looked up.  Texts with runs of white space before a blank are
    encoded whole.
    """

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._codec = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self._odd = re.compile(r"\s ").search

    def __missing__(self, chunk: str) -> bytes:
        found = np.array(self._codec.encode_ordinary(chunk), dtype="<u4").tobytes()
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if len(chunk) < 40:
            self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        if self._odd(text):
            return np.array(self._codec.encode_ordinary(text), dtype="<u4").tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + chunk] for chunk in rest])


_TOKENIZERS: dict[bytes, Tokenizer] = {}
"""The worker's tokenizer, so that its cache outlives a task."""


def cut_pieces(ranks, length: int, end: int, with_ids: bool):
    """Map (doc_id, text) batches to pieces; ``ranks`` is the broadcast vocabulary."""
    tail = np.array([end], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks.value not in _TOKENIZERS:
            _TOKENIZERS.clear()
            _TOKENIZERS[ranks.value] = Tokenizer(ranks.value)
        tokenizer = _TOKENIZERS[ranks.value]
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows: list[tuple] = []
                part = batch.slice(low, 500)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = tokenizer.encode(text or "") + tail
                    count = len(ids) // 4
                    start = (count % length or length) if count > length else count
                    for piece, (a, b) in enumerate(zip([0, *range(start, count, length)],
                                                       range(start, count + 1, length), strict=False)):
                        own = ids[4 * a:4 * b]
                        rows.append((doc, piece, a, b - a, binascii.crc32(own), own if with_ids else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return cut


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest first into the fullest sequence with room; returns sequences and their free space."""
    place = np.zeros(len(lengths), dtype=np.int64)
    stacks: list[list[int]] = [[] for _ in range(room + 1)]
    filled, free = 0, []  # bit k of filled: some sequence has k tokens free
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fits = filled >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = stacks[left].pop()
            if not stacks[left]:
                filled ^= 1 << left
        else:
            left, at = room, len(free)
            free.append(room)
        place[item] = at
        left -= size
        free[at] = left
        if left:
            stacks[left].append(at)
            filled |= 1 << left
    return place, np.array(free, dtype=np.int64)


def improve(lengths: np.ndarray, place: np.ndarray, free: np.ndarray, room: int) -> np.ndarray:
    """Empty underfull sequences by moves and one- or two-for-one exchanges."""
    loose = np.flatnonzero(free[place] > 0)
    stuck: set[int] = set()
    while True:
        used = np.unique(place[loose])
        used = used[(free[used] > 0) & ~np.isin(used, list(stuck))]
        if len(used) < 2 or free[used].sum() < room:
            return place  # the free space can't hold another sequence
        weakest = int(used[np.argmax(free[used])])
        moved = True
        while moved:
            moved = False
            own = loose[place[loose] == weakest]
            others = loose[(place[loose] != weakest) & (free[place[loose]] > 0)]
            if not len(own) or not len(others):
                break
            gaps = free[place[others]]
            best = (0, (), -1, -1)
            for k, a in enumerate(own[:32]):
                if gaps.max() >= lengths[a]:
                    at = int(np.argmax(np.where(gaps >= lengths[a], room - gaps, -1)))
                    best = (int(lengths[a]), (a,), -1, int(place[others[at]]))
                    break
                for group in ((a,), *((a, b) for b in own[k + 1:k + 9])):
                    gain = lengths[list(group)].sum() - lengths[others]
                    gain = np.where((gain > 0) & (gain <= gaps), gain, 0)
                    at = int(np.argmax(gain))
                    if gain[at] > best[0]:
                        best = (int(gain[at]), group, int(others[at]), int(place[others[at]]))
            gain, group, back, target = best
            if gain:
                place[list(group)] = target
                if back >= 0:
                    place[back] = weakest
                free[target] -= gain
                free[weakest] += gain
                moved = True
        stuck.add(weakest)


def pack_task(length: int):
    """Pack all pieces of a task, which it holds at once; the columns pass through."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table["length"].to_numpy()
        place, free = best_fit(lengths, length)
        place = improve(lengths, place, free, length)
        order = np.lexsort((table["piece"].to_numpy(), table["doc_id"].to_numpy(), place))
        sizes, where = lengths[order], place[order]
        ends = np.cumsum(sizes)
        new = np.append(True, where[1:] != where[:-1])
        offset = ends - sizes - np.repeat((ends - sizes)[new], np.diff(np.append(np.flatnonzero(new), len(where))))
        base = TaskContext.get().partitionId() << 40
        table = table.take(pa.array(order)).append_column("sequence_id", pa.array(base + where)).append_column(
            "offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=50_000)

    return pack


def pack_documents(documents: DataFrame, vocabulary: str, length: int = LENGTH, end: int = END_OF_TEXT,
                   with_ids: bool = True) -> DataFrame:
    """Pack all rows (doc_id, text) into sequences of at most ``length`` tokens.

    ``vocabulary`` is the path of a byte-pair rank file.  Returns a row per piece: doc_id,
    piece, start (its document's tokens before it), length, ids_crc32, sequence_id and offset,
    and with ``with_ids`` the token ids as little-endian 32-bit integers.  A null or empty text
    is just its end token.  Repeated rows are packed each, and so are rows with a null doc_id.
    Packing tasks hold no ids: these join their pieces afterwards, by a number that each piece has.
    """
    textbytes.bound_batches(documents.sparkSession)
    spark = documents.sparkSession
    shared_dir(spark)
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut_pieces(ranks, length, end, with_ids), kinds)
    pieces = (pieces.withColumn("row", F.monotonically_increasing_id()) if with_ids else pieces.drop("ids")).checkpoint()
    tasks = 1 + pieces.count() // PIECES_PER_TASK
    light = pieces.drop("ids")
    kinds = ", ".join(f"{c} {t}" for c, t in light.dtypes)
    spread = light.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
    packed = spread.mapInArrow(pack_task(length), f"{kinds.replace('bigint', 'long')}, sequence_id long, offset long")
    if not with_ids:
        return packed
    return packed.join(pieces.select("row", "ids"), "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; the vocabulary lies in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=False)

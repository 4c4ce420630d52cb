"""NumPy views of Arrow text columns: slices of whole texts, byte n-gram slots, word hashes.

Every function works on the concatenated UTF-8 bytes of many texts at once, and a text's
result never depends on its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 500_000
"""Texts are processed in slices of about so many bytes, to bound memory in a task."""
BATCH_BYTES = 4_000_000
"""Spark hands texts to Python in batches of about so many bytes; longer texts come alone."""

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20160101)).integers(
    1, 2**63, 256, dtype=np.int64).astype(np.uint64)[_LOWER]


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, as ten thousand long texts would fill a task's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets (one more than texts); null reads as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first, last, bytes, offsets) for runs of whole texts of about ``limit`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    data, offsets = byte_view(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def padded(data: np.ndarray, offsets: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case A-Z, turn white space into blanks and put ``pad`` blanks before each text."""
    sizes = np.diff(offsets)
    starts = offsets[:-1] + pad * np.arange(len(sizes))
    out = np.full(len(data) + pad * len(sizes), 32, dtype=np.uint8)
    clean = _LOWER[data]
    clean[_SPACES[data]] = 32
    out[np.arange(len(data)) + np.repeat(pad * np.arange(1, len(sizes) + 1), sizes)] = clean
    return out, np.append(starts, len(out))


def gram_slots(clean: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Hash slot of the ``order`` bytes that end at each position (the first ones are short)."""
    code = np.zeros(len(clean), dtype=np.uint64)
    for back in range(order):
        code[back:] += (clean[:len(clean) - back].astype(np.uint64) + np.uint64(1)) << np.uint64(8 * back)
    return ((code * _MIX) >> np.uint64(64 - bits)).astype(np.int64)


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS[0]) <= n:
        base, size = 0xD1342543DE82EF95, max(n + 1, SLICE_BYTES + 200_000)
        _POWERS[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, p, np.uint64)]))
                      for p in (base, pow(base, -1, 2**64))]
    return _POWERS[0], _POWERS[1]


def scramble(codes: np.ndarray) -> np.ndarray:
    """Mix 64-bit codes so that all bits depend on all others."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words ``[^\\x20\\x09-\\x0D]+`` (A-Z folded), and words per text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~_SPACES[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets[:-1]] = True
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1] | first[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    power, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=sums[1:])
    codes = (sums[ends] - sums[starts]) * inverse[starts]
    counts = np.diff(np.searchsorted(starts, offsets))
    return scramble(codes + (ends - starts).astype(np.uint64)), counts

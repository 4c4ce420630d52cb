"""Seeded, repeatable uniform numbers keyed by trip id.

``u`` is the first 13 hex digits (52 bits) of the lower-case hex SHA-256 of the
text ``'<seed>:<key>'``, read as an integer and divided by 2^52, so it lies in
[0, 1).  It depends only on the seed and the key, never on partitioning or on
which executor evaluates it, so splits and samples repeat exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash52(key: str | Column, seed: int) -> Column:
    """The 52-bit integer behind ``seeded_uniform`` (bigint)."""
    text = F.concat(F.lit(f"{int(seed)}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("bigint")


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the seed and the key."""
    return seeded_hash52(key, seed) / F.lit(float(2 ** HASH_BITS))

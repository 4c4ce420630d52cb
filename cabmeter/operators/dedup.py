"""Removing resent copies of trip records.

Copies of a trip share its trip_id and are identical in every column, so
keeping any one row per trip_id is exact.  ``dropDuplicates`` plans a partial
aggregation before the shuffle, so a trip sent many times costs one row per map
task on the wire.  Prune columns and apply row filters before calling it: both
commute with deduplication because copies are identical.  Text columns join the
key for the same reason: outside it, they would force a sort before aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TASK_ROWS = 300_000
"""Rows that one task of ``spread_trips`` receives."""


def dedup_trips(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """One row per trip id, all columns unchanged."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name != key]
    return df.dropDuplicates([key, *texts])


def spread_trips(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """Deal whole rows out by trip id before ``dedup_trips``, in as many tasks as the table needs.

    Deduplication holds a task's distinct trips in memory.  Where few trips are sent twice, that is nearly
    every row of an input split, however large the splits are.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-df.count() // TASK_ROWS)), key)

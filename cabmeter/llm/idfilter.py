"""A fixed-size bitmap of ids that spares most rows a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24
"""Hash slots of the bitmap; two megabytes, however many ids there are."""


def may_contain(ids: DataFrame, column: str, probe: Column) -> Column:
    """False where ``probe`` surely isn't among the ids; true where it may be.

    Rows that pass still need the exact join.  With very many ids the bitmap fills up and
    lets more rows through, which costs time and never changes a result.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS))
    parts = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767))).alias("bits")).collect()
    bits = np.zeros((SLOTS >> 15, 4096), dtype=np.uint8)
    for row in parts:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.arrow_udf("boolean")
    def contained(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return contained(F.pmod(F.xxhash64(probe), F.lit(SLOTS)))

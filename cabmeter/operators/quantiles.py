"""Exact and approximate quantiles that scale to skewed groups.

Exact quantiles follow the linear rule: with the n values of a group sorted as
x0 .. x(n-1), the p-quantile is the value at position p*(n-1), interpolating
between its two neighbours.

The exact method never gathers a group into one task.  Rows are first counted
per (group, value), so a value that most rows share becomes one counted row
before anything moves.  The counted rows are range partitioned by (group,
value), which spreads a group with many values over many partitions.  The
sizes of the (partition, group) blocks give each block's offset in its group's
sorted order; only the blocks that hold a wanted rank (two per quantile and
group) are sorted, and running counts in them find the values to interpolate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.session import shared_dir

VALUES_PER_RANGE = 5_000_000


def _target_positions(n: Column, probs: Sequence[float]) -> Column:
    """Array of the wanted 0-based ranks of a group of size n."""
    ranks = []
    for p in probs:
        pos = F.lit(float(p)) * (n - F.lit(1)).cast("double")
        ranks += [F.floor(pos).cast("bigint"), F.ceil(pos).cast("bigint")]
    return F.array_distinct(F.array(*ranks))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group.

    Returns one row per group with at least one non-null value: the group
    columns, ``n`` and one double column per probability (named by ``names``).
    """
    spark = df.sparkSession
    shared_dir(spark)
    g = list(group_cols)
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.select(*g, F.col(value).cast("double").alias("__v"))
               .filter(F.col("__v").isNotNull())
               .groupBy(*g, "__v").agg(F.count(F.lit(1)).alias("__c"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # The range partitioner samples its input and then shuffles it; the
        # persisted counts are computed once for both.
        if partitions is None:
            parts = max(parts, -(-counted.count() // VALUES_PER_RANGE))
        placed = (counted.repartitionByRange(parts, *g, "__v")
                  .withColumn("__p", F.spark_partition_id())
                  .checkpoint(eager=True))
    finally:
        counted.unpersist()
    blocks = _wanted_blocks(placed, g, probs)
    same_block = [F.col("__p") == F.col("__bp")]
    same_block += [F.col(c).eqNullSafe(F.col(f"__g{i}")) for i, c in enumerate(g)]
    in_block = Window.partitionBy("__p", *g).orderBy("__v")
    ranked = placed.join(blocks, same_block, "inner").withColumn(
        "__end", F.col("__before") + F.sum("__c").over(in_block))
    here = F.filter("__want", lambda r: (r >= F.col("__end") - F.col("__c")) & (r < F.col("__end")))
    picked = ranked.select(*g, "__v", "__n", F.explode(here).alias("__r"))
    per_group = picked.groupBy(*g).agg(F.first("__n").alias("n"),
                                       F.map_from_entries(F.collect_list(
                                           F.struct("__r", "__v"))).alias("__m"))
    out = []
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1)).cast("double")
        lo = F.floor(pos).cast("bigint")
        hi = F.ceil(pos).cast("bigint")
        v_lo = F.element_at("__m", lo)
        v_hi = F.element_at("__m", hi)
        out.append((v_lo + (pos - lo.cast("double")) * (v_hi - v_lo)).alias(name))
    return per_group.select(*g, "n", *out)


def _wanted_blocks(placed: DataFrame, g: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """The (partition, group) blocks that hold a wanted rank, with those ranks.

    Blocks of a group follow partition order (the data is range partitioned),
    so a block's first rank is the size of the group's earlier blocks.  A group
    has at most one block per partition.
    """
    in_group = Window.partitionBy(*g)
    earlier = in_group.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("__p", *g).agg(F.sum("__c").alias("__rows")).withColumns({
        "__before": F.coalesce(F.sum("__rows").over(earlier), F.lit(0)),
        "__n": F.sum("__rows").over(in_group),
    })
    inside = F.filter(_target_positions(F.col("__n"), probs),
                      lambda r: (r >= F.col("__before")) & (r < F.col("__before") + F.col("__rows")))
    return (blocks.withColumn("__want", inside).filter(F.size("__want") > 0)
            .select(F.col("__p").alias("__bp"), *[F.col(c).alias(f"__g{i}") for i, c in enumerate(g)],
                    "__before", "__n", "__want"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch: each is a value of the data whose rank
    is within n/accuracy of the exact rank.  One pass with map-side merging."""
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    g = list(group_cols)
    v = F.col(value).cast("double")
    agg = df.groupBy(*g).agg(F.count(v).alias("n"),
                             F.percentile_approx(v, list(probs), accuracy).alias("__q"))
    return agg.select(*g, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def unpivot(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
            value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Long form (name, value as double) of several numeric columns."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
        for c in columns])).alias("__kv")).select(*keep, f"__kv.{name_col}", f"__kv.{value_col}")


def freedman_diaconis_bins(n: int, lo: float, hi: float, iqr: float, max_bins: int = 50) -> int:
    """Bin count of the distribution charts: min(max_bins, ceil(range / h)), h = 2 IQR n^-1/3."""
    if n == 0 or lo == hi:
        return 1
    h = 2.0 * iqr * n ** (-1.0 / 3.0)
    if h == 0:
        return max(1, min(max_bins, int(math.floor(math.sqrt(n)))))
    return max(1, min(max_bins, int(math.ceil((hi - lo) / h))))

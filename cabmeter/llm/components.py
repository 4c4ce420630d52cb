"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.session import shared_dir

LINKS_PER_TASK = 20_000
"""Tasks that only read links take at least so many, so that a small table isn't cut into many tiny files."""


def _state(links: DataFrame) -> tuple:
    """Number of links and the sum of their hashes, which tell whether two sets of links are equal."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component): the smallest id that each linked id can reach.

    Each round first points all larger neighbours of an id at its smallest neighbour, then
    the id and its smaller neighbours.  Minima are aggregated before the shuffle and joined
    back, so an id with very many links isn't gathered in one group.  Every round is
    checkpointed to the shared folder.  Ids without a link to another id don't appear.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).filter(
        "u <> v").distinct().checkpoint()
    state = _state(edges)
    while True:
        tasks = 1 + state[0] // LINKS_PER_TASK
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lows = edges.groupBy("u").agg(F.min("v").alias("m"))
        large = large.union(lows.select("u", F.col("m").alias("v"))).filter("u <> v")
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").union(
            least.select("u", F.col("m").alias("v")))
        edges = small.coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    tops = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        tops.select("node", F.col("node").alias("component")))

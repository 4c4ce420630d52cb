"""Labelling trip ends with the nearest zone centre, and clustering cost.

The zone table is a fixed lookup of a few dozen rows; its size is checked when
it is fetched (``collect_centres``), and labelling is a projection over the
trips, with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.geo import collect_centres, with_nearest


def zone_centres(zones: DataFrame) -> list[tuple[int, float, float]]:
    return collect_centres(zones, "zone_id", "centre_lat", "centre_lon")


def with_zones(df: DataFrame, centres: Sequence[tuple[int, float, float]],
               pickup: tuple[str, str] = ("pickup_latitude", "pickup_longitude"),
               dropoff: tuple[str, str] = ("dropoff_latitude", "dropoff_longitude"),
               names: tuple[str, str] = ("pickup_zone", "dropoff_zone")) -> DataFrame:
    """Add the nearest centre id of both trip ends (ties to the smaller id)."""
    out = with_nearest(df, pickup[0], pickup[1], centres, names[0])
    return with_nearest(out, dropoff[0], dropoff[1], centres, names[1])


def assignment_cost(df: DataFrame, centres: Sequence[tuple[int, float, float]],
                    lat: str = "dropoff_latitude", lon: str = "dropoff_longitude") -> DataFrame:
    """Points, summed squared distance to the nearest centre, and its mean (one row)."""
    labelled = with_nearest(df.select(lat, lon), lat, lon, centres, "__zone", "__d2")
    return (labelled.agg(F.count(F.lit(1)).alias("points"), F.sum("__d2").alias("cost"))
            .withColumn("mean_cost", F.try_divide(F.col("cost"), F.col("points").cast("double"))))

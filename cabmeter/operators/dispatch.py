"""Planning cabs: rides that could share one cab, and demand in the week ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEATS = 6
SLOT_SECONDS = 600
WEEK_HOURS = 168
PRIOR_WEEKS = 25.0
"""An hour's own history counts as much as the city's pattern after so many weeks."""


def pair_rides(trips: DataFrame, seats: int = SEATS, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Pair rides between the same zones that start in the same time slot and fit one cab together.

    Within a group, ordered by riders, the emptiest cab is paired with the fullest, over the
    longest run from the emptiest on in which all pairs fit.  How long it is follows from the
    numbers of rides with up to so many riders: rides with v or more riders each need a
    partner with at most ``seats`` - v.  A group holds the rides of one slot, so it doesn't
    grow with the years of data.  Returns one row per pair.
    """
    second = F.unix_timestamp("pickup_ts")
    group = ["pickup_zone", "dropoff_zone", "slot_start"]
    rides = trips.select("trip_id", "pickup_zone", "dropoff_zone", "passenger_count", "trip_distance",
                         F.timestamp_seconds(second - F.pmod(second, F.lit(slot_seconds))).alias("slot_start"))
    whole = Window.partitionBy(*group)

    def up_to(riders: int) -> Column:
        return F.count_if(F.col("passenger_count") <= riders).over(whole)

    longest = F.least(*(up_to(v - 1) + up_to(seats - v) for v in range(seats // 2 + 1, seats + 2)))
    ranked = rides.withColumns({"place": F.row_number().over(whole.orderBy("passenger_count", "trip_id")),
                                "paired": longest - F.pmod(longest, F.lit(2))}).filter("place <= paired")
    return ranked.groupBy(*group, F.least("place", F.col("paired") + 1 - F.col("place")).alias("pair")).agg(
        F.min("trip_id").alias("trip_id"), F.max("trip_id").alias("partner_id"),
        F.sum("passenger_count").cast("int").alias("passengers"), F.min("trip_distance").alias("miles_saved")).select(
        "trip_id", "partner_id", *group, "passengers", "miles_saved")


def forecast_week(trips: DataFrame, zones: DataFrame, history_start: datetime, week_start: datetime) -> DataFrame:
    """Expected and actual pickups of every zone in every hour of the week from ``week_start`` on.

    A zone's mean demand, shaped by the city's pattern over the hours of the week, is blended
    with the zone's own past pickups in that hour of the week.  Only trips from
    ``history_start`` to before the week count for it.  The trips are added up once, per zone
    and hour of the week; everything after that works on 168 rows a zone.
    """
    first, begin = (F.unix_timestamp(F.lit(t.isoformat(" ")).cast("timestamp")) for t in (history_start, week_start))
    second = F.unix_timestamp("pickup_ts")
    weeks = (week_start - history_start).total_seconds() / 3600 / WEEK_HOURS
    hour = F.pmod(F.floor((second - begin) / 3600), F.lit(WEEK_HOURS)).cast("int")
    sums = trips.filter((second >= first) & (second < begin + WEEK_HOURS * 3600)).groupBy(
        F.col("pickup_zone").alias("zone_id"), hour.alias("hour")).agg(
        F.count_if(second < begin).alias("past"), F.count_if(second >= begin).alias("pickups"))
    grid = zones.select("zone_id").distinct().select(
        "zone_id", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour"))
    rows = grid.join(sums, ["zone_id", "hour"], "left").na.fill(0, ["past", "pickups"])

    def past(*keys: str) -> Column:
        return F.sum("past").over(Window.partitionBy(*keys))

    usual = F.coalesce(F.try_divide(past("zone_id") * past("hour"), past() * F.lit(weeks)), F.lit(0.0))
    return rows.select("zone_id", F.timestamp_seconds(begin + F.col("hour") * 3600).alias("hour_start"), "pickups",
                       ((F.col("past") + usual * PRIOR_WEEKS) / (weeks + PRIOR_WEEKS)).alias("forecast"))

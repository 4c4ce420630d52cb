"""Reports for dispatchers: shared rides and next week's demand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators.dispatch import forecast_week, pair_rides
from cabmeter.plans import sqlparts as q
from cabmeter.plans.demand import clean_trips
from cabmeter.sources.tables import read_zones

HISTORY_START, FORECAST_WEEK = datetime(2016, 1, 1), datetime(2016, 6, 24)


def shared_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of clean trips that could have shared a cab, and the miles that would have saved."""
    known = clean_trips(spark, data_dir).filter("dropoff_latitude <> 0 or dropoff_longitude <> 0")
    return pair_rides(known)


SHARED_RIDE_PAIRS_SQL = f"""
WITH rides AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_zone, dropoff_zone, slot_start
                               ORDER BY passenger_count, trip_id) AS place
  FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, CAST(pickup_ts AS TIMESTAMP)) AS slot_start FROM {q.CLEAN_TRIPS}) t
  WHERE NOT (dropoff_latitude = 0 AND dropoff_longitude = 0)),
pairs AS (
  SELECT least(a.trip_id, b.trip_id) AS trip_id, greatest(a.trip_id, b.trip_id) AS partner_id, pickup_zone,
         dropoff_zone, slot_start, a.passenger_count + b.passenger_count AS passengers,
         least(a.trip_distance, b.trip_distance) AS miles_saved, (a.place + b.place - 1) // 2 AS m
  FROM rides a JOIN rides b USING (pickup_zone, dropoff_zone, slot_start)
  WHERE a.place < b.place AND (a.place + b.place) % 2 = 1
    AND a.place + b.place - 1 <= (SELECT count(*) FROM rides c WHERE c.pickup_zone = a.pickup_zone
                                  AND c.dropoff_zone = a.dropoff_zone AND c.slot_start = a.slot_start)),
fitting AS (
  SELECT pickup_zone, dropoff_zone, slot_start, max(m) AS m
  FROM (SELECT pickup_zone, dropoff_zone, slot_start, m FROM pairs GROUP BY ALL HAVING max(passengers) <= 6) f
  GROUP BY ALL)
SELECT trip_id, partner_id, pickup_zone, dropoff_zone, slot_start, passengers, miles_saved
FROM pairs JOIN fitting USING (pickup_zone, dropoff_zone, slot_start, m)"""


def zone_demand_forecast(spark: SparkSession, data_dir: str, week_start: datetime = FORECAST_WEEK) -> DataFrame:
    """Expected pickups per zone and hour of a week, beside those that came."""
    return forecast_week(clean_trips(spark, data_dir), read_zones(spark, data_dir), HISTORY_START, week_start)

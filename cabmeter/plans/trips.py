"""Jobs over raw yellow trips: cleaning, features, previews, dedup and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.features import duration_seconds_of_day
from cabmeter.operators import cleaning
from cabmeter.operators.dedup import dedup_trips
from cabmeter.operators import enrich as enrichment
from cabmeter.operators.zones import with_zones, zone_centres
from cabmeter.plans import sqlparts as q
from cabmeter.session import run_path
from cabmeter.sources.sinks import write_table
from cabmeter.sources.tables import (
    read_green, read_yellow, read_zones, register_trips_view, table_path)

# ---------------------------------------------------------------- cleaning


def clean_for_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows passing the duration flow's rules, copies kept, columns unchanged."""
    return cleaning.clean_for_duration(read_yellow(spark, data_dir))


CLEAN_FOR_DURATION_SQL = f"SELECT * FROM {q.CLEAN_DURATION}"


def clean_for_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows passing the fare flow's rules (no time or speed rule)."""
    return cleaning.clean_for_fare(read_yellow(spark, data_dir))


CLEAN_FOR_FARE_SQL = f"SELECT * FROM {q.CLEAN_FARE}"


def cleaning_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each rule, and rows each flow keeps, with shares of all rows."""
    return cleaning.rule_report(read_yellow(spark, data_dir))


CLEANING_RULE_REPORT_SQL = f"""
WITH t AS (SELECT
  coalesce({q.complete()}, false) AS ok_null,
  coalesce({q.TIMES}, false) AS ok_time,
  coalesce({q.BOX}, false) AS ok_box,
  coalesce({q.NARROWED_DISTANCE}, false) AS ok_dist,
  coalesce({q.DISTANCE}, false) AS ok_fare_dist,
  coalesce({q.PASSENGERS}, false) AS ok_pass,
  coalesce({q.TOTAL}, false) AS ok_total,
  coalesce({q.SPEED}, false) AS ok_speed
  FROM yellow_trips),
c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE NOT ok_null) AS f_null,
  count(*) FILTER (WHERE NOT ok_time) AS f_time,
  count(*) FILTER (WHERE NOT ok_box) AS f_box,
  count(*) FILTER (WHERE NOT ok_dist) AS f_dist,
  count(*) FILTER (WHERE NOT ok_pass) AS f_pass,
  count(*) FILTER (WHERE NOT ok_total) AS f_total,
  count(*) FILTER (WHERE NOT ok_speed) AS f_speed,
  count(*) FILTER (WHERE ok_null AND ok_time AND ok_box AND ok_dist AND ok_pass AND ok_total
                   AND ok_speed) AS k_dur,
  count(*) FILTER (WHERE ok_null AND ok_box AND ok_fare_dist AND ok_pass AND ok_total) AS k_fare
  FROM t)
SELECT rule, failing, failing / n AS share FROM c,
  (VALUES ('null', f_null), ('bad_time', f_time), ('pickup_box', f_box),
          ('distance', f_dist), ('passengers', f_pass), ('total_amount', f_total),
          ('speed', f_speed), ('kept_duration', k_dur), ('kept_fare', k_fare)) AS v(rule, failing)
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, and rows kept by the fare and the duration flow, in one pass."""
    df = read_yellow(spark, data_dir)
    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(cleaning.fare_rules(df)).alias("fare_rows"),
        F.count_if(cleaning.duration_rules(df)).alias("duration_rows"),
    )


ROW_COUNTS_SQL = f"""
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE coalesce({q.FARE_RULES}, false)) AS fare_rows,
       count(*) FILTER (WHERE coalesce({q.DURATION_RULES}, false)) AS duration_rows
FROM yellow_trips"""


def green_fare_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green rows passing the fare rules, leaving e-hail fee and trip type unchecked."""
    return cleaning.clean_green_for_fare(read_green(spark, data_dir))


GREEN_FARE_CLEANING_SQL = f"""
SELECT * FROM green_trips
WHERE {q.complete(q.GREEN_CHECKED, q.YELLOW_DOUBLES)} AND {q.BOX} AND {q.DISTANCE}
  AND {q.PASSENGERS} AND {q.TOTAL}"""


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the duration cleaning rejects, with the first rule each fails.

    The rows are written to a new quarantine table under the shared folder,
    and the job returns that table.
    """
    df = read_yellow(spark, data_dir)
    rejects = cleaning.rejected_rows(df).select(
        "trip_id", "reason", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    path = run_path(spark, "quarantine", table_path(data_dir, "yellow_trips"))
    write_table(rejects, path)
    return spark.read.parquet(path)


REJECTED_TRIPS_SQL = f"""
SELECT trip_id,
  CASE WHEN NOT coalesce({q.complete()}, false) THEN 'null'
       WHEN NOT coalesce({q.TIMES}, false) THEN 'bad_time'
       WHEN NOT coalesce({q.BOX}, false) THEN 'pickup_box'
       WHEN NOT coalesce({q.NARROWED_DISTANCE}, false) THEN 'distance'
       WHEN NOT coalesce({q.PASSENGERS}, false) THEN 'passengers'
       WHEN NOT coalesce({q.TOTAL}, false) THEN 'total_amount'
       WHEN NOT coalesce({q.SPEED}, false) THEN 'speed' END AS reason,
  tpep_pickup_datetime, tpep_dropoff_datetime
FROM yellow_trips WHERE NOT coalesce({q.DURATION_RULES}, false)"""

# ---------------------------------------------------------------- features


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yellow row with parsed times, pickup hour and month, minutes, speed and weekday."""
    return enrichment.enrich_trips(read_yellow(spark, data_dir)).select(
        "trip_id", *enrichment.FEATURE_COLUMNS)


ENRICH_TRIPS_SQL = f"""
SELECT trip_id, CAST(pickup_ts AS TIMESTAMP) AS pickup_ts, CAST(dropoff_ts AS TIMESTAMP) AS dropoff_ts,
       strftime(pickup_ts, '%Y-%m-%d %H:%M:%S') AS pickup_text, pickup_hr, Duration_in_mins,
       Speed_mph, pickup_month, pickup_day
FROM {q.enriched('yellow_trips')}"""


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds part of each duration, wrapping at one day, for every row."""
    df = enrichment.with_times(read_yellow(spark, data_dir))
    return df.select("trip_id",
                     duration_seconds_of_day("pickup_ts", "dropoff_ts").alias("duration_seconds"))


DURATION_SECONDS_SQL = f"""
SELECT trip_id,
  CAST(((CAST(epoch({q.DROPOFF_TS}) - epoch({q.PICKUP_TS}) AS BIGINT) % 86400) + 86400) % 86400
       AS INTEGER) AS duration_seconds
FROM yellow_trips"""


def nearest_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest zone of each row's pickup and drop-off (ties to the smaller zone id)."""
    centres = zone_centres(read_zones(spark, data_dir))
    return with_zones(read_yellow(spark, data_dir), centres).select(
        "trip_id", "pickup_zone", "dropoff_zone")


NEAREST_ZONE_ASSIGNMENT_SQL = f"""
SELECT trip_id, pickup_zone, dropoff_zone FROM {q.zoned('yellow_trips')}"""

# ---------------------------------------------------------------- access


def trip_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first n raw rows by trip id (a distributed top-n, not a full sort)."""
    return read_yellow(spark, data_dir).orderBy("trip_id").limit(n)


TRIP_PREVIEW_SQL = "SELECT * FROM yellow_trips ORDER BY trip_id LIMIT 3"


def trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw yellow trips as the session view ``yellow_taxi`` and select it all."""
    return register_trips_view(read_yellow(spark, data_dir), "yellow_taxi")


TRIPS_VIEW_SQL = "SELECT * FROM yellow_trips"


def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip id; resent copies are dropped."""
    return dedup_trips(read_yellow(spark, data_dir))


TRIP_DEDUP_SQL = f"SELECT * FROM {q.one_per_trip('yellow_trips')}"

"""Batch ingest of delivered trip records into typed, partitioned trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabmeter.operators.cleaning import GREEN, YELLOW, TripLayout
from cabmeter.operators.dedup import dedup_trips, spread_trips
from cabmeter.operators.ingest import quarantined, trip_table_schema, typed_trips
from cabmeter.operators.repair import repair_log, repair_trips
from cabmeter.plans import sqlparts as q
from cabmeter.session import run_path, use_utc
from cabmeter.sources.sinks import write_table
from cabmeter.sources.tables import GREEN_SCHEMA, YELLOW_SCHEMA, read_yellow, table_path


def ingest_trip_files(spark: SparkSession, source: str, table: str, quarantine: str,
                      fmt: str = "parquet", schema: T.StructType = YELLOW_SCHEMA,
                      layout: TripLayout = YELLOW) -> DataFrame:
    """Load delivered records (declared schema) into a new trip table and quarantine.

    The trip table is partitioned by pickup_month.  Both outputs are written
    as new tables at the given paths, which must not exist yet: nothing is
    overwritten, and the output committer publishes nothing from a run that
    did not finish, so a rerun after a stop into new paths gives the same
    rows and never duplicates.
    """
    use_utc(spark)
    reader = spark.read.schema(schema)
    raw = reader.parquet(source) if fmt == "parquet" else reader.option("header", True).csv(source)
    write_table(dedup_trips(spread_trips(typed_trips(raw, layout))), table, ["pickup_month"])
    write_table(dedup_trips(quarantined(raw, layout)), quarantine)
    return spark.read.schema(trip_table_schema(schema, layout)).parquet(table)


def trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed yellow trip table (one row per trip with parseable times), in a new run folder."""
    source = table_path(data_dir, "yellow_trips")
    base = run_path(spark, "trip-ingest", source)
    return ingest_trip_files(spark, source, f"{base}/trips", f"{base}/quarantine")


def green_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed green trip table, with the e-hail fee and trip type as delivered."""
    source = table_path(data_dir, "green_trips")
    base = run_path(spark, "green-trip-ingest", source)
    return ingest_trip_files(spark, source, f"{base}/trips", f"{base}/quarantine",
                             schema=GREEN_SCHEMA, layout=GREEN)


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a missing or unparseable time, once per trip id, with the reason."""
    return dedup_trips(quarantined(read_yellow(spark, data_dir)))


def trip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with times and swapped coordinates repaired, one row per trip.

    Writes the repaired table and, beside it, the log of every changed value.
    """
    base = run_path(spark, "trip-repair", table_path(data_dir, "yellow_trips"))
    raw = read_yellow(spark, data_dir)
    repaired = repair_trips(dedup_trips(raw))
    write_table(repaired, f"{base}/trips")
    write_table(repair_log(raw).dropDuplicates(), f"{base}/log")
    return spark.read.schema(repaired.schema).parquet(f"{base}/trips")


TRIP_INGEST_SQL = q.TRIP_TABLE_SQL

GREEN_TRIP_INGEST_SQL = f"""
SELECT trip_id, VendorID, pickup_ts, dropoff_ts,
       * EXCLUDE (trip_id, VendorID, pickup_ts, dropoff_ts, lpep_pickup_datetime, lpep_dropoff_datetime),
       strftime(pickup_ts, '%Y-%m') AS pickup_month
FROM (SELECT *, CAST({q.parse_time('lpep_pickup_datetime')} AS TIMESTAMP) AS pickup_ts,
             CAST({q.parse_time('lpep_dropoff_datetime')} AS TIMESTAMP) AS dropoff_ts
      FROM {q.one_per_trip('green_trips')}) t
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"""

TRIP_QUARANTINE_SQL = f"""
SELECT trip_id,
  CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
       WHEN {q.PICKUP_TS} IS NULL THEN 'bad_pickup_time'
       ELSE 'bad_dropoff_time' END AS reason,
  tpep_pickup_datetime, tpep_dropoff_datetime
FROM {q.one_per_trip('yellow_trips')}
WHERE {q.PICKUP_TS} IS NULL OR {q.DROPOFF_TS} IS NULL"""


def _repaired_time(text: str) -> str:
    t, clock = f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))", "[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    written = (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]{clock}')"
               f" THEN replace({t}[:19], 'T', ' ')"
               f" WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} {clock}')"
               f" THEN {t}[7:10] || '-' || {t}[1:2] || '-' || {t}[4:5] || {t}[11:19] END")
    return f"CASE WHEN try_strptime({written}, '%Y-%m-%d %H:%M:%S') IS NULL THEN {text} ELSE {written} END"


def _swapped(end: str) -> str:
    return f"({end}_latitude < 0 AND {end}_longitude > 0 AND NOT {q.is_nan(f'{end}_longitude')})"


_REPAIRED = {"tpep_pickup_datetime": _repaired_time("tpep_pickup_datetime"),
             "tpep_dropoff_datetime": _repaired_time("tpep_dropoff_datetime")} | {
    f"{end}_{a}": f"CASE WHEN {_swapped(end)} THEN {end}_{b} ELSE {end}_{a} END"
    for end in ("pickup", "dropoff") for a, b in (("latitude", "longitude"), ("longitude", "latitude"))}

TRIP_REPAIR_SQL = f"""
SELECT {", ".join(f"{_REPAIRED.get(c, f't.{c}')} AS {c}" for c in q.YELLOW_COLUMNS)},
       coalesce({_REPAIRED["tpep_pickup_datetime"]} <> tpep_pickup_datetime, false)
       OR coalesce({_REPAIRED["tpep_dropoff_datetime"]} <> tpep_dropoff_datetime, false)
       OR coalesce({_swapped("pickup")}, false) OR coalesce({_swapped("dropoff")}, false) AS repaired
FROM {q.one_per_trip("yellow_trips")} t"""

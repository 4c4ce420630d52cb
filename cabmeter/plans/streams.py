"""Streaming jobs over the yellow trip file, run until all available input is processed.

Each job keeps its checkpoint and output under the shared folder, in a place
fixed by the input path, so running it again resumes from the checkpoint
instead of starting over.  The job returns its output table read back in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators.ingest import TRIP_TABLE_SCHEMA
from cabmeter.operators.zones import zone_centres
from cabmeter.plans import sqlparts as q
from cabmeter.session import output_path
from cabmeter.sources.tables import YELLOW_SCHEMA, read_zones, table_path
from cabmeter.streaming import trips as st


# Bumped whenever a stream's plan or state layout changes, so that a new plan
# never resumes from a checkpoint written by an older one.
STATE_VERSION = "6"


def _base(spark: SparkSession, data_dir: str, kind: str) -> tuple[str, str]:
    """The stream source and the job's folder.

    The file source watches a folder or a pattern; a one-alternative pattern
    names the single table file of a data folder.
    """
    source = f"{data_dir.rstrip('/')}/{{yellow_trips}}.parquet"
    return source, output_path(spark, kind, table_path(data_dir, "yellow_trips"), STATE_VERSION)


def streaming_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously ingest yellow records into the typed trip table and the quarantine."""
    source, base = _base(spark, data_dir, "stream-ingest")
    st.await_all(st.start_trip_ingest(st.trip_stream(spark, source), f"{base}/trips",
                                      f"{base}/quarantine", f"{base}/checkpoints"))
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(f"{base}/trips")


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip passed downstream once from the yellow record stream."""
    source, base = _base(spark, data_dir, "stream-dedup")
    st.await_all([st.start_dedup(st.trip_stream(spark, source), f"{base}/out",
                                 f"{base}/checkpoint")])
    return spark.read.schema(YELLOW_SCHEMA).parquet(f"{base}/out")


def streaming_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips and revenue per one-hour pickup window."""
    source, base = _base(spark, data_dir, "stream-hourly-revenue")
    stream = st.trip_stream(spark, source)
    st.await_all([st.start_hourly_revenue(stream, f"{base}/out", f"{base}/checkpoint")])
    return st.latest_result(spark, f"{base}/out", st.hourly_revenue(stream).schema)


def streaming_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clean pickups per zone with the latest pickup time."""
    source, base = _base(spark, data_dir, "stream-zone-counts")
    centres = zone_centres(read_zones(spark, data_dir))
    stream = st.trip_stream(spark, source)
    st.await_all([st.start_zone_counts(stream, centres, f"{base}/out", f"{base}/checkpoint")])
    return st.latest_result(spark, f"{base}/out", st.zone_counts(stream, centres).schema)


STREAMING_TRIP_INGEST_SQL = q.TRIP_TABLE_SQL
STREAMING_DEDUP_SQL = f"SELECT * FROM {q.one_per_trip('yellow_trips')}"
STREAMING_HOURLY_REVENUE_SQL = f"""
SELECT CAST(time_bucket(INTERVAL 1 HOUR, pickup_ts) AS TIMESTAMP) AS window_start,
       CAST(time_bucket(INTERVAL 1 HOUR, pickup_ts) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       count(*) AS trips, sum(total_amount) AS revenue
FROM {q.one_per_trip(f"(SELECT *, {q.PICKUP_TS} AS pickup_ts FROM {q.CLEAN_FARE} WHERE {q.PICKUP_TS} IS NOT NULL)")} t
GROUP BY ALL"""
STREAMING_ZONE_COUNTS_SQL = f"""
SELECT pickup_zone, count(*) AS trips, max(pickup_ts) AS last_pickup
FROM {q.CLEAN_TRIPS} GROUP BY ALL"""

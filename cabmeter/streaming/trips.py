"""Continuous versions of the ingest, deduplication and running reports.

The source is a folder (or file pattern) of delivered yellow trip files, read
with the declared schema.  Each job keeps its progress and state in a
checkpoint folder and can be stopped and restarted from it at any point.

Deduplication keeps the trip ids seen so far in the state store, with no event
time watermark: records can arrive weeks late, and a watermark would drop them
as too late.  The state grows with the number of distinct trips, so the jobs
keep it in RocksDB, on the executors' disks instead of in their heaps.

Append outputs go to file sinks, whose commit log makes them exactly-once.
Running reports are small (one row per hour or per zone), so they run in
complete mode and each micro-batch writes its whole result to a new folder;
readers take the newest committed batch (``latest_result``), and a batch
replayed after a failure writes an equal result beside the first attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabmeter.functions.geo import with_nearest
from cabmeter.functions.times import parse_trip_time
from cabmeter.operators import cleaning
from cabmeter.operators.ingest import quarantined, typed_trips
from cabmeter.session import use_utc
from cabmeter.sources.tables import YELLOW_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Stream of delivered yellow records from a folder or file pattern.

    Also selects the RocksDB state store for streams that the session starts from now on.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(YELLOW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _append(df: DataFrame, path: str, checkpoint: str, name: str,
            partition_by: Sequence[str] = (), available_now: bool = True) -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).queryName(name))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start(path)


def _rewrite_each_batch(df: DataFrame, path: str, checkpoint: str, name: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's complete result to a new folder of its own.

    The folder is ``batch=<id>/attempt=<random>``, so a batch replayed after a
    failure writes beside the earlier attempt and nothing is overwritten;
    ``latest_result`` reads the newest committed batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    w = (df.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).queryName(name))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def latest_result(spark: SparkSession, path: str, schema: T.StructType | None = None
                  ) -> DataFrame:
    """The newest complete result written by ``_rewrite_each_batch``.

    Every committed attempt of a batch holds the same complete result, so
    one attempt of the highest batch id is read; attempts that were cut off
    have no success mark and don't count.  Only folder names are listed.  Before the first batch the
    result is empty (with ``schema``, when given).
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "batch=*/attempt=*/_SUCCESS")) or []
    complete = [s.getPath().getParent() for s in done]
    if not complete:
        if schema is None:
            raise FileNotFoundError(f"no complete result under {path}")
        return spark.createDataFrame([], schema)
    newest = max(complete, key=lambda p: (int(p.getParent().getName().split("=")[1]), p.getName()))
    return spark.read.parquet(newest.toString())


def start_trip_ingest(stream: DataFrame, table: str, quarantine: str, checkpoint_root: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Typed trips (partitioned by pickup_month) and quarantined records, once per trip id."""
    trips = typed_trips(stream).dropDuplicates(["trip_id"])
    bad = quarantined(stream).dropDuplicates(["trip_id"])
    return [
        _append(trips, table, f"{checkpoint_root}/trips", "trip_ingest", ["pickup_month"],
                available_now),
        _append(bad, quarantine, f"{checkpoint_root}/quarantine", "trip_quarantine",
                available_now=available_now),
    ]


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Pass each trip id once.  The state keeps every id, so lateness never drops a record."""
    return stream.dropDuplicates(["trip_id"])


def start_dedup(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each trip id downstream once, with all source columns unchanged."""
    return _append(dedup_stream(stream), path, checkpoint, "trip_dedup",
                   available_now=available_now)


def hourly_revenue(stream: DataFrame) -> DataFrame:
    """Fare-clean trips with a parseable pickup, once per trip, per one-hour pickup window."""
    clean = cleaning.clean_for_fare(stream).withColumn(
        "pickup_ts", parse_trip_time("tpep_pickup_datetime"))
    once = (clean.filter(F.col("pickup_ts").isNotNull())
            .select("trip_id", "pickup_ts", "total_amount").dropDuplicates(["trip_id"]))
    agg = once.groupBy(F.window("pickup_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "trips", "revenue")


def start_hourly_revenue(stream: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    return _rewrite_each_batch(hourly_revenue(stream), path, checkpoint, "hourly_revenue",
                               available_now)


def zone_counts(stream: DataFrame, centres: Sequence[tuple[int, float, float]]) -> DataFrame:
    """Duration-clean trips, once per trip, per pickup zone with the latest pickup time."""
    clean = cleaning.clean_for_duration(stream)
    zoned = with_nearest(clean, "pickup_latitude", "pickup_longitude", centres, "pickup_zone")
    once = zoned.select(
        "trip_id", parse_trip_time("tpep_pickup_datetime").alias("pickup_ts"), "pickup_zone",
    ).dropDuplicates(["trip_id"])
    return once.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips"),
                                           F.max("pickup_ts").alias("last_pickup"))


def start_zone_counts(stream: DataFrame, centres: Sequence[tuple[int, float, float]], path: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _rewrite_each_batch(zone_counts(stream, centres), path, checkpoint, "zone_counts",
                               available_now)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

"""Streaming jobs stopped and restarted from their checkpoints equal the batch jobs."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cabmeter.operators.dedup import dedup_trips
from cabmeter.operators.ingest import TRIP_TABLE_SCHEMA, typed_trips
from cabmeter.operators.zones import zone_centres
from cabmeter.plans.streams import STREAMING_HOURLY_REVENUE_SQL, STREAMING_ZONE_COUNTS_SQL
from cabmeter.sources.tables import read_yellow, read_zones
from cabmeter.streaming import trips as st
from conftest import duck
from frames import assert_same_rows


def _chunks(data_dir: str, parts: int, target: str) -> list[str]:
    """Cut the yellow table into several files, in arrival order."""
    table = pq.read_table(os.path.join(data_dir, "yellow_trips.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_ingest_and_reports_survive_a_restart(spark, small):
    work = tempfile.mkdtemp(prefix="cabmeter-stream-test-")
    staged, inbox = os.path.join(work, "staged"), os.path.join(work, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = _chunks(small, 4, staged)
    centres = zone_centres(read_zones(spark, small))

    def run():
        stream = st.trip_stream(spark, inbox, max_files_per_trigger=1)
        queries = st.start_trip_ingest(stream, f"{work}/trips", f"{work}/quarantine",
                                       f"{work}/ck-ingest")
        queries.append(st.start_dedup(stream, f"{work}/dedup", f"{work}/ck-dedup"))
        queries.append(st.start_hourly_revenue(stream, f"{work}/hourly", f"{work}/ck-hourly"))
        queries.append(st.start_zone_counts(stream, centres, f"{work}/zones", f"{work}/ck-zones"))
        st.await_all(queries)

    for path in files[:2]:
        shutil.copy(path, inbox)
    run()
    for path in files[2:]:
        shutil.copy(path, inbox)
    run()
    run()

    yellow = read_yellow(spark, small)
    want = dedup_trips(typed_trips(yellow)).toPandas()
    got = spark.read.schema(TRIP_TABLE_SCHEMA).parquet(f"{work}/trips").toPandas()
    assert_same_rows(got[list(want.columns)], want)
    dedup = spark.read.parquet(f"{work}/dedup")
    assert dedup.count() == yellow.select("trip_id").distinct().count()
    assert dedup.count() == dedup.select("trip_id").distinct().count()
    quarantine = spark.read.parquet(f"{work}/quarantine")
    assert quarantine.count() == quarantine.select("trip_id").distinct().count()
    assert_same_rows(st.latest_result(spark, f"{work}/hourly").toPandas(),
                     duck(small, STREAMING_HOURLY_REVENUE_SQL))
    assert_same_rows(st.latest_result(spark, f"{work}/zones").toPandas(),
                     duck(small, STREAMING_ZONE_COUNTS_SQL))


def test_batch_ingest_rerun_changes_nothing(spark, small):
    from cabmeter.plans.ingest import ingest_trip_files
    work = tempfile.mkdtemp(prefix="cabmeter-ingest-test-")
    source = os.path.join(small, "yellow_trips.parquet")
    first = ingest_trip_files(spark, source, f"{work}/a/trips", f"{work}/a/quarantine").toPandas()
    again = ingest_trip_files(spark, source, f"{work}/b/trips", f"{work}/b/quarantine").toPandas()
    assert len(first) == len(again) == first.trip_id.nunique()
    assert_same_rows(again, first)
    with pytest.raises(Exception):
        ingest_trip_files(spark, source, f"{work}/a/trips", f"{work}/c/quarantine")
    months = {p.name for p in os.scandir(f"{work}/a/trips") if p.is_dir()}
    assert months and all(m.startswith("pickup_month=") for m in months)


def test_cut_off_attempts_do_not_count(spark):
    work = tempfile.mkdtemp(prefix="cabmeter-attempt-test-")
    spark.range(10).write.parquet(f"{work}/batch=10/attempt=b")
    spark.range(3).write.parquet(f"{work}/batch=9/attempt=a")
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{work}/batch=11/attempt=a")
    assert st.latest_result(spark, work).count() == 10

"""Percentages, constant columns and wall-clock times at their edges."""

import os
import tempfile

from cabmeter.functions.times import parse_trip_time
from cabmeter.plans.ingest import ingest_trip_files
from cabmeter.plans.profiles import passenger_percent
from rows import trip, trips_frame


def test_half_percentages_round_up(spark):
    counts = spark.createDataFrame([(1, 371), (2, 29)], "passenger_count int, trips long")
    assert {r.passenger_count: r.percent for r in passenger_percent(counts).collect()}[2] == 7.3


def test_times_stay_wall_clock_in_any_session_zone(spark):
    work = tempfile.mkdtemp(prefix="cabmeter-zone-test-")
    # A made-up trip in the hour that New York's clocks skip.
    trips_frame(spark, [trip(trip_id=1, tpep_pickup_datetime="2016-03-13 02:30:00",
                             tpep_dropoff_datetime="2016-03-13 02:40:00")]).write.parquet(os.path.join(work, "in"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = ingest_trip_files(spark, f"{work}/in", f"{work}/trips", f"{work}/bad")
        pickup = next(c for c, kind in table.dtypes if "timestamp" in kind)
        assert table.selectExpr(f"date_format({pickup}, 'HH:mm') AS t").first().t == "02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_whole_times_in_the_delivered_form_parse(spark):
    right = ["2016-02-29 23:59:59", "0001-01-01 00:00:00"]
    wrong = ["2015-02-29 00:00:00", "2016-01-01 24:00:00", "2016-01-01 23:59:60", "2016-01-01 00:00:00\n", "2016-01-01 00:00:0Z",
             "2016-01-01 00:00:0 ", "2016-01-01T00:00:00", "2016-1-01 00:00:00Z", "+016-01-01 00:00:00", "", None]
    texts = spark.createDataFrame([(t,) for t in right + wrong], "t string")
    parsed = texts.filter(parse_trip_time("t").isNotNull()).collect()
    assert sorted(r.t for r in parsed) == sorted(right)

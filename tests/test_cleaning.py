"""Boundary cases of the cleaning rules and the time features (rows made up for the test)."""

import math

from pyspark.sql import functions as F

from cabmeter.operators import cleaning
from cabmeter.operators.enrich import enrich_trips
from rows import trip, trips_frame


def kept(spark, rows, flow=cleaning.clean_for_duration):
    return sorted(r.trip_id for r in flow(trips_frame(spark, rows)).collect())


def test_pickup_box_edges_follow_single_precision(spark):
    rows = [trip(trip_id=1, pickup_latitude=40.53), trip(trip_id=2, pickup_latitude=40.88),
            trip(trip_id=3, pickup_longitude=-74.09), trip(trip_id=4, pickup_longitude=-73.72),
            trip(trip_id=5)]
    assert kept(spark, rows) == [3, 4, 5]
    assert kept(spark, rows, cleaning.clean_for_fare) == [3, 4, 5]


def test_value_bounds(spark):
    rows = [trip(trip_id=1, trip_distance=0.24), trip(trip_id=2, trip_distance=0.25),
            trip(trip_id=3, trip_distance=31.0), trip(trip_id=4, passenger_count=0),
            trip(trip_id=5, passenger_count=6), trip(trip_id=6, passenger_count=7),
            trip(trip_id=7, total_amount=2.5), trip(trip_id=8, total_amount=500.0),
            trip(trip_id=9, total_amount=499.99), trip(trip_id=10, fare_amount=-5.0)]
    assert kept(spark, rows) == [2, 5, 9, 10]


def test_duration_flow_narrows_distances_first(spark):
    rows = [trip(trip_id=1, trip_distance=30.9999999), trip(trip_id=2, trip_distance=0.2499999999),
            trip(trip_id=3, trip_distance=30.99)]
    assert kept(spark, rows) == [2, 3]
    assert kept(spark, rows, cleaning.clean_for_fare) == [1, 3]


def test_a_period_bounds_pickups(spark):
    rows = [trip(trip_id=i, tpep_pickup_datetime=t, tpep_dropoff_datetime="2016-03-05 00:00:00")
            for i, t in enumerate(["2016-02-28 23:59:59", "2016-02-29 00:00:00", "2016-03-01 00:00:00"])]
    bounds = cleaning.Bounds(period=("2016-02-29 00:00:00", "2016-03-01 00:00:00"))
    assert kept(spark, rows, lambda df: cleaning.clean_for_duration(df, bounds=bounds)) == [1]


def test_nulls_and_nan_drop_a_row(spark):
    rows = [trip(trip_id=1, tip_amount=None), trip(trip_id=2, store_and_fwd_flag=None),
            trip(trip_id=3, dropoff_longitude=float("nan")), trip(trip_id=4)]
    assert kept(spark, rows) == [4]
    assert kept(spark, rows, cleaning.clean_for_fare) == [4]


def test_times_must_parse_exactly(spark):
    bad = ["2016-02-29T23:50:00", " 2016-02-29 23:50:00 ", "2016-02-29 23:50:00.5",
           "02/29/2016 23:50:00", "", "2016-06-31 10:00:00", "2016-2-29 23:50:00"]
    rows = [trip(trip_id=i + 1, tpep_pickup_datetime=t) for i, t in enumerate(bad)]
    rows.append(trip(trip_id=99))
    assert kept(spark, rows) == [99]
    assert len(kept(spark, rows, cleaning.clean_for_fare)) == len(rows)


def test_speed_rule_only_in_duration_flow(spark):
    rows = [trip(trip_id=1, tpep_dropoff_datetime="2016-02-29 23:50:00"),
            trip(trip_id=2, tpep_dropoff_datetime="2016-02-29 23:49:00"),
            trip(trip_id=3, tpep_dropoff_datetime="2016-02-29 23:50:30")]
    assert kept(spark, rows) == [3]
    assert kept(spark, rows, cleaning.clean_for_fare) == [1, 2, 3]


def test_cleaning_is_idempotent_and_rejects_complete_the_input(spark):
    rows = [trip(trip_id=i, trip_distance=0.1 * i) for i in range(1, 12)] + [trip(trip_id=5)]
    df = trips_frame(spark, rows)
    once = cleaning.clean_for_duration(df)
    assert once.count() == cleaning.clean_for_duration(once).count()
    rejected = cleaning.rejected_rows(df)
    assert rejected.count() + once.count() == df.count()
    assert {r.reason for r in rejected.collect()} == {"distance"}


def test_first_failing_rule_order(spark):
    rows = [trip(trip_id=1, tip_amount=None, trip_distance=0.0),
            trip(trip_id=2, tpep_pickup_datetime="bad", trip_distance=0.0),
            trip(trip_id=3, pickup_latitude=0.0, passenger_count=0),
            trip(trip_id=4, tpep_dropoff_datetime="2016-02-29 23:00:00")]
    got = {r.trip_id: r.reason for r in cleaning.rejected_rows(trips_frame(spark, rows)).collect()}
    assert got == {1: "null", 2: "bad_time", 3: "pickup_box", 4: "speed"}


def test_feature_example(spark):
    row = enrich_trips(trips_frame(spark, [trip()])).first()
    assert row.Duration_in_mins == 15.5
    assert math.isclose(row.Speed_mph, 12.0)
    assert (row.pickup_hr, row.pickup_month, row.pickup_day) == (23, 2, "Monday")
    assert row.pickup_text == "2016-02-29 23:50:00"


def test_zero_duration_gives_null_speed_and_bad_time_gives_nulls(spark):
    rows = [trip(trip_id=1, tpep_dropoff_datetime="2016-02-29 23:50:00"),
            trip(trip_id=2, tpep_pickup_datetime="2016-13-01 00:00:00")]
    out = {r.trip_id: r for r in enrich_trips(trips_frame(spark, rows)).collect()}
    assert out[1].Speed_mph is None and out[1].Duration_in_mins == 0.0
    assert out[2].pickup_ts is None and out[2].Duration_in_mins is None
    assert out[2].pickup_day is None


def test_rule_report_counts_each_rule(spark):
    rows = [trip(trip_id=1, tip_amount=None, trip_distance=0.0), trip(trip_id=2)]
    rep = {r.rule: r.failing for r in cleaning.rule_report(trips_frame(spark, rows)).collect()}
    assert rep["null"] == 1 and rep["distance"] == 1 and rep["kept_duration"] == 1
    assert rep["kept_fare"] == 1 and rep["speed"] == 0


def test_green_fare_cleaning_ignores_ehail_fee(spark, small):
    from cabmeter.sources.tables import read_green
    green = read_green(spark, small)
    assert green.filter(F.col("ehail_fee").isNotNull()).count() == 0
    assert cleaning.clean_green_for_fare(green).count() > 0

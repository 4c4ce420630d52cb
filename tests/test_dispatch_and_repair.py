"""Shared rides, demand forecasts and trip repair.  All rows built here are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import clean_for_duration
from cabmeter.operators.dispatch import forecast_week, pair_rides
from cabmeter.operators.repair import repair_log, repair_trips
from cabmeter.plans import dispatch
from rows import trip, trips_frame

NOON = datetime(2016, 3, 1, 12, 3)


def longest_run(riders):
    """The most pairs that fit, by trying every number."""
    riders = sorted(riders)
    return max((m for m in range(len(riders) // 2 + 1)
                if all(riders[i] + riders[2 * m - 1 - i] <= 6 for i in range(m))), default=0)


def test_pairs_fit_one_cab(spark):
    groups = [[1, 2, 4, 5], [1, 2, 5, 6], [6, 6, 6], [3], [3, 3, 3], [1, 1, 5, 5, 5], [4, 4, 2], [1, 6, 6, 1, 5, 2, 4, 4]]
    rows = [(100 * g + k, g, 1, riders, 1.0 + k, NOON + timedelta(seconds=k))
            for g, group in enumerate(groups) for k, riders in enumerate(group)]
    got = pair_rides(spark.createDataFrame(
        rows, "trip_id long, pickup_zone int, dropoff_zone int, passenger_count int, trip_distance double, pickup_ts timestamp")).collect()
    assert all(r.passengers <= 6 and r.trip_id < r.partner_id for r in got)
    used = [i for r in got for i in (r.trip_id, r.partner_id)]
    assert len(used) == len(set(used))
    assert [sum(r.pickup_zone == g for r in got) for g in range(len(groups))] == [longest_run(g) for g in groups]
    assert {(r.trip_id, r.partner_id, r.miles_saved) for r in got if r.pickup_zone == 0} == {(0, 3, 1.0), (1, 2, 2.0)}


def test_forecast_ignores_the_week_itself(spark):
    start, week = datetime(2016, 1, 1), datetime(2016, 1, 29)
    past = [(1, start + timedelta(days=7 * k, hours=5, minutes=9)) for k in range(4)]
    zones = spark.createDataFrame([(1,), (2,)], "zone_id int")
    results = []
    for later in ([], [(2, week), (2, week + timedelta(hours=167, minutes=59)), (1, week + timedelta(days=7))]):
        trips = spark.createDataFrame(past + later, "pickup_zone int, pickup_ts timestamp")
        results.append({(r.zone_id, r.hour_start): r for r in forecast_week(trips, zones, start, week).collect()})
    empty, full = results
    assert len(full) == 336 and sum(r.pickups for r in full.values()) == 2
    assert {k: r.forecast for k, r in empty.items()} == {k: r.forecast for k, r in full.items()}
    assert full[1, week + timedelta(hours=5)].forecast == pytest.approx(1.0)
    assert sum(r.forecast for r in full.values()) == pytest.approx(1.0)


def test_forecast_beats_the_zones_means(spark, medium):
    rows = dispatch.zone_demand_forecast(spark, medium).toPandas()
    assert (rows.groupby("zone_id").size() == 168).all() and (rows.forecast >= 0).all()
    trips = dispatch.clean_trips(spark, medium).filter(
        (F.col("pickup_ts") >= dispatch.HISTORY_START) & (F.col("pickup_ts") < dispatch.FORECAST_WEEK))
    means = {r.pickup_zone: r["count"] / 4200 for r in trips.groupBy("pickup_zone").count().collect()}
    flat = rows.zone_id.map(means).fillna(0.0)
    assert ((rows.forecast - rows.pickups) ** 2).mean() < ((flat - rows.pickups) ** 2).mean()


def test_repairs(spark):
    good = "2016-02-29 23:50:00"
    times = {good: good, f" {good}\t\r\n": good, "2016-02-29T23:50:00.125": good, "02/29/2016 23:50:00": good,
             "2016-06-31 10:00:00": None, "2016-02-29 23:50:00.": None, "29/02/2016 23:50:00": None, "": None, None: None}
    rows = [trip(trip_id=k, tpep_pickup_datetime=t) for k, t in enumerate(times)]
    nan = float("nan")
    rows += [trip(trip_id=20, pickup_latitude=-73.98, pickup_longitude=40.75),
             trip(trip_id=21, dropoff_latitude=-73.98, dropoff_longitude=nan), trip(trip_id=22, dropoff_latitude=None)]
    raw = trips_frame(spark, rows)
    once = repair_trips(raw)
    got = {r.trip_id: r for r in once.collect()}
    for k, (old, new) in enumerate(times.items()):
        assert got[k].tpep_pickup_datetime == (new or old) and got[k].repaired == (new is not None and new != old)
    assert (got[20].pickup_latitude, got[20].pickup_longitude, got[20].repaired) == (40.75, -73.98, True)
    assert not got[21].repaired and not got[22].repaired
    assert repair_trips(once.drop("repaired")).filter("repaired").count() == 0
    log = {(r.trip_id, r.column): (r.old_value, r.new_value) for r in repair_log(raw).collect()}
    assert log[20, "pickup_latitude"] == ("-73.98", "40.75") and {i for i, _ in log} == {1, 2, 3, 20}
    kept = lambda df: {r.trip_id for r in clean_for_duration(df).collect()}
    assert kept(raw) < kept(once.drop("repaired"))

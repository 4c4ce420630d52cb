"""Builders of small yellow trip tables for tests.

All rows built here are made up for the tests.
"""

from pyspark.sql import DataFrame, SparkSession

from cabmeter.sources.tables import YELLOW_SCHEMA

BASE = dict(
    trip_id=1, VendorID=1, tpep_pickup_datetime="2016-02-29 23:50:00",
    tpep_dropoff_datetime="2016-03-01 00:05:30", passenger_count=1, trip_distance=3.1,
    pickup_longitude=-73.98, pickup_latitude=40.75, RatecodeID=1, store_and_fwd_flag="N",
    dropoff_longitude=-73.95, dropoff_latitude=40.78, payment_type=1, fare_amount=14.0,
    extra=0.5, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=0.3,
    total_amount=17.3)


def trip(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def trips_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in YELLOW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], YELLOW_SCHEMA)

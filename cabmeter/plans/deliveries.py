"""Clean trips straight from delivered comma-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators.cleaning import NEW_YORK, Bounds, as_numbers, clean_for_duration
from cabmeter.sources.tables import read_trips_csv

JUDGED = ("passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
          "dropoff_latitude", "total_amount")
"""Columns that the rules compare; text in them that isn't a number fails the rules."""
NUMBERS = ("VendorID", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "payment_type",
           "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount")


def clean_delivered_trips(spark: SparkSession, path: str, bounds: Bounds = NEW_YORK) -> DataFrame:
    """Trips of some comma-separated files that pass the duration flow's rules, as numbers.

    Types are inferred, but times stay text.  Quotes inside quoted values are doubled, and empty
    cells are nulls.  After cleaning, codes, the flag and all money become doubles; text that isn't a
    number becomes null and its row stays.
    """
    trips = as_numbers(read_trips_csv(spark, path, schema=None, infer_schema=True, quote_escape='"'), JUDGED)
    return as_numbers(clean_for_duration(trips, bounds=bounds), NUMBERS).withColumn("trip_id", F.col("trip_id").cast("long"))

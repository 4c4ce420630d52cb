"""Time and speed features of the duration flow.

Adds the parsed times, the pickup text written back, pickup hour and month,
duration in minutes, speed in miles per hour and the weekday name.  Nothing is
filtered; a feature whose inputs are null or unparseable is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.features import duration_minutes, speed_mph, weekday_name
from cabmeter.functions.times import parse_trip_time, time_text

FEATURE_COLUMNS = ("pickup_ts", "dropoff_ts", "pickup_text", "pickup_hr", "Duration_in_mins",
                   "Speed_mph", "pickup_month", "pickup_day")


def with_times(df: DataFrame, pickup_text: str = "tpep_pickup_datetime",
               dropoff_text: str = "tpep_dropoff_datetime") -> DataFrame:
    """Add the parsed ``pickup_ts`` and ``dropoff_ts``."""
    return df.withColumns({
        "pickup_ts": parse_trip_time(pickup_text),
        "dropoff_ts": parse_trip_time(dropoff_text),
    })


def time_features(df: DataFrame, distance: str = "trip_distance") -> DataFrame:
    """Add the features that follow from ``pickup_ts``, ``dropoff_ts`` and the distance."""
    minutes = duration_minutes("pickup_ts", "dropoff_ts")
    return df.withColumns({
        "pickup_text": time_text("pickup_ts"),
        "pickup_hr": F.hour("pickup_ts"),
        "Duration_in_mins": minutes,
        "Speed_mph": speed_mph(distance, minutes),
        "pickup_month": F.month("pickup_ts"),
        "pickup_day": weekday_name("pickup_ts"),
    })


def enrich_trips(df: DataFrame, pickup_text: str = "tpep_pickup_datetime",
                 dropoff_text: str = "tpep_dropoff_datetime",
                 distance: str = "trip_distance") -> DataFrame:
    """Add the duration flow's features to every row."""
    return time_features(with_times(df, pickup_text, dropoff_text), distance)

"""Turning delivered trip records of either fleet into a typed trip table.

A record enters the trip table when both time texts parse; it keeps every
other column as delivered (nulls and NaN included) and gains ``pickup_month``
(``yyyy-MM``), the table's partition column.  Records with a missing or
unparseable time go to a quarantine with a reason.  Both outputs hold one row
per trip id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.times import month_text, parse_trip_time
from cabmeter.operators.cleaning import YELLOW, TripLayout
from cabmeter.sources.tables import YELLOW_SCHEMA


def trip_table_schema(source: T.StructType, layout: TripLayout = YELLOW) -> T.StructType:
    """The trip table's columns: the source's, with parsed times in place of texts, and the month."""
    times = {layout.pickup_text: "pickup_ts", layout.dropoff_text: "dropoff_ts"}
    return T.StructType([T.StructField(times[f.name], T.TimestampType()) if f.name in times else f
                         for f in source] + [T.StructField("pickup_month", T.StringType())])


TRIP_TABLE_SCHEMA = trip_table_schema(YELLOW_SCHEMA)


def _timed(df: DataFrame, layout: TripLayout) -> DataFrame:
    return df.withColumns({"pickup_ts": parse_trip_time(layout.pickup_text),
                           "dropoff_ts": parse_trip_time(layout.dropoff_text)})


def typed_trips(df: DataFrame, layout: TripLayout = YELLOW) -> DataFrame:
    """Records whose times both parse, in the trip table layout (not deduplicated)."""
    t = _timed(df, layout).filter(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    return t.withColumn("pickup_month", month_text("pickup_ts")).select(
        *trip_table_schema(df.schema, layout).names)


def quarantined(df: DataFrame, layout: TripLayout = YELLOW) -> DataFrame:
    """Records with a missing or unparseable time, with the reason (not deduplicated)."""
    t = _timed(df, layout)
    missing = F.col(layout.pickup_text).isNull() | F.col(layout.dropoff_text).isNull()
    reason = (F.when(missing, F.lit("missing_time"))
              .when(F.col("pickup_ts").isNull(), F.lit("bad_pickup_time"))
              .when(F.col("dropoff_ts").isNull(), F.lit("bad_dropoff_time")))
    return (t.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("trip_id", "reason", layout.pickup_text, layout.dropoff_text))

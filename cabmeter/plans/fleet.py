"""Jobs across both fleets and feed-health checks of the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.functions.times import month_text, parse_trip_time
from cabmeter.operators import cleaning
from cabmeter.operators.dedup import dedup_trips
from cabmeter.operators.zones import with_zones, zone_centres
from cabmeter.plans import sqlparts as q
from cabmeter.sources.tables import (
    GREEN_SCHEMA, YELLOW_SCHEMA, read_green, read_payment_types, read_yellow, read_zones)

# Common trip layout of both fleets, in output order.
FLEET_COLUMNS = ("fleet", "trip_id", "VendorID", "pickup_datetime", "dropoff_datetime",
                 "passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude",
                 "RatecodeID", "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude",
                 "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "trip_type")


OUTER_SPACE = r"^[\s]+|[\s]+$"
"""White space of any kind around a text."""


def to_fleet_layout(df: DataFrame, fleet: str, pickup_text: str, dropoff_text: str) -> DataFrame:
    """Rename a fleet's columns to the common layout, matching columns by name."""
    cols = []
    for c in FLEET_COLUMNS:
        if c == "fleet":
            cols.append(F.lit(fleet).alias("fleet"))
        elif c == "pickup_datetime":
            cols.append(F.col(pickup_text).alias(c))
        elif c == "dropoff_datetime":
            cols.append(F.col(dropoff_text).alias(c))
        elif c == "trip_type" and c not in df.columns:
            cols.append(F.lit(None).cast(T.IntegerType()).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def fleet_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green records in one table with a fleet column (no rows dropped)."""
    yellow = to_fleet_layout(read_yellow(spark, data_dir), "yellow",
                             "tpep_pickup_datetime", "tpep_dropoff_datetime")
    green = to_fleet_layout(read_green(spark, data_dir), "green",
                            "lpep_pickup_datetime", "lpep_dropoff_datetime")
    return yellow.unionByName(green)


_FLEET_SHARED = ", ".join(c for c in FLEET_COLUMNS[1:] if c not in (
    "pickup_datetime", "dropoff_datetime", "trip_type", "VendorID"))
FLEET_UNION_SQL = f"""
SELECT 'yellow' AS fleet, trip_id, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, pickup_longitude,
       pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, CAST(NULL AS INTEGER) AS trip_type
FROM yellow_trips
UNION ALL
SELECT 'green', trip_id, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count,
       trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag,
       dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, trip_type
FROM green_trips"""


def fleet_monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and pickup month: fare-cleaned trips and mean fare, distance and tip."""
    cols = ["trip_id", "fare_amount", "trip_distance", "tip_amount"]
    yellow = read_yellow(spark, data_dir)
    green = read_green(spark, data_dir)
    y = (cleaning.clean_for_fare(yellow)
         .select(*cols, parse_trip_time("tpep_pickup_datetime").alias("pickup_ts"))
         .withColumn("fleet", F.lit("yellow")))
    g = (cleaning.clean_green_for_fare(green)
         .select(*cols, parse_trip_time("lpep_pickup_datetime").alias("pickup_ts"))
         .withColumn("fleet", F.lit("green")))
    both = dedup_trips(y.unionByName(g).filter(F.col("pickup_ts").isNotNull()))
    return both.groupBy("fleet", month_text("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"),
        F.avg("trip_distance").alias("mean_distance"), F.avg("tip_amount").alias("mean_tip"))


FLEET_MONTHLY_COMPARISON_SQL = f"""
WITH y AS (SELECT 'yellow' AS fleet, trip_id, fare_amount, trip_distance, tip_amount,
                  {q.PICKUP_TS} AS pickup_ts FROM {q.CLEAN_FARE}),
g AS (SELECT 'green' AS fleet, trip_id, fare_amount, trip_distance, tip_amount,
             {q.parse_time('lpep_pickup_datetime')} AS pickup_ts FROM green_trips
      WHERE {q.complete(q.GREEN_CHECKED, q.YELLOW_DOUBLES)} AND {q.BOX} AND {q.DISTANCE}
        AND {q.PASSENGERS} AND {q.TOTAL}),
b AS (SELECT * FROM (SELECT * FROM y UNION ALL SELECT * FROM g) WHERE pickup_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trip_id) = 1)
SELECT fleet, strftime(pickup_ts, '%Y-%m') AS month, count(*) AS trips,
       avg(fare_amount) AS mean_fare, avg(trip_distance) AS mean_distance, avg(tip_amount) AS mean_tip
FROM b GROUP BY ALL"""

# ---------------------------------------------------------------- feed health


def amount_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose total differs by more than half a cent from the sum of its parts."""
    money = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "total_amount"]
    df = read_yellow(spark, data_dir).select("trip_id", *money)
    df = df.filter(cleaning.all_of(F.col(c).isNotNull() for c in money))
    parts = (F.col("fare_amount") + F.col("extra") + F.col("mta_tax") + F.col("tip_amount")
             + F.col("tolls_amount") + F.col("improvement_surcharge"))
    out = df.select("trip_id", "total_amount", parts.alias("parts_sum"))
    out = out.withColumn("difference", F.col("total_amount") - F.col("parts_sum"))
    return dedup_trips(out.filter(F.abs(F.col("difference")) > F.lit(0.005)))


AMOUNT_CONSISTENCY_CHECK_SQL = """
SELECT trip_id, total_amount, parts_sum, total_amount - parts_sum AS difference
FROM (SELECT DISTINCT trip_id, total_amount,
             fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
               AS parts_sum
      FROM yellow_trips
      WHERE fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL
        AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL
        AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL) t
WHERE abs(total_amount - parts_sum) > 0.005"""

SPAN_START, SPAN_END = "2016-01-01 00:00:00", "2016-07-01 00:00:00"


def out_of_span_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose parsed pickup lies outside the reporting half-year, per month."""
    t = read_yellow(spark, data_dir).select(
        "trip_id", parse_trip_time("tpep_pickup_datetime").alias("pickup_ts"))
    outside = t.filter((F.col("pickup_ts") < F.lit(SPAN_START).cast("timestamp"))
                       | (F.col("pickup_ts") >= F.lit(SPAN_END).cast("timestamp")))
    return dedup_trips(outside).groupBy(month_text("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("pickup_ts").alias("earliest"),
        F.max("pickup_ts").alias("latest"))


OUT_OF_SPAN_TRIPS_SQL = f"""
SELECT strftime(pickup_ts, '%Y-%m') AS month, count(*) AS trips, min(pickup_ts) AS earliest,
       max(pickup_ts) AS latest
FROM (SELECT DISTINCT trip_id, {q.PICKUP_TS} AS pickup_ts FROM yellow_trips) t
WHERE pickup_ts < TIMESTAMP '{SPAN_START}' OR pickup_ts >= TIMESTAMP '{SPAN_END}'
GROUP BY ALL"""


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: trips, share stored and forwarded, share with a missing or bad time."""
    stored = F.coalesce(F.upper(F.regexp_replace("store_and_fwd_flag", OUTER_SPACE, "")) == F.lit("Y"), F.lit(False))
    bad = ~F.coalesce(cleaning.times_rule(), F.lit(False))
    t = dedup_trips(read_yellow(spark, data_dir).select(
        "trip_id", "VendorID", stored.cast("double").alias("stored"),
        bad.cast("double").alias("bad")))
    return t.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("stored").alias("stored_share"),
        F.avg("bad").alias("bad_time_share"))


VENDOR_SUMMARY_SQL = f"""
SELECT VendorID, count(*) AS trips,
       avg(CASE WHEN upper(regexp_replace(store_and_fwd_flag, '{OUTER_SPACE}', '', 'g')) = 'Y' THEN 1.0 ELSE 0.0 END) AS stored_share,
       avg(CASE WHEN coalesce({q.TIMES}, false) THEN 0.0 ELSE 1.0 END) AS bad_time_share
FROM {q.one_per_trip('yellow_trips')} GROUP BY ALL"""


def monthly_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and money totals per payment type, with names, over parseable trips."""
    t = read_yellow(spark, data_dir).select(
        "trip_id", "payment_type", "fare_amount", "tip_amount", "total_amount",
        parse_trip_time("tpep_pickup_datetime").alias("pickup_ts"))
    t = dedup_trips(t.filter(F.col("pickup_ts").isNotNull()))
    agg = t.groupBy(month_text("pickup_ts").alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"), F.sum("total_amount").alias("amount_total"))
    names = read_payment_types(spark, data_dir).withColumnRenamed("payment_type", "__code")
    return (agg.join(names, agg["payment_type"] == names["__code"], "left")
            .select("month", "payment_type", "payment_name", "trips", "fare_total", "tip_total",
                    "amount_total"))


MONTHLY_REVENUE_BY_PAYMENT_SQL = f"""
SELECT strftime(pickup_ts, '%Y-%m') AS month, t.payment_type, p.payment_name, count(*) AS trips,
       sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total,
       sum(total_amount) AS amount_total
FROM (SELECT *, {q.PICKUP_TS} AS pickup_ts FROM {q.one_per_trip('yellow_trips')}) t
LEFT JOIN payment_types p ON p.payment_type = t.payment_type
WHERE pickup_ts IS NOT NULL GROUP BY ALL"""


QUALITY_CHUNK = 10


def _chunk_measures(df: DataFrame, fields) -> dict:
    """Counts and ranges of a few columns in one narrow aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}:nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.regexp_replace(c, OUTER_SPACE, "") == F.lit("")).alias(f"{f.name}:blanks"))
            continue
        d = c.cast("double")
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        finite = F.when(~F.isnan(d), d) if floating else d
        aggs += [(F.count_if(F.isnan(d)) if floating else F.lit(0)).alias(f"{f.name}:nans"),
                 F.count_if(d == 0).alias(f"{f.name}:zeros"),
                 F.count_if(d < 0).alias(f"{f.name}:negatives"),
                 F.min(finite).alias(f"{f.name}:min"), F.max(finite).alias(f"{f.name}:max")]
    return df.agg(*aggs).first().asDict()


def _quality_rows(df: DataFrame, table: str) -> list[tuple]:
    """Profile every column of one table; one row per column.

    Counts and ranges are aggregated a few columns at a time: narrow
    aggregations compile to compact code, while one aggregation over every
    column generates a method too large for the JIT.  Distinct values are
    counted by unpivoting to (column, value) pairs, removing repeats (partial
    aggregation drops most before the shuffle) and counting pairs per column.
    The result has one row per column, so it is assembled on the driver.
    """
    fields = df.schema.fields
    measures: dict = {}
    for k in range(0, len(fields), QUALITY_CHUNK):
        measures.update(_chunk_measures(df, fields[k:k + QUALITY_CHUNK]))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 (F.col(f.name).cast("double") if not isinstance(f.dataType, T.StringType)
                  else F.lit(None).cast("double")).alias("d"),
                 (F.col(f.name) if isinstance(f.dataType, T.StringType)
                  else F.lit(None).cast("string")).alias("s"))
        for f in fields])).alias("__p")).select("__p.*")
    distinct = dict(pairs.filter(F.col("d").isNotNull() | F.col("s").isNotNull())
                    .select("column_name", "d", "s").distinct()
                    .groupBy("column_name").count().collect())
    rows = []
    for f in fields:
        text = isinstance(f.dataType, T.StringType)
        get = measures.get
        rows.append((table, f.name, measures["__rows"], get(f"{f.name}:nulls"),
                     None if text else get(f"{f.name}:nans"),
                     None if text else get(f"{f.name}:zeros"),
                     None if text else get(f"{f.name}:negatives"),
                     get(f"{f.name}:blanks") if text else None,
                     None if text else get(f"{f.name}:min"),
                     None if text else get(f"{f.name}:max"),
                     distinct.get(f.name, 0)))
    return rows


QUALITY_SCHEMA = ("table_name string, column_name string, rows bigint, nulls bigint, nans bigint, "
                  "zeros bigint, negatives bigint, blanks bigint, min double, max double, "
                  "distinct_values bigint")


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN, zeros, negatives, blanks, range and distinct values of every column."""
    rows = (_quality_rows(read_yellow(spark, data_dir), "yellow_trips")
            + _quality_rows(read_green(spark, data_dir), "green_trips"))
    return spark.createDataFrame(rows, QUALITY_SCHEMA)


def _quality_sql() -> str:
    parts = []
    for table, schema in (("yellow_trips", YELLOW_SCHEMA), ("green_trips", GREEN_SCHEMA)):
        for f in schema.fields:
            c = f.name
            numeric = not isinstance(f.dataType, T.StringType)
            floating = isinstance(f.dataType, T.DoubleType)
            if numeric:
                nan = f"count(*) FILTER (WHERE {q.is_nan(c)})" if floating else "0"
                fin = f"CASE WHEN NOT {q.is_nan(c)} THEN {c}::DOUBLE END" if floating else f"{c}::DOUBLE"
                m = (f"CAST({nan} AS BIGINT), count(*) FILTER (WHERE {c} = 0), "
                     f"count(*) FILTER (WHERE {c} < 0), NULL::BIGINT, min({fin}), max({fin})")
            else:
                m = ("NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, "
                     f"count(*) FILTER (WHERE regexp_replace({c}, '{OUTER_SPACE}', '', 'g') = ''), NULL::DOUBLE, NULL::DOUBLE")
            parts.append(f"SELECT '{table}', '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL), "
                         f"{m}, count(DISTINCT {c}) FROM {table}")
    head = ("SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") AS t(table_name, column_name, rows, "
            "nulls, nans, zeros, negatives, blanks, min, max, distinct_values)")
    return head


DATA_QUALITY_PROFILE_SQL = _quality_sql()


def fleet_zone_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per pickup and drop-off zone pair, over both fleets together."""
    cols = ["trip_id", "pickup_latitude", "pickup_longitude", "dropoff_latitude",
            "dropoff_longitude", "fare_amount"]
    yellow = cleaning.clean_for_fare(read_yellow(spark, data_dir)).select(*cols)
    green = cleaning.clean_green_for_fare(read_green(spark, data_dir)).select(*cols)
    trips = dedup_trips(yellow).unionByName(dedup_trips(green))
    return with_zones(trips, zone_centres(read_zones(spark, data_dir))).groupBy(
        "pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"),
                                           F.avg("fare_amount").alias("mean_fare"))


_GREEN_FARE_RULES = f"({q.complete(q.GREEN_CHECKED)} AND {q.BOX} AND {q.DISTANCE} AND {q.PASSENGERS} AND {q.TOTAL})"
_PLACES = "pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, fare_amount"
_BOTH_FLEETS = f"""(SELECT {_PLACES} FROM {q.one_per_trip(q.CLEAN_FARE)}
  UNION ALL SELECT {_PLACES} FROM {q.one_per_trip(f'(SELECT * FROM green_trips WHERE {_GREEN_FARE_RULES})')})"""
FLEET_ZONE_OD_MATRIX_SQL = f"""
SELECT pickup_zone, dropoff_zone, count(*) AS trips, avg(fare_amount) AS mean_fare
FROM {q.zoned(_BOTH_FLEETS)} GROUP BY ALL"""

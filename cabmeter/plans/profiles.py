"""Profiles of cleaned yellow trips: the numbers behind distribution, share and trend charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.operators import cleaning, profiles
from cabmeter.operators.enrich import enrich_trips
from cabmeter.operators.quantiles import approx_quantiles, unpivot
from cabmeter.plans import sqlparts as q
from cabmeter.sources.tables import read_yellow

# The fare model's eight columns: the label first, then the seven features.
FARE_COLUMNS = ("fare_amount", "passenger_count", "trip_distance", "pickup_longitude",
                "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "tip_amount")
# Columns charted as distributions: duration (duration flow) and seven fare-flow columns.
HISTOGRAM_FARE_COLUMNS = ("fare_amount", "pickup_longitude", "pickup_latitude",
                          "dropoff_longitude", "dropoff_latitude", "trip_distance",
                          "passenger_count")


def fare_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_for_fare(read_yellow(spark, data_dir))


def duration_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-cleaned rows with the duration flow's features."""
    return enrich_trips(cleaning.clean_for_duration(read_yellow(spark, data_dir)))


def _fare_long(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return unpivot(fare_clean(spark, data_dir), columns)


def _chart_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (column_name, value) rows of the eight charted columns."""
    dur = unpivot(duration_clean(spark, data_dir), ["Duration_in_mins"])
    return dur.unionByName(_fare_long(spark, data_dir, HISTOGRAM_FARE_COLUMNS))


_FARE_LONG_SQL = ("(UNPIVOT (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in
                                                   FARE_COLUMNS) +
                  f" FROM {q.CLEAN_FARE}) ON {', '.join(FARE_COLUMNS)} "
                  "INTO NAME column_name VALUE value)")
_CHART_LONG_SQL = ("(SELECT 'Duration_in_mins' AS column_name, Duration_in_mins AS value FROM "
                   f"{q.enriched(q.CLEAN_DURATION)} UNION ALL SELECT column_name, value FROM "
                   f"{_FARE_LONG_SQL} WHERE column_name <> 'tip_amount')")

# ---------------------------------------------------------------- charts


def duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip minutes per pickup weekday with a normal 95% interval."""
    agg = duration_clean(spark, data_dir).groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("Duration_in_mins").alias("mean_minutes"),
        F.stddev_samp("Duration_in_mins").alias("__s"))
    half = F.lit(1.96) * F.col("__s") / F.sqrt(F.col("trips").cast("double"))
    return agg.select("pickup_day", "trips", "mean_minutes",
                      (F.col("mean_minutes") - half).alias("ci_low"),
                      (F.col("mean_minutes") + half).alias("ci_high"))


DURATION_BY_WEEKDAY_SQL = f"""
SELECT pickup_day, count(*) AS trips, avg(Duration_in_mins) AS mean_minutes,
       avg(Duration_in_mins) - 1.96 * stddev_samp(Duration_in_mins) / sqrt(count(*)) AS ci_low,
       avg(Duration_in_mins) + 1.96 * stddev_samp(Duration_in_mins) / sqrt(count(*)) AS ci_high
FROM {q.enriched(q.CLEAN_DURATION)} GROUP BY pickup_day"""


def passenger_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count and the percentage of all kept rows (one decimal)."""
    t = fare_clean(spark, data_dir).groupBy("passenger_count").agg(F.count("*").alias("trips"))
    return passenger_percent(t)


def passenger_percent(counts: DataFrame) -> DataFrame:
    """Add each row's percentage of all trips; multiplying first keeps halves exact."""
    total = F.sum("trips").over(Window.partitionBy())
    return counts.select("passenger_count", "trips",
                         F.round(100.0 * F.col("trips") / total, 1).alias("percent"))


PASSENGER_SHARE_SQL = f"""
SELECT passenger_count, count(*) AS trips,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS percent
FROM {q.CLEAN_FARE} GROUP BY passenger_count"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-cleaned trips per pickup hour."""
    return (duration_clean(spark, data_dir).groupBy("pickup_hr")
            .agg(F.count(F.lit(1)).alias("trips")))


TRIPS_BY_HOUR_SQL = f"""
SELECT pickup_hr, count(*) AS trips FROM {q.enriched(q.CLEAN_DURATION)} GROUP BY pickup_hr"""


def mean_fare_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare-cleaned trips and mean fare per passenger count (refunds included)."""
    return fare_clean(spark, data_dir).groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"))


MEAN_FARE_BY_PASSENGERS_SQL = f"""
SELECT passenger_count, count(*) AS trips, avg(fare_amount) AS mean_fare
FROM {q.CLEAN_FARE} GROUP BY passenger_count"""


def column_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histograms of duration and seven fare-flow columns, empty bins included."""
    return profiles.histogram(_chart_long(spark, data_dir))


COLUMN_HISTOGRAM_SQL = f"""
WITH long AS {_CHART_LONG_SQL},
st AS (SELECT column_name, count(value) AS n, min(value) AS a, max(value) AS b,
              quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
       FROM long GROUP BY column_name),
sp AS (SELECT *, CASE WHEN a = b THEN 1
                      WHEN 2.0 * iqr * pow(n, -1.0 / 3.0) = 0 THEN least(50, floor(sqrt(n)))
                      ELSE least(50, ceil((b - a) / (2.0 * iqr * pow(n, -1.0 / 3.0)))) END AS bins
       FROM st),
sw AS (SELECT *, (b - a) / bins AS w FROM sp),
edges AS (SELECT column_name, CAST(i AS INTEGER) AS bin, a + i * w AS lower, a + (i + 1) * w AS upper,
                 n, w FROM sw, LATERAL range(0, CAST(bins AS BIGINT)) AS r(i)),
cnt AS (SELECT l.column_name,
               CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((l.value - a) / w), bins - 1) END
                    AS INTEGER) AS bin, count(*) AS c
        FROM long l JOIN sw USING (column_name) GROUP BY ALL)
SELECT e.column_name, e.bin, e.lower, e.upper, coalesce(c, 0) AS count,
       CASE WHEN e.w > 0 THEN coalesce(c, 0) / (e.n * e.w) END AS density
FROM edges e LEFT JOIN cnt USING (column_name, bin)"""


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves (200 points) of the eight charted columns."""
    return profiles.kernel_density(_chart_long(spark, data_dir))


KERNEL_DENSITY_SQL = f"""
WITH long AS {_CHART_LONG_SQL},
st AS (SELECT column_name, count(value) AS n, min(value) AS a, max(value) AS b,
              stddev_samp(value) AS s FROM long GROUP BY column_name
       HAVING count(value) >= 2 AND stddev_samp(value) > 0),
sp AS (SELECT *, s * pow(n, -0.2) AS bw FROM st),
grid AS (SELECT column_name, CAST(j AS INTEGER) AS point,
                CASE WHEN j = 199 THEN b + 3 * bw
                     ELSE j * (((b + 3 * bw) - (a - 3 * bw)) / 199) + (a - 3 * bw) END AS x, n, bw
         FROM sp, range(0, 200) AS r(j))
SELECT g.column_name, g.point, g.x,
       sum(exp(-0.5 * ((l.value - g.x) / g.bw) * ((l.value - g.x) / g.bw)))
         / (g.n * g.bw * sqrt(2 * pi())) AS density
FROM grid g JOIN long l USING (column_name) GROUP BY g.column_name, g.point, g.x, g.n, g.bw"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the fare model's eight columns."""
    return profiles.correlation_matrix(fare_clean(spark, data_dir), FARE_COLUMNS)


def _corr_sql() -> str:
    parts = []
    for x in FARE_COLUMNS:
        for y in FARE_COLUMNS:
            varies = f"min({x}) < max({x}) AND min({y}) < max({y})"
            r = "1.0" if x == y else f"greatest(-1.0, least(1.0, corr({x}, {y})))"
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN {varies} THEN {r} END AS r "
                         f"FROM t")
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FARE_COLUMNS)
    return f"WITH t AS (SELECT {cols} FROM {q.CLEAN_FARE})\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts on a 0.5 mile by 1 unit grid: distance with minutes, and with fare."""
    dur = profiles.grid_counts(duration_clean(spark, data_dir), "trip_distance",
                               "Duration_in_mins", 0.5, 1.0)
    fare = profiles.grid_counts(fare_clean(spark, data_dir), "trip_distance", "fare_amount",
                                0.5, 1.0)
    return (dur.select(F.lit("distance_duration").alias("pair"), "*")
            .unionByName(fare.select(F.lit("distance_fare").alias("pair"), "*")))


SCATTER_DENSITY_SQL = f"""
SELECT 'distance_duration' AS pair, CAST(floor(trip_distance / 0.5) AS BIGINT) AS x_cell,
       CAST(floor(Duration_in_mins / 1.0) AS BIGINT) AS y_cell, count(*) AS trips
FROM {q.enriched(q.CLEAN_DURATION)} GROUP BY ALL
UNION ALL
SELECT 'distance_fare', CAST(floor(trip_distance / 0.5) AS BIGINT),
       CAST(floor(fare_amount / 1.0) AS BIGINT), count(*)
FROM {q.CLEAN_FARE} GROUP BY ALL"""


def fare_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of fare on distance over all fare-cleaned rows."""
    return profiles.least_squares_line(fare_clean(spark, data_dir), "trip_distance", "fare_amount")


FARE_DISTANCE_TREND_SQL = f"""
SELECT count(*) AS n,
  CASE WHEN min(trip_distance) < max(trip_distance) THEN regr_slope(fare_amount, trip_distance) END AS slope,
  CASE WHEN min(trip_distance) < max(trip_distance) THEN regr_intercept(fare_amount, trip_distance) END AS intercept,
  CASE WHEN min(trip_distance) < max(trip_distance) AND min(fare_amount) < max(fare_amount)
       THEN corr(fare_amount, trip_distance) * corr(fare_amount, trip_distance) END AS r2
FROM {q.CLEAN_FARE}"""

# ---------------------------------------------------------------- tables


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every fare-cleaned column but trip_id."""
    df = fare_clean(spark, data_dir)
    return profiles.describe_columns(df, [c for c in df.columns if c != "trip_id"])


def _describe_sql() -> str:
    texts = {"tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"}
    parts = []
    for c in q.YELLOW_COLUMNS[1:]:
        if c in texts:
            parts.append(f"SELECT '{c}' AS column_name, count({c}) AS count, NULL::DOUBLE AS mean, "
                         f"NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS max, "
                         f"min({c}) AS min_text, max({c}) AS max_text FROM t")
        else:
            parts.append(f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
                         f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, "
                         f"max({c}::DOUBLE) AS max, NULL::VARCHAR AS min_text, "
                         f"NULL::VARCHAR AS max_text FROM t")
    return f"WITH t AS (SELECT * FROM {q.CLEAN_FARE})\n" + "\nUNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells and NaN values per raw yellow column."""
    return profiles.null_counts(read_yellow(spark, data_dir))


def _null_counts_sql() -> str:
    parts = []
    for c in q.YELLOW_COLUMNS:
        nan = (f"count(*) FILTER (WHERE {q.is_nan(c)})" if c in q.YELLOW_DOUBLES else "0")
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                     f"CAST({nan} AS BIGINT) AS nans FROM yellow_trips")
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()


def quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles with count, mean, deviation and range of the eight fare columns."""
    return profiles.quantile_summary(fare_clean(spark, data_dir), FARE_COLUMNS)


QUARTILE_SUMMARY_SQL = f"""
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM {_FARE_LONG_SQL} GROUP BY column_name"""


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of the eight fare columns, for inputs too large to sort."""
    long = _fare_long(spark, data_dir, FARE_COLUMNS)
    return approx_quantiles(long, "value", (0.25, 0.5, 0.75), ["column_name"],
                            names=["q25", "q50", "q75"]).withColumnRenamed("n", "count")

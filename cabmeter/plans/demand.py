"""Demand, travel-time and zone reports over clean trips.

"Clean trips" are yellow rows kept by the duration rules, one per trip id,
with the duration features and the nearest zone of both trip ends.  Rows are
filtered before deduplication (both commute, since copies are identical), so
only clean rows cross the deduplication shuffle.  Lookup names are joined after
aggregation, when the aggregated side is already small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions.geo import grid_cell
from cabmeter.operators import cleaning
from cabmeter.operators.dedup import dedup_trips
from cabmeter.operators.enrich import enrich_trips, time_features, with_times
from cabmeter.operators.quantiles import approx_quantiles, exact_quantiles
from cabmeter.operators.zones import assignment_cost, with_zones, zone_centres
from cabmeter.plans import sqlparts as q
from cabmeter.session import run_path
from cabmeter.sources.sinks import write_table
from cabmeter.sources.tables import read_rate_codes, read_yellow, read_zones, table_path


def clean_trips(spark: SparkSession, data_dir: str, zones: bool = True) -> DataFrame:
    """Duration-clean yellow trips, one per trip id, with features (and zones).

    Times are parsed before deduplication and the raw time texts dropped, so
    the deduplication carries fixed-width values only and runs as a hash
    aggregation; the other features are derived after it, from the parsed times.
    """
    clean = cleaning.clean_for_duration(read_yellow(spark, data_dir))
    timed = with_times(clean).drop("tpep_pickup_datetime", "tpep_dropoff_datetime")
    trips = time_features(dedup_trips(timed))
    if zones:
        trips = with_zones(trips, zone_centres(read_zones(spark, data_dir)))
    return trips


def clean_rows_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-clean yellow rows, copies kept, with the zone of both trip ends."""
    clean = cleaning.clean_for_duration(read_yellow(spark, data_dir))
    return with_zones(clean, zone_centres(read_zones(spark, data_dir)))


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips, revenue, mean fare, minutes and distance, and card share."""
    t = clean_trips(spark, data_dir, zones=False)
    return t.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.avg("fare_amount").alias("mean_fare"), F.avg("Duration_in_mins").alias("mean_minutes"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg((F.col("payment_type") == 1).cast("double")).alias("card_share"))


DAILY_TRIP_SUMMARY_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS revenue,
       avg(fare_amount) AS mean_fare, avg(Duration_in_mins) AS mean_minutes,
       avg(trip_distance) AS mean_distance,
       avg(CASE WHEN payment_type = 1 THEN 1.0 ELSE 0.0 END) AS card_share
FROM {q.CLEAN_TRIPS} GROUP BY ALL"""


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and revenue per zone, date and hour."""
    t = clean_trips(spark, data_dir)
    return t.groupBy("pickup_zone", F.to_date("pickup_ts").alias("pickup_date"), "pickup_hr").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))


HOURLY_ZONE_DEMAND_SQL = f"""
SELECT pickup_zone, CAST(pickup_ts AS DATE) AS pickup_date, pickup_hr, count(*) AS trips,
       sum(total_amount) AS revenue
FROM {q.CLEAN_TRIPS} GROUP BY ALL"""


def weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean minutes per weekday and pickup hour."""
    t = clean_trips(spark, data_dir, zones=False)
    return t.groupBy("pickup_day", "pickup_hr").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("Duration_in_mins").alias("mean_minutes"))


WEEKDAY_HOUR_COUNTS_SQL = f"""
SELECT pickup_day, pickup_hr, count(*) AS trips, avg(Duration_in_mins) AS mean_minutes
FROM {q.CLEAN_TRIPS} GROUP BY ALL"""


def rate_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, share, mean fare and distance per rate code, with rate names."""
    t = clean_trips(spark, data_dir, zones=False)
    agg = t.groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"),
        F.avg("trip_distance").alias("mean_distance"))
    agg = agg.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))
    names = read_rate_codes(spark, data_dir)
    return (agg.join(names, agg["RatecodeID"] == names["ratecode_id"], "left")
            .select("RatecodeID", "rate_name", "trips", "share", "mean_fare", "mean_distance"))


RATE_CODE_SUMMARY_SQL = f"""
SELECT a.RatecodeID, r.rate_name, a.trips, a.trips / sum(a.trips) OVER () AS share,
       a.mean_fare, a.mean_distance
FROM (SELECT RatecodeID, count(*) AS trips, avg(fare_amount) AS mean_fare,
             avg(trip_distance) AS mean_distance FROM {q.CLEAN_TRIPS} GROUP BY ALL) a
LEFT JOIN rate_codes r ON a.RatecodeID = r.ratecode_id"""


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip percentage of card-paid, positive-fare trips per pickup hour."""
    t = clean_trips(spark, data_dir, zones=False)
    card = t.filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return card.groupBy("pickup_hr").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.lit(100.0) * F.col("tip_amount") / F.col("fare_amount")).alias("mean_tip_pct"))


TIP_RATE_BY_HOUR_SQL = f"""
SELECT pickup_hr, count(*) AS trips, avg(100.0 * tip_amount / fare_amount) AS mean_tip_pct
FROM {q.CLEAN_TRIPS} WHERE payment_type = 1 AND fare_amount > 0 GROUP BY ALL"""


def speed_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean and exact median speed per weekday and pickup hour."""
    t = clean_trips(spark, data_dir, zones=False).select("pickup_day", "pickup_hr", "Speed_mph")
    keys = ["pickup_day", "pickup_hr"]
    means = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"),
                                 F.avg("Speed_mph").alias("mean_speed"))
    medians = exact_quantiles(t, "Speed_mph", [0.5], keys, names=["median_speed"])
    return (means.join(medians.drop("n"), keys, "left")
            .select(*keys, "trips", "mean_speed", "median_speed"))


SPEED_BY_HOUR_WEEKDAY_SQL = f"""
SELECT pickup_day, pickup_hr, count(*) AS trips, avg(Speed_mph) AS mean_speed,
       quantile_cont(Speed_mph, 0.5) AS median_speed
FROM {q.CLEAN_TRIPS} GROUP BY ALL"""


def fare_per_mile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered fare per mile of standard-rate clean trips by pickup zone."""
    t = clean_trips(spark, data_dir).filter(F.col("RatecodeID") == 1)
    return t.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile"))


FARE_PER_MILE_BY_ZONE_SQL = f"""
SELECT pickup_zone, count(*) AS trips, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM {q.CLEAN_TRIPS} WHERE RatecodeID = 1 GROUP BY ALL"""


def pickup_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and mean fare per 0.005-degree pickup cell."""
    clean = cleaning.clean_for_duration(read_yellow(spark, data_dir))
    t = dedup_trips(clean.select("trip_id", "pickup_latitude", "pickup_longitude", "fare_amount"))
    return t.groupBy(grid_cell("pickup_latitude", 0.005).alias("lat_cell"),
                     grid_cell("pickup_longitude", 0.005).alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"))


PICKUP_HEATMAP_SQL = f"""
SELECT CAST(floor(pickup_latitude / 0.005) AS BIGINT) AS lat_cell,
       CAST(floor(pickup_longitude / 0.005) AS BIGINT) AS lon_cell,
       count(*) AS trips, avg(fare_amount) AS mean_fare
FROM {q.one_per_trip(q.CLEAN_DURATION)} GROUP BY ALL"""


def zone_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare, minutes and distance per pickup and drop-off zone pair."""
    t = clean_trips(spark, data_dir)
    return t.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"),
        F.avg("Duration_in_mins").alias("mean_minutes"),
        F.avg("trip_distance").alias("mean_distance"))


ZONE_OD_MATRIX_SQL = f"""
SELECT pickup_zone, dropoff_zone, count(*) AS trips, avg(fare_amount) AS mean_fare,
       avg(Duration_in_mins) AS mean_minutes, avg(trip_distance) AS mean_distance
FROM {q.CLEAN_TRIPS} GROUP BY ALL"""


def top_routes(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n busiest zone-to-zone routes, ranked, with zone names."""
    t = clean_trips(spark, data_dir)
    pairs = t.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()]
    top = pairs.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    zones = read_zones(spark, data_dir).select("zone_id", "zone_name")
    pu = zones.select(F.col("zone_id").alias("pickup_zone"), F.col("zone_name").alias("pickup_name"))
    do = zones.select(F.col("zone_id").alias("dropoff_zone"),
                      F.col("zone_name").alias("dropoff_name"))
    return (ranked.join(pu, "pickup_zone", "left").join(do, "dropoff_zone", "left")
            .select("rank", "pickup_zone", "pickup_name", "dropoff_zone", "dropoff_name", "trips")
            .orderBy("rank"))


TOP_ROUTES_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, pickup_zone, pz.zone_name AS pickup_name, dropoff_zone,
       dz.zone_name AS dropoff_name, trips
FROM (SELECT pickup_zone, dropoff_zone, trips,
             row_number() OVER (ORDER BY trips DESC, pickup_zone, dropoff_zone) AS rank
      FROM (SELECT pickup_zone, dropoff_zone, count(*) AS trips FROM {q.CLEAN_TRIPS}
            GROUP BY pickup_zone, dropoff_zone) c) r
LEFT JOIN taxi_zones pz ON pz.zone_id = r.pickup_zone
LEFT JOIN taxi_zones dz ON dz.zone_id = r.dropoff_zone
WHERE rank <= 20"""


def zone_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th-percentile minutes per zone pair."""
    t = clean_trips(spark, data_dir).select("pickup_zone", "dropoff_zone", "Duration_in_mins")
    qs = exact_quantiles(t, "Duration_in_mins", [0.5, 0.9], ["pickup_zone", "dropoff_zone"],
                         names=["median_minutes", "p90_minutes"])
    return qs.select("pickup_zone", "dropoff_zone", F.col("n").alias("trips"),
                     "median_minutes", "p90_minutes")


ZONE_TRAVEL_TIME_SQL = f"""
SELECT pickup_zone, dropoff_zone, count(*) AS trips,
       quantile_cont(Duration_in_mins, 0.5) AS median_minutes,
       quantile_cont(Duration_in_mins, 0.9) AS p90_minutes
FROM {q.CLEAN_TRIPS} GROUP BY ALL"""


def approx_zone_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th-percentile minutes per zone pair (one pass)."""
    t = clean_trips(spark, data_dir)
    qs = approx_quantiles(t, "Duration_in_mins", [0.5, 0.9], ["pickup_zone", "dropoff_zone"],
                          names=["median_minutes", "p90_minutes"])
    return qs.select("pickup_zone", "dropoff_zone", F.col("n").alias("trips"),
                     "median_minutes", "p90_minutes")


def approx_distinct_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and the sketched number of distinct 0.001-degree pickup cells per zone."""
    t = clean_trips(spark, data_dir)
    cell = F.struct(grid_cell("pickup_latitude", 0.001), grid_cell("pickup_longitude", 0.001))
    return t.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(cell, 0.01).alias("distinct_cells"))


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: kept rows and the mean and extent of the pickup coordinates."""
    t = clean_rows_with_zones(spark, data_dir)
    return t.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("pickup_latitude").alias("mean_lat"), F.avg("pickup_longitude").alias("mean_lon"),
        F.min("pickup_latitude").alias("min_lat"), F.max("pickup_latitude").alias("max_lat"),
        F.min("pickup_longitude").alias("min_lon"), F.max("pickup_longitude").alias("max_lon"))


CLUSTER_MAP_SQL = f"""
SELECT pickup_zone, count(*) AS trips, avg(pickup_latitude) AS mean_lat,
       avg(pickup_longitude) AS mean_lon, min(pickup_latitude) AS min_lat,
       max(pickup_latitude) AS max_lat, min(pickup_longitude) AS min_lon,
       max(pickup_longitude) AS max_lon
FROM {q.zoned(q.CLEAN_DURATION)} GROUP BY ALL"""


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed squared degree distance of kept drop-offs to their nearest zone centre."""
    clean = cleaning.clean_for_duration(read_yellow(spark, data_dir))
    return assignment_cost(clean, zone_centres(read_zones(spark, data_dir)))


CLUSTER_COST_SQL = f"""
SELECT count(*) AS points, sum(d) AS cost, sum(d) / count(*) AS mean_cost
FROM (SELECT (SELECT min((c.dropoff_latitude - z.centre_lat) * (c.dropoff_latitude - z.centre_lat)
                       + (c.dropoff_longitude - z.centre_lon) * (c.dropoff_longitude - z.centre_lon))
              FROM taxi_zones z) AS d
      FROM {q.CLEAN_DURATION} AS c) t"""


FEATURE_TABLE_COLUMNS = (
    "trip_id", "pickup_ts", "dropoff_ts", "pickup_hr", "Duration_in_mins", "Speed_mph",
    "pickup_month", "pickup_day", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
    "total_amount", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "pickup_zone", "dropoff_zone")


def duration_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the duration feature table, partitioned by pickup month, and return it.

    One row per duration-clean row (copies kept) with the time, speed and
    weekday features and the nearest zone of both trip ends.  Each run writes
    a new table.
    """
    table = with_zones(enrich_trips(cleaning.clean_for_duration(read_yellow(spark, data_dir))),
                       zone_centres(read_zones(spark, data_dir))).select(*FEATURE_TABLE_COLUMNS)
    path = run_path(spark, "duration-features", table_path(data_dir, "yellow_trips"))
    write_table(table, path, ["pickup_month"])
    return spark.read.schema(table.schema).parquet(path).select(*FEATURE_TABLE_COLUMNS)


DURATION_FEATURE_TABLE_SQL = f"""
SELECT trip_id, CAST(pickup_ts AS TIMESTAMP) AS pickup_ts, CAST(dropoff_ts AS TIMESTAMP) AS dropoff_ts,
       pickup_hr, Duration_in_mins, Speed_mph, pickup_month, pickup_day, passenger_count,
       trip_distance, fare_amount, tip_amount, total_amount, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, pickup_zone, dropoff_zone
FROM {q.zoned(q.enriched(q.CLEAN_DURATION))}"""


def duration_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median trip minutes per pickup zone and hour of day, for dispatchers."""
    t = clean_trips(spark, data_dir).select("pickup_zone", "pickup_hr", "Duration_in_mins")
    medians = exact_quantiles(t, "Duration_in_mins", [0.5], ["pickup_zone", "pickup_hr"],
                              names=["median_minutes"])
    return medians.select("pickup_zone", "pickup_hr", F.col("n").alias("trips"), "median_minutes")


DURATION_BY_ZONE_HOUR_SQL = f"""
SELECT pickup_zone, pickup_hr, count(*) AS trips,
       quantile_cont(Duration_in_mins, 0.5) AS median_minutes
FROM {q.CLEAN_TRIPS} GROUP BY ALL"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare lies far outside the usual range of their route and rate code.

    The range reaches 1.5 interquartile ranges beyond the quartiles; a fare within
    0.0001 of a bound is not reported.
    """
    route = ["pickup_zone", "dropoff_zone", "RatecodeID"]
    t = clean_trips(spark, data_dir).select("trip_id", *route, "fare_amount")
    usual = exact_quantiles(t, "fare_amount", [0.25, 0.75], route, names=["q1", "q3"])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    bounds = usual.select(*route, (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    far = (F.col("fare_amount") < F.col("low") - 0.0001) | (F.col("fare_amount") > F.col("high") + 0.0001)
    return t.join(bounds, route).filter(far).select("trip_id", *route, "fare_amount", "low", "high")


ROUTE_FARE_OUTLIERS_SQL = f"""
SELECT trip_id, pickup_zone, dropoff_zone, RatecodeID, fare_amount, low, high
FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
      FROM (SELECT *, quantile_cont(fare_amount, 0.25) OVER route AS q1,
                   quantile_cont(fare_amount, 0.75) OVER route AS q3
            FROM {q.CLEAN_TRIPS}
            WINDOW route AS (PARTITION BY pickup_zone, dropoff_zone, RatecodeID)) a) b
WHERE fare_amount < low - 0.0001 OR fare_amount > high + 0.0001"""


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cabs per clock hour: the peak at any moment, and the minutes in total.

    A trip counts from its pickup up to, but not at, its drop-off.  Each trip is cut
    at the full hours it spans.  The pieces of an hour are then summed per second, so
    an hour has at most 3,600 changes to run through, however many trips it has.
    """
    t = clean_trips(spark, data_dir, zones=False).select(
        F.unix_timestamp("pickup_ts").alias("start"), F.unix_timestamp("dropoff_ts").alias("end"))
    first_hour = F.col("start") - F.pmod("start", F.lit(3600))
    pieces = t.select("start", "end", F.explode(
        F.sequence(first_hour, F.col("end") - 1, F.lit(3600).cast("long"))).alias("hour")).select(
        "hour", F.greatest("start", "hour").alias("start"),
        F.least("end", F.col("hour") + 3600).alias("end"))
    changes = pieces.select("hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("cabs"), (F.col("end") - F.col("start")).alias("seconds")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("cabs"), F.lit(0).cast("long").alias("seconds")),
    )).alias("c")).groupBy("hour", "c.at").agg(F.sum("c.cabs").alias("cabs"), F.sum("c.seconds").alias("seconds"))
    running = F.sum("cabs").over(Window.partitionBy("hour").orderBy("at"))
    return changes.withColumn("under_way", running).groupBy("hour").agg(
        F.max("under_way").alias("peak_trips"), (F.sum("seconds") / 60.0).alias("occupied_minutes")).select(
        F.timestamp_seconds("hour").alias("hour_start"), "peak_trips", "occupied_minutes")


TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT CAST(epoch(pickup_ts) AS BIGINT) AS s, CAST(epoch(dropoff_ts) AS BIGINT) AS e
               FROM {q.enriched(q.one_per_trip(q.CLEAN_DURATION))}),
pieces AS (SELECT h, greatest(s, h) AS s, least(e, h + 3600) AS e
           FROM (SELECT s, e, unnest(range(s - s % 3600, e, 3600)) AS h FROM trips) x),
moments AS (SELECT h, moment, sum(sum(d)) OVER (PARTITION BY h ORDER BY moment) AS n
            FROM (SELECT h, s AS moment, 1 AS d FROM pieces UNION ALL SELECT h, e, -1 FROM pieces) y
            GROUP BY h, moment)
SELECT make_timestamp(p.h * 1000000) AS hour_start, m.peak AS peak_trips, p.minutes AS occupied_minutes
FROM (SELECT h, sum(e - s) / 60.0 AS minutes FROM pieces GROUP BY h) p
JOIN (SELECT h, CAST(max(n) AS BIGINT) AS peak FROM moments GROUP BY h) m ON m.h = p.h"""

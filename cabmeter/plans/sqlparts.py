"""Fragments of the DuckDB SQL texts that state what the jobs return.

The texts run over the raw tables registered as views under their own names
(yellow_trips, green_trips, taxi_zones, rate_codes, payment_types).
"""

YELLOW_COLUMNS = (
    "trip_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "RatecodeID", "store_and_fwd_flag",
    "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount")
YELLOW_DOUBLES = (
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount")
GREEN_CHECKED = (
    "trip_id", "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "payment_type")


def parse_time(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)")


def is_nan(x: str) -> str:
    """NaN test; written without isnan, which misjudges some NaN bit patterns."""
    return f"(NOT (isfinite({x}) OR isinf({x})))"


def complete(columns=YELLOW_COLUMNS, doubles=YELLOW_DOUBLES) -> str:
    parts = [f"{c} IS NOT NULL" for c in columns]
    parts += [f"NOT {is_nan(c)}" for c in doubles if c in columns]
    return "(" + " AND ".join(parts) + ")"


BOX = ("(CAST(CAST(pickup_latitude AS FLOAT) AS DOUBLE) >= CAST(40.53 AS DOUBLE)"
       " AND CAST(CAST(pickup_latitude AS FLOAT) AS DOUBLE) <= CAST(40.88 AS DOUBLE)"
       " AND CAST(CAST(pickup_longitude AS FLOAT) AS DOUBLE) >= CAST(-74.09 AS DOUBLE)"
       " AND CAST(CAST(pickup_longitude AS FLOAT) AS DOUBLE) <= CAST(-73.72 AS DOUBLE))")
DISTANCE = "(trip_distance >= 0.25 AND trip_distance < 31)"
NARROWED_DISTANCE = ("(CAST(CAST(trip_distance AS FLOAT) AS DOUBLE) >= 0.25"
                     " AND CAST(CAST(trip_distance AS FLOAT) AS DOUBLE) < 31)")
PASSENGERS = "(passenger_count >= 1 AND passenger_count <= 6)"
TOTAL = "(total_amount > 2.5 AND total_amount < 500)"
PICKUP_TS = parse_time("tpep_pickup_datetime")
DROPOFF_TS = parse_time("tpep_dropoff_datetime")
TIMES = f"({PICKUP_TS} IS NOT NULL AND {DROPOFF_TS} IS NOT NULL)"
SPEED = f"({DROPOFF_TS} > {PICKUP_TS})"

FARE_RULES = f"({complete()} AND {BOX} AND {DISTANCE} AND {PASSENGERS} AND {TOTAL})"
DURATION_RULES = f"({complete()} AND {BOX} AND {NARROWED_DISTANCE} AND {PASSENGERS} AND {TOTAL} AND {TIMES} AND {SPEED})"

CLEAN_FARE = f"(SELECT * FROM yellow_trips WHERE {FARE_RULES})"
CLEAN_DURATION = f"(SELECT * FROM yellow_trips WHERE coalesce({DURATION_RULES}, false))"


def enriched(source: str) -> str:
    """Rows of ``source`` with the duration flow's features (parsed times first)."""
    return f"""(
  SELECT *, hour(pickup_ts) AS pickup_hr, month(pickup_ts) AS pickup_month,
         dayname(pickup_ts) AS pickup_day,
         (epoch(dropoff_ts) - epoch(pickup_ts)) / 60.0 AS Duration_in_mins,
         CASE WHEN epoch(dropoff_ts) = epoch(pickup_ts) THEN NULL
              ELSE trip_distance / (((epoch(dropoff_ts) - epoch(pickup_ts)) / 60.0) / 60.0) END
           AS Speed_mph
  FROM (SELECT *, {PICKUP_TS} AS pickup_ts, {DROPOFF_TS} AS dropoff_ts FROM {source}) AS t_)"""


def one_per_trip(source: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY trip_id) = 1)"


def nearest_zone(lat: str, lon: str) -> str:
    """Nearest zone id by squared degree distance, ties to the smaller id."""
    return f"""(SELECT arg_min(z.zone_id, (
        (({lat}) - z.centre_lat) * (({lat}) - z.centre_lat)
        + (({lon}) - z.centre_lon) * (({lon}) - z.centre_lon), z.zone_id))
      FROM taxi_zones z
      WHERE {lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT {is_nan(lat)} AND NOT {is_nan(lon)})"""


def zoned(source: str) -> str:
    return f"""(SELECT *, {nearest_zone('s_.pickup_latitude', 's_.pickup_longitude')} AS pickup_zone,
        {nearest_zone('s_.dropoff_latitude', 's_.dropoff_longitude')} AS dropoff_zone
      FROM {source} AS s_)"""


# Clean duration trips, one per trip id, with features and zones.
CLEAN_TRIPS = zoned(enriched(one_per_trip(CLEAN_DURATION)))


TRIP_TABLE_SQL = f"""
SELECT trip_id, VendorID, CAST(pickup_ts AS TIMESTAMP) AS pickup_ts,
       CAST(dropoff_ts AS TIMESTAMP) AS dropoff_ts, passenger_count, trip_distance,
       pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
       dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, strftime(pickup_ts, '%Y-%m') AS pickup_month
FROM (SELECT *, {PICKUP_TS} AS pickup_ts, {DROPOFF_TS} AS dropoff_ts
      FROM {one_per_trip('yellow_trips')}) t
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"""

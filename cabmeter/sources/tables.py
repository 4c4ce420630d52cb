"""Declared schemas and readers for the trip tables.

Trip tables are read with a declared schema instead of inferring one, which
saves a pass over the input and keeps types stable when a file holds odd rows.
Times stay text here; parsing is a feature step (``cabmeter.functions.times``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabmeter.session import use_utc

_I, _D, _S, _L = T.IntegerType(), T.DoubleType(), T.StringType(), T.LongType()

# Yellow trip records in delivery order; trip_id is the dispatch trip number.
YELLOW_SCHEMA = T.StructType([
    T.StructField("trip_id", _L), T.StructField("VendorID", _I),
    T.StructField("tpep_pickup_datetime", _S), T.StructField("tpep_dropoff_datetime", _S),
    T.StructField("passenger_count", _I), T.StructField("trip_distance", _D),
    T.StructField("pickup_longitude", _D), T.StructField("pickup_latitude", _D),
    T.StructField("RatecodeID", _I), T.StructField("store_and_fwd_flag", _S),
    T.StructField("dropoff_longitude", _D), T.StructField("dropoff_latitude", _D),
    T.StructField("payment_type", _I), T.StructField("fare_amount", _D),
    T.StructField("extra", _D), T.StructField("mta_tax", _D),
    T.StructField("tip_amount", _D), T.StructField("tolls_amount", _D),
    T.StructField("improvement_surcharge", _D), T.StructField("total_amount", _D),
])

# Green trip records: same meanings, another column order, plus e-hail fee and trip type.
GREEN_SCHEMA = T.StructType([
    T.StructField("trip_id", _L), T.StructField("VendorID", _I),
    T.StructField("lpep_pickup_datetime", _S), T.StructField("lpep_dropoff_datetime", _S),
    T.StructField("store_and_fwd_flag", _S), T.StructField("RatecodeID", _I),
    T.StructField("pickup_longitude", _D), T.StructField("pickup_latitude", _D),
    T.StructField("dropoff_longitude", _D), T.StructField("dropoff_latitude", _D),
    T.StructField("passenger_count", _I), T.StructField("trip_distance", _D),
    T.StructField("fare_amount", _D), T.StructField("extra", _D),
    T.StructField("mta_tax", _D), T.StructField("tip_amount", _D),
    T.StructField("tolls_amount", _D), T.StructField("ehail_fee", _D),
    T.StructField("improvement_surcharge", _D), T.StructField("total_amount", _D),
    T.StructField("payment_type", _I), T.StructField("trip_type", _I),
])

ZONES_SCHEMA = T.StructType([
    T.StructField("zone_id", _I), T.StructField("zone_name", _S),
    T.StructField("borough", _S), T.StructField("centre_lat", _D),
    T.StructField("centre_lon", _D),
])

RATE_CODES_SCHEMA = T.StructType([
    T.StructField("ratecode_id", _I), T.StructField("rate_name", _S)])

PAYMENT_TYPES_SCHEMA = T.StructType([
    T.StructField("payment_type", _I), T.StructField("payment_name", _S)])

SCHEMAS = {
    "yellow_trips": YELLOW_SCHEMA,
    "green_trips": GREEN_SCHEMA,
    "taxi_zones": ZONES_SCHEMA,
    "rate_codes": RATE_CODES_SCHEMA,
    "payment_types": PAYMENT_TYPES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips")


def read_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def read_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_codes")


def read_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_types")


def read_trips_csv(spark: SparkSession, path: str, schema: T.StructType | None = YELLOW_SCHEMA,
                   infer_schema: bool = False, null_value: str | None = None,
                   quote_escape: str = "\\") -> DataFrame:
    """Read delivered comma-separated trip files: one file, a folder or a glob.

    The header row names the columns.  With ``schema`` the types are declared;
    ``infer_schema=True`` (and ``schema=None``) infers them instead at the cost
    of an extra pass over the files.  Times stay text either way, so that the
    cleaning rules judge them as delivered.  Empty fields are nulls unless
    ``null_value`` names another null marker, in which case quoted empty texts
    stay empty texts.  White space around values is kept.  ``quote_escape`` is what
    marks a quote inside a quoted value: a backslash, or another quote.
    """
    use_utc(spark)
    reader = (spark.read.option("header", True).option("sep", ",").option("mode", "PERMISSIVE").option("escape", quote_escape)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is None or infer_schema:
        times = (T.DateType, T.TimestampType, T.TimestampNTZType)
        inferred = reader.option("inferSchema", True).csv(path).schema
        schema = T.StructType([T.StructField(f.name, _S if isinstance(f.dataType, times) else f.dataType)
                               for f in inferred])
    return reader.schema(schema).csv(path)


def register_trips_view(df: DataFrame, name: str = "yellow_taxi") -> DataFrame:
    """Register raw trips as a session view and return ``SELECT *`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM `{name}`")

"""Quotes before the ride, and tests of fare models on later months and other fleets."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.hashing import seeded_uniform
from cabmeter.functions.times import month_text, parse_trip_time
from cabmeter.operators import cleaning
from cabmeter.operators.dedup import dedup_trips
from cabmeter.operators.enrich import enrich_trips
from cabmeter.operators.metrics import regression_metrics
from cabmeter.operators.models import fit_random_forest, linear_prediction, persisted
from cabmeter.operators.moments import moments_by_group
from cabmeter.plans.models import FARE_FEATURES, SPLIT_SEED, TEST_FRACTION, fare_columns
from cabmeter.session import run_path
from cabmeter.sources.tables import read_green, read_yellow, table_path

QUOTE_TREES, QUOTE_DEPTH = 20, 10
QUOTED = {"fare_amount": "quoted_fare", "Duration_in_mins": "quoted_minutes"}
"""What is quoted, and the quotes' columns."""
BACKTEST_START, BACKTEST_MONTHS = "2016-01", ("2016-02", "2016-03", "2016-04", "2016-05", "2016-06")

# ---------------------------------------------------------------- quotes


def ride_features(rides: DataFrame) -> DataFrame:
    """Add what a quote is made from: time of week, both places, the way between them, and riders.

    Reads pickup_ts, the four coordinates and passenger_count only.
    """
    north = F.abs(F.col("dropoff_latitude") - F.col("pickup_latitude")) * 69.0
    east = F.abs(F.col("dropoff_longitude") - F.col("pickup_longitude")) * 52.3
    return rides.withColumns({
        "q_riders": F.col("passenger_count").cast("double"),
        "q_hour": F.hour("pickup_ts") + F.minute("pickup_ts") / 60.0,
        "q_weekday": F.weekday("pickup_ts").cast("double"),
        "q_from_north": F.col("pickup_latitude"), "q_from_east": F.col("pickup_longitude"),
        "q_to_north": F.col("dropoff_latitude"), "q_to_east": F.col("dropoff_longitude"),
        "q_streets": north + east, "q_straight": F.sqrt(north * north + east * east)})


QUOTE_FEATURES = ("q_riders", "q_hour", "q_weekday", "q_from_north", "q_from_east", "q_to_north", "q_to_east",
                  "q_streets", "q_straight")


def save_quote_models(trips: DataFrame, path: str) -> None:
    """Fit the fare and the duration model on past trips and save both under ``path``."""
    with persisted(ride_features(trips).select(*QUOTE_FEATURES, *QUOTED)) as train:
        for target, name in QUOTED.items():
            fit_random_forest(train, QUOTE_FEATURES, target, num_trees=QUOTE_TREES, max_depth=QUOTE_DEPTH,
                              seed=SPLIT_SEED).write().save(f"{path}/{name}")


def quote_rides(rides: DataFrame, path: str) -> DataFrame:
    """Add quoted_fare and quoted_minutes to rides, from the models saved under ``path``."""
    quoted = ride_features(rides)
    for name in QUOTED.values():
        quoted = PipelineModel.load(f"{path}/{name}").transform(quoted).withColumnRenamed("prediction", name).drop("features")
    return quoted.drop(*QUOTE_FEATURES)


def pretrip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare and minutes of held-out trips, quoted from what is known before the ride.

    The models learn from the other trips and are saved in a new folder, from which
    ``quote_rides`` prices later rides.
    """
    clean = enrich_trips(cleaning.clean_for_duration(read_yellow(spark, data_dir))).select(
        "trip_id", "pickup_ts", "passenger_count", "pickup_latitude", "pickup_longitude", "dropoff_latitude",
        "dropoff_longitude", *QUOTED, (seeded_uniform("trip_id", SPLIT_SEED) < TEST_FRACTION).alias("test"))
    clean = dedup_trips(clean)
    path = run_path(spark, "quote-models", table_path(data_dir, "yellow_trips"))
    save_quote_models(clean.filter(~F.col("test")), path)
    return quote_rides(clean.filter("test"), path).select("trip_id", *QUOTED, *QUOTED.values())

# ---------------------------------------------------------------- tests of the linear fare model


def fare_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the linear fare model on each month when fitted on all earlier months.

    Every month's sums of products are taken in one scan and added up, so no month is read again
    for a later fit.
    """
    pickup = parse_trip_time("tpep_pickup_datetime")
    rows = fare_columns(cleaning.clean_for_fare(read_yellow(spark, data_dir)), month_text(pickup).alias("month")).filter(
        F.col("month").isin(BACKTEST_START, *BACKTEST_MONTHS))
    with persisted(rows) as kept:
        moments = moments_by_group(kept, FARE_FEATURES, "label", "month")
        months = sorted(moments)
        past = dict(zip(months[1:], accumulate(moments[m] for m in months[:-1]), strict=True))
        if not past:
            return spark.createDataFrame([], _BACKTEST_SCHEMA)
        prediction = F.coalesce(*(F.when(F.col("month") == m, linear_prediction(past[m].fit(FARE_FEATURES))) for m in past))
        scored = kept.filter(F.col("month").isin(*past)).select("month", "label", prediction.alias("prediction"))
        found = regression_metrics(scored, group_cols=["month"]).collect()
    return spark.createDataFrame([(r["month"], past[r["month"]].rows, r["n"], r["rmse"], r["mae"], r["bias"], r["r2"])
                                  for r in found], _BACKTEST_SCHEMA)


_BACKTEST_SCHEMA = "month string, n_train bigint, n_test bigint, rmse double, mae double, bias double, r2 double"


def fleet_fare_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of linear fare models fitted on either fleet and on both, on each fleet's held-out trips."""
    fleets = {"yellow": cleaning.clean_for_fare(read_yellow(spark, data_dir)),
              "green": cleaning.clean_green_for_fare(read_green(spark, data_dir))}
    rows = reduce(DataFrame.unionByName, (dedup_trips(fare_columns(df, F.lit(name).alias("fleet")))
                                          for name, df in fleets.items()))
    with persisted(rows.withColumn("test", seeded_uniform("trip_id", SPLIT_SEED) < TEST_FRACTION)) as kept:
        trained = moments_by_group(kept.filter(~F.col("test")), FARE_FEATURES, "label", "fleet")
        if trained:
            trained["both"] = reduce(lambda a, b: a + b, list(trained.values()))
        models = F.array(*(F.struct(F.lit(name).alias("trained_on"), F.lit(m.rows).cast("long").alias("n_train"),
                                    linear_prediction(m.fit(FARE_FEATURES)).alias("prediction"))
                           for name, m in trained.items()))
        scored = kept.filter("test").select(F.col("fleet").alias("tested_on"), "label", F.explode(models).alias("m"))
        found = regression_metrics(scored.select("tested_on", "label", "m.*"),
                                   group_cols=["trained_on", "tested_on", "n_train"]).collect() if trained else []
    return spark.createDataFrame(
        [(r["trained_on"], r["tested_on"], r["n_train"], r["n"], r["rmse"], r["mae"], r["bias"], r["r2"]) for r in found],
        f"trained_on string, tested_on string, {_BACKTEST_SCHEMA.removeprefix('month string, ')}")

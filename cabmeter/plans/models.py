"""Fare and duration models: inputs, splits, scaling, fits, scoring and metrics.

The presets fix the fare and duration analyses' choices.  Their feature lists leak the target (the
duration model uses speed, computed from the duration; the fare model uses the
tip, known only after the fare), so their scores are optimistic; the lists are
parameters of the operators for callers who want honest inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.features import round_cents_half_even
from cabmeter.functions.hashing import seeded_uniform
from cabmeter.operators import cleaning, profiles
from cabmeter.operators.boosting import fit_boosted_trees
from cabmeter.operators.enrich import enrich_trips
from cabmeter.operators.metrics import regression_metrics
from cabmeter.operators.models import (
    cluster_summary, fit_kmeans, fit_linear, fit_random_forest,
    linear_prediction, persisted)
from cabmeter.operators.scaling import standardization_stats, standardize, unit_variance
from cabmeter.operators import splits
from cabmeter.operators.zones import with_zones, zone_centres
from cabmeter.plans import sqlparts as q
from cabmeter.session import run_path
from cabmeter.sources.sinks import write_table
from cabmeter.sources.tables import read_yellow, read_zones, table_path

# Features of the fare models, in input order.
FARE_FEATURES = ("passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude",
                 "dropoff_longitude", "dropoff_latitude", "tip_amount")
FARE_FLOAT_FEATURES = FARE_FEATURES[:6]
# Features of the duration model, in input order.
DURATION_FEATURES = ("passenger_count", "trip_distance", "RatecodeID", "payment_type",
                     "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                     "improvement_surcharge", "pickup_cluster", "dropoff_cluster", "pickup_hr",
                     "Speed_mph")
SPLIT_SEED = 42
TEST_FRACTION = 0.2
BOOSTING_TEST_FRACTION = 0.1
DURATION_TRAIN_FRACTION = 0.2
RIDGE_PENALTY = 0.01
FOREST_TREES, FOREST_DEPTH, FOREST_BINS = 100, 10, 32
BOOSTING_ROUNDS, BOOSTING_DEPTH, BOOSTING_RATE = 1000, 3, 0.01
CLUSTERS, CLUSTER_SEED = 15, 1

# ---------------------------------------------------------------- inputs and splits


def fare_columns(clean: DataFrame, *more: Column) -> DataFrame:
    """trip_id, label and seven features, six of them narrowed to float, with further columns."""
    return clean.select("trip_id", F.col("fare_amount").alias("label"),
                        *[F.col(c).cast("float").alias(c) for c in FARE_FLOAT_FEATURES], "tip_amount", *more)


def fare_input(df: DataFrame) -> DataFrame:
    """Label and features of fare-cleaned rows."""
    return fare_columns(cleaning.clean_for_fare(df))


def fare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare models' input: trip_id, label and the seven features."""
    return fare_input(read_yellow(spark, data_dir))


FARE_MODEL_INPUT_SQL = f"""
SELECT trip_id, fare_amount AS label,
       {', '.join(f'CAST({c} AS FLOAT) AS {c}' for c in FARE_FLOAT_FEATURES)}, tip_amount
FROM {q.CLEAN_FARE}"""


def _u_sql(seed: int = SPLIT_SEED) -> str:
    return (f"(CAST('0x' || substr(sha256('{seed}:' || CAST(trip_id AS VARCHAR)), 1, 13) AS BIGINT)"
            " / 4503599627370496.0)")


def _split_sql(f: float) -> str:
    return f"""(SELECT *, CASE WHEN row_number() OVER (ORDER BY u, trip_id) <= ceil({f} * count(*) OVER ())
                  THEN 'test' ELSE 'train' END AS side
      FROM (SELECT *, {_u_sql()} AS u FROM ({FARE_MODEL_INPUT_SQL}) fmi_) h_)"""


def fare_split(spark: SparkSession, data_dir: str, test_fraction: float = TEST_FRACTION
               ) -> DataFrame:
    """Fare model input with u and an exact-size 'train'/'test' side."""
    return splits.holdout_split(fare_model_input(spark, data_dir), test_fraction, SPLIT_SEED)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size 20% test side of the fare input by the seeded trip-id hash."""
    return fare_split(spark, data_dir).select("trip_id", "u", "side")


HOLDOUT_SPLIT_SQL = f"SELECT trip_id, u, side FROM {_split_sql(TEST_FRACTION)}"


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                    seed: int = SPLIT_SEED) -> DataFrame:
    """A repeatable 10% sample of the duration-cleaned rows, chosen by trip id."""
    return splits.hash_sample(cleaning.clean_for_duration(read_yellow(spark, data_dir)), fraction,
                              seed)


SAMPLE_FRACTION_SQL = f"SELECT * FROM {q.CLEAN_DURATION} WHERE {_u_sql()} < 0.1"


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-cleaned rows marked 20% 'train' and 80% 'test' by trip-id hash."""
    clean = cleaning.clean_for_duration(read_yellow(spark, data_dir))
    return splits.weighted_split(clean, DURATION_TRAIN_FRACTION, SPLIT_SEED).select(
        "trip_id", "side")


WEIGHTED_SPLIT_SQL = f"""
SELECT trip_id, CASE WHEN {_u_sql()} < 0.2 THEN 'train' ELSE 'test' END AS side
FROM {q.CLEAN_DURATION}"""

# ---------------------------------------------------------------- scaling


def unit_variance_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare features divided by their sample deviation over all rows, not centred."""
    return unit_variance(fare_model_input(spark, data_dir), FARE_FEATURES, keep=["trip_id"])


UNIT_VARIANCE_SCALING_SQL = "SELECT trip_id, " + ", ".join(
    f"CASE WHEN min({c}) OVER () < max({c}) OVER () THEN CAST({c} AS DOUBLE) / "
    f"stddev_samp(CAST({c} AS DOUBLE)) OVER () ELSE 0.0 END AS {c}" for c in FARE_FEATURES
) + f" FROM ({FARE_MODEL_INPUT_SQL}) t"


def train_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare features standardised with train-side means and population deviations (10% test)."""
    split = fare_split(spark, data_dir, BOOSTING_TEST_FRACTION)
    stats = standardization_stats(split, FARE_FEATURES, F.col("side") == "train")
    return standardize(split, FARE_FEATURES, stats, keep=["trip_id", "side"])


def _standardization_sql() -> str:
    cols = []
    for c in FARE_FEATURES:
        x = f"CAST({c} AS DOUBLE)"
        tr = "FILTER (WHERE side = 'train')"
        sd = (f"CASE WHEN min({x}) {tr} OVER () < max({x}) {tr} OVER () "
              f"THEN stddev_pop({x}) {tr} OVER () ELSE 1.0 END")
        cols.append(f"({x} - avg({x}) {tr} OVER ()) / ({sd}) AS {c}")
    return f"SELECT trip_id, side, {', '.join(cols)} FROM {_split_sql(BOOSTING_TEST_FRACTION)}"


TRAIN_STANDARDIZATION_SQL = _standardization_sql()

# ---------------------------------------------------------------- fare models


def _terms(spark: SparkSession, fit) -> DataFrame:
    return spark.createDataFrame(fit.terms(), "term string, weight double")


def fare_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised least squares of fare on the seven features over the 80% train rows."""
    split = fare_split(spark, data_dir)
    fit = fit_linear(split.filter(F.col("side") == "train"), FARE_FEATURES)
    return _terms(spark, fit)


def _linear_scored(split: DataFrame) -> DataFrame:
    fit = fit_linear(split.filter(F.col("side") == "train"), FARE_FEATURES)
    pred = linear_prediction(fit)
    return split.select("trip_id", "side", "label", pred.alias("prediction"),
                        round_cents_half_even(pred).alias("prediction_cents"))


def fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fare input row scored by the linear fare model, raw and rounded to cents."""
    return _linear_scored(fare_split(spark, data_dir))


def fare_train_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear fare model on both sides: n, r2 and bias raw; test errors on cent-rounded predictions."""
    with persisted(fare_split(spark, data_dir)) as split:
        scored = _linear_scored(split)
        test = regression_metrics(scored.filter(F.col("side") == "test"), group_cols=["side"],
                                  rounded_prediction="prediction_cents")
        train = regression_metrics(scored.filter(F.col("side") == "train"), group_cols=["side"])
        rows = [(r["side"], r["n"], r["r2"], r["mse"], r["rmse"], r["bias"])
                for r in test.unionByName(train).collect()]
    return spark.createDataFrame(
        rows, "side string, n bigint, r2 double, mse double, rmse double, bias double")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean-fare model: n and the mean label of all fare input rows."""
    return fare_model_input(spark, data_dir).agg(F.count(F.lit(1)).alias("n"),
                                                 F.avg("label").alias("mean_fare"))


MEAN_BASELINE_SQL = f"SELECT count(*) AS n, avg(label) AS mean_fare FROM ({FARE_MODEL_INPUT_SQL}) t"


def _mean_scored(split: DataFrame, mean: float | None = None) -> DataFrame:
    if mean is None:
        mean = split.filter(F.col("side") == "train").agg(F.avg("label")).first()[0]
    return split.withColumn("prediction", F.lit(mean).cast("double"))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-mean prediction scored on the 20% test rows."""
    with persisted(fare_split(spark, data_dir)) as split:
        scored = _mean_scored(split).filter(F.col("side") == "test")
        row = regression_metrics(scored).first()
    return spark.createDataFrame([(row["n"], row["mse"], row["rmse"], row["mae"], row["bias"],
                                   row["r2"])],
                                 "n_test bigint, mse double, rmse double, mae double, "
                                 "bias double, r2 double")


BASELINE_METRICS_SQL = f"""
WITH s AS {_split_sql(TEST_FRACTION)},
m AS (SELECT avg(label) AS p FROM s WHERE side = 'train'),
t AS (SELECT label, p - label AS e FROM s, m WHERE side = 'test')
SELECT count(*) AS n_test, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(e) AS bias,
       CASE WHEN min(label) < max(label) THEN 1 - avg(e * e) / var_pop(label) END AS r2
FROM t"""


def fare_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree forest fitted on the 80% train rows, predicting the 20% test rows."""
    with persisted(fare_split(spark, data_dir)) as split:
        model = fit_random_forest(split.filter(F.col("side") == "train"), FARE_FEATURES,
                                  num_trees=FOREST_TREES, max_depth=FOREST_DEPTH,
                                  max_bins=FOREST_BINS, seed=SPLIT_SEED)
        test = split.filter(F.col("side") == "test")
        out = model.transform(test).select("trip_id", "label", "prediction")
        return _materialise(spark, out, "forest-predictions", data_dir)


def _boosting_inputs(split: DataFrame) -> DataFrame:
    stats = standardization_stats(split, FARE_FEATURES, F.col("side") == "train")
    return standardize(split, FARE_FEATURES, stats, keep=["trip_id", "side", "label"])


def fare_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted depth-3 trees on standardised features (90/10 split), predicting test rows."""
    with persisted(fare_split(spark, data_dir, BOOSTING_TEST_FRACTION)) as split:
        z = _boosting_inputs(split)
        model = fit_boosted_trees(z.filter(F.col("side") == "train"), FARE_FEATURES,
                                  rounds=BOOSTING_ROUNDS, max_depth=BOOSTING_DEPTH,
                                  learning_rate=BOOSTING_RATE)
        out = model.transform(z.filter(F.col("side") == "test")).select(
            "trip_id", "label", "prediction")
        return _materialise(spark, out, "boosting-predictions", data_dir)


def fare_model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature matters to the forest and the boosted trees, beside its linear weight.

    Importance is the feature's share of the squared error that the splits take away.  The linear weight
    is in dollars per population standard deviation of the feature over the train rows.
    """
    with persisted(fare_split(spark, data_dir)) as split:
        train = split.filter(F.col("side") == "train")
        forest = fit_random_forest(train, FARE_FEATURES, num_trees=FOREST_TREES, max_depth=FOREST_DEPTH,
                                   max_bins=FOREST_BINS, seed=SPLIT_SEED).stages[-1].featureImportances.toArray()
        spread = train.agg(*(F.stddev_pop(F.col(c).cast("double")).alias(c) for c in FARE_FEATURES)).first()
        linear = [w * spread[c] for c, w in fit_linear(train, FARE_FEATURES).terms()[1:]]
    with persisted(fare_split(spark, data_dir, BOOSTING_TEST_FRACTION)) as split:
        boosting = fit_boosted_trees(_boosting_inputs(split).filter(F.col("side") == "train"), FARE_FEATURES,
                                     rounds=BOOSTING_ROUNDS, max_depth=BOOSTING_DEPTH,
                                     learning_rate=BOOSTING_RATE).importances()
    return spark.createDataFrame(
        [(model, feature, float(share), float(weight)) for model, shares in (("forest", forest), ("boosting", boosting))
         for feature, share, weight in zip(FARE_FEATURES, shares, linear, strict=True)],
        "model string, feature string, importance double, linear_weight double")


def _materialise(spark: SparkSession, df: DataFrame, kind: str, data_dir: str) -> DataFrame:
    """Write a result under the shared folder and read it back, ending its lineage."""
    path = run_path(spark, kind, table_path(data_dir, "yellow_trips"))
    write_table(df, path)
    return spark.read.parquet(path)


def fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, forest, boosting and mean models trained and scored on one shared split."""
    with persisted(fare_split(spark, data_dir)) as split:
        train = split.filter(F.col("side") == "train")
        test = split.filter(F.col("side") == "test")
        linear = _linear_scored(split).filter(F.col("side") == "test")
        forest = fit_random_forest(train, FARE_FEATURES, num_trees=FOREST_TREES,
                                   max_depth=FOREST_DEPTH, max_bins=FOREST_BINS,
                                   seed=SPLIT_SEED).transform(test)
        z = _boosting_inputs(split)
        boosting = fit_boosted_trees(z.filter(F.col("side") == "train"), FARE_FEATURES,
                                     rounds=BOOSTING_ROUNDS, max_depth=BOOSTING_DEPTH,
                                     learning_rate=BOOSTING_RATE).transform(
            z.filter(F.col("side") == "test"))
        mean = _mean_scored(split).filter(F.col("side") == "test")
        scored = profiles.merge_frames([
            d.select(F.lit(name).alias("model"), "label", "prediction")
            for name, d in (("linear", linear), ("forest", forest), ("boosting", boosting),
                            ("mean", mean))])
        return _materialise(spark, regression_metrics(scored, group_cols=["model"]).select(
            "model", F.col("n").alias("n_test"), "mse", "rmse", "mae", "r2"),
            "fare-model-comparison", data_dir)


def fare_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fare job: clean, profile, split, fit four models, report train and test errors.

    The profiles (column summaries, passenger shares, correlations) are
    written beside the metrics under the shared folder.  Linear and forest
    models use the 80/20 split, boosting a 90/10 split on standardised
    features, and the mean model predicts the mean of all rows.  The linear
    model's test errors use predictions rounded to cents.
    """
    raw = read_yellow(spark, data_dir)
    clean = cleaning.clean_for_fare(raw)
    base = run_path(spark, "fare-profiles", table_path(data_dir, "yellow_trips"))
    write_table(profiles.describe_columns(clean, [c for c in clean.columns if c != "trip_id"]),
                f"{base}/describe")
    write_table(profiles.share_table(clean, "passenger_count"), f"{base}/passenger_share")
    write_table(profiles.correlation_matrix(clean, ("fare_amount",) + FARE_FEATURES),
                f"{base}/correlation")
    parts = []
    with persisted(fare_split(spark, data_dir)) as split:
        lin = _linear_scored(split)
        parts.append(regression_metrics(lin.filter(F.col("side") == "test"), group_cols=["side"],
                                        rounded_prediction="prediction_cents")
                     .withColumn("model", F.lit("linear")))
        parts.append(regression_metrics(lin.filter(F.col("side") == "train"), group_cols=["side"])
                     .withColumn("model", F.lit("linear")))
        forest = fit_random_forest(split.filter(F.col("side") == "train"), FARE_FEATURES,
                                   num_trees=FOREST_TREES, max_depth=FOREST_DEPTH,
                                   max_bins=FOREST_BINS, seed=SPLIT_SEED)
        parts.append(regression_metrics(forest.transform(split), group_cols=["side"])
                     .withColumn("model", F.lit("forest")))
        overall = split.agg(F.avg("label")).first()[0]
        parts.append(regression_metrics(_mean_scored(split, overall), group_cols=["side"])
                     .withColumn("model", F.lit("mean")))
        first = [p.collect() for p in parts]
    with persisted(fare_split(spark, data_dir, BOOSTING_TEST_FRACTION)) as split:
        z = _boosting_inputs(split)
        model = fit_boosted_trees(z.filter(F.col("side") == "train"), FARE_FEATURES,
                                  rounds=BOOSTING_ROUNDS, max_depth=BOOSTING_DEPTH,
                                  learning_rate=BOOSTING_RATE)
        boost = (regression_metrics(model.transform(z), group_cols=["side"])
                 .withColumn("model", F.lit("boosting")).collect())
    rows = [r for rs in first for r in rs] + boost
    return spark.createDataFrame(
        [(r["model"], r["side"], r["n"], r["mse"], r["rmse"], r["r2"]) for r in rows],
        "model string, split string, n bigint, mse double, rmse double, r2 double")

# ---------------------------------------------------------------- duration model


def duration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration-cleaned rows (copies kept) with features, zones as clusters, and u."""
    clean = enrich_trips(cleaning.clean_for_duration(read_yellow(spark, data_dir)))
    zoned = with_zones(clean, zone_centres(read_zones(spark, data_dir)),
                       names=("pickup_cluster", "dropoff_cluster"))
    return zoned.withColumn("u", seeded_uniform("trip_id", SPLIT_SEED))


def _duration_fit(rows: DataFrame):
    train = rows.filter(F.col("u") < F.lit(DURATION_TRAIN_FRACTION))
    return fit_linear(train.withColumn("label", F.col("Duration_in_mins")), DURATION_FEATURES,
                      reg_param=RIDGE_PENALTY)


def duration_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of trip minutes on the 14 features over the train rows (u < 0.2)."""
    with persisted(duration_rows(spark, data_dir).select(
            "u", "Duration_in_mins", *DURATION_FEATURES)) as rows:
        return _terms(spark, _duration_fit(rows))


def duration_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge duration model scored on its test rows (u >= 0.2)."""
    with persisted(duration_rows(spark, data_dir).select(
            "u", "Duration_in_mins", *DURATION_FEATURES)) as rows:
        fit = _duration_fit(rows)
        test = rows.filter(F.col("u") >= F.lit(DURATION_TRAIN_FRACTION)).select(
            F.col("Duration_in_mins").alias("label"), linear_prediction(fit).alias("prediction"))
        row = regression_metrics(test).first()
    return spark.createDataFrame([(row["n"], row["rmse"], row["mse"], row["mae"], row["r2"])],
                                 "n_test bigint, rmse double, mse double, mae double, r2 double")


def fit_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 k-means centres of the kept drop-off points, with points and cost per centre."""
    clean = cleaning.clean_for_duration(read_yellow(spark, data_dir)).select(
        "dropoff_latitude", "dropoff_longitude")
    with persisted(clean) as kept:  # cleaning takes longer than the fit
        centres = fit_kmeans(kept, "dropoff_latitude", "dropoff_longitude", CLUSTERS, CLUSTER_SEED)
        found = cluster_summary(kept, centres, "dropoff_latitude", "dropoff_longitude")
        return spark.createDataFrame(found.collect(), found.schema)


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole duration job: cluster drop-offs, fit a ridge model on a fifth, score the rest.

    Clean with the duration rules, fit 15 k-means centres to all kept drop-off
    points, label both trip ends with the nearest centre, fit a ridge model
    (penalty 0.01 on standardised features) on the rows with u < 0.2, and score
    the rest.
    """
    clusters = ("pickup_cluster", "dropoff_cluster")
    clean = enrich_trips(cleaning.clean_for_duration(read_yellow(spark, data_dir))).select(
        "Duration_in_mins", *(c for c in DURATION_FEATURES if c not in clusters),
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
        seeded_uniform("trip_id", SPLIT_SEED).alias("u"))
    with persisted(clean) as kept:
        centres = fit_kmeans(kept, "dropoff_latitude", "dropoff_longitude", CLUSTERS, CLUSTER_SEED)
        with persisted(with_zones(kept, centres, names=clusters)) as rows:
            fit = _duration_fit(rows)
            test = rows.filter(F.col("u") >= F.lit(DURATION_TRAIN_FRACTION)).select(
                F.col("Duration_in_mins").alias("label"), linear_prediction(fit).alias("prediction"))
            m = regression_metrics(test).first()
            n_train = rows.filter(F.col("u") < F.lit(DURATION_TRAIN_FRACTION)).count()
    return spark.createDataFrame(
        [(n_train, m["n"], m["rmse"], m["mse"], m["mae"], m["r2"])],
        "n_train bigint, n_test bigint, rmse double, mse double, mae double, r2 double")

"""Laws of the model jobs on the smallest tables (the boosting jobs are too slow here)."""

import math

import pytest
from pyspark.sql import functions as F

from cabmeter.plans import models


def test_duration_prediction_laws(spark, small):
    row = models.duration_prediction(spark, small).first()
    kept = models.duration_rows(spark, small).count()
    assert row.n_train + row.n_test == kept
    assert row.mse == pytest.approx(row.rmse ** 2)
    rows = models.duration_rows(spark, small)
    train_mean = rows.filter(F.col("u") < 0.2).agg(F.avg("Duration_in_mins")).first()[0]
    mean_mae = rows.filter(F.col("u") >= 0.2).agg(
        F.avg(F.abs(F.col("Duration_in_mins") - F.lit(train_mean)))).first()[0]
    assert row.mae < mean_mae


def test_forest_predicts_exactly_the_test_rows(spark, small):
    pred = models.fare_random_forest(spark, small).toPandas()
    split = models.holdout_split(spark, small).toPandas()
    test_ids = sorted(split[split.side == "test"].trip_id)
    assert sorted(pred.trip_id) == test_ids
    fmi = models.fare_model_input(spark, small).toPandas().merge(split, on="trip_id")
    train = fmi[fmi.side == "train"].label
    assert pred.prediction.between(train.min(), train.max()).all()
    assert ((pred.prediction - pred.label) ** 2).mean() < ((pred.label - train.mean()) ** 2).mean()


def test_linear_report_and_scoring_agree(spark, small):
    scored = models.fare_scoring(spark, small).toPandas()
    report = {r.side: r for r in models.fare_train_test_report(spark, small).collect()}
    test = scored[scored.side == "test"]
    assert report["test"].n == len(test)
    mse_cents = ((test.prediction_cents - test.label) ** 2).mean()
    assert report["test"].mse == pytest.approx(mse_cents)
    assert report["test"].rmse == pytest.approx(math.sqrt(mse_cents))
    train = scored[scored.side == "train"]
    assert report["train"].bias == pytest.approx((train.prediction - train.label).mean(), abs=1e-9)
    baseline = models.baseline_metrics(spark, small).first()
    assert report["test"].r2 > baseline.r2


def test_location_clusters_law(spark, small):
    rows = models.fit_location_clusters(spark, small).collect()
    assert [r.cluster_id for r in rows] == list(range(15))
    assert all(r.points > 0 for r in rows)
    kept = models.duration_rows(spark, small).count()
    assert sum(r.points for r in rows) == kept


def test_location_centres_are_means_of_their_points(spark, small):
    from cabmeter.functions.geo import with_nearest
    from cabmeter.operators import cleaning
    from cabmeter.sources.tables import read_yellow
    rows = models.fit_location_clusters(spark, small).collect()
    centres = [(r.cluster_id, r.centre_lat, r.centre_lon) for r in rows]
    pts = cleaning.clean_for_duration(read_yellow(spark, small)).select(
        "dropoff_latitude", "dropoff_longitude")
    means = {r.c: r for r in with_nearest(pts, "dropoff_latitude", "dropoff_longitude", centres, "c")
             .groupBy("c").agg(F.avg("dropoff_latitude").alias("la"),
                               F.avg("dropoff_longitude").alias("lo")).collect()}
    for cid, lat, lon in centres:
        assert abs(means[cid].la - lat) < 1e-6 and abs(means[cid].lo - lon) < 1e-6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duration_ridge_matches_closed_form(spark, data_root, folder):
    import os
    import numpy as np
    small = os.path.join(data_root, folder)
    if not os.path.isdir(small):
        pytest.skip(f"no {folder} data")
    got = {r.term: r.weight for r in models.duration_ridge_fit(spark, small).collect()}
    rows = (models.duration_rows(spark, small).filter(F.col("u") < 0.2)
            .select("Duration_in_mins", *models.DURATION_FEATURES).toPandas().astype("float64"))
    X = rows[list(models.DURATION_FEATURES)].to_numpy()
    y = rows.Duration_in_mins.to_numpy()
    keep = X.min(0) < X.max(0)
    C = np.cov(X[:, keep], rowvar=False, bias=True)
    c = ((X[:, keep] - X[:, keep].mean(0)) * (y - y.mean())[:, None]).mean(0)
    w = np.zeros(X.shape[1])
    w[keep] = np.linalg.solve(C + (0.01 / y.std()) * np.diag(np.diag(C)), c)
    assert got["intercept"] == pytest.approx(y.mean() - w @ X.mean(0), rel=1e-7, abs=1e-7)
    for i, name in enumerate(models.DURATION_FEATURES):
        assert got[name] == pytest.approx(w[i], rel=1e-6, abs=1e-9), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fare_linear_fit_matches_least_squares(spark, data_root, folder):
    import os
    import numpy as np
    from conftest import duck
    small = os.path.join(data_root, folder)
    if not os.path.isdir(small):
        pytest.skip(f"no {folder} data")
    got = {r.term: r.weight for r in models.fare_linear_fit(spark, small).collect()}
    split = duck(small, f"SELECT * FROM {models._split_sql(0.2)}")
    train = split[split.side == "train"]
    X = np.column_stack([np.ones(len(train))] + [train[c].astype("float64").to_numpy()
                                                 for c in models.FARE_FEATURES])
    w = np.linalg.lstsq(X, train.label.to_numpy(), rcond=None)[0]
    assert got["intercept"] == pytest.approx(w[0], rel=1e-7)
    for i, name in enumerate(models.FARE_FEATURES):
        assert got[name] == pytest.approx(w[i + 1], rel=1e-6, abs=1e-9), name

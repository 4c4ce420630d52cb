"""Laws of the jobs that compare models, with few trees to keep them short."""

import pytest
from pyspark.sql import functions as F

from cabmeter.plans import models


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(models, "BOOSTING_ROUNDS", 20)
    monkeypatch.setattr(models, "FOREST_TREES", 5)


def test_boosting_predicts_exactly_the_test_rows(spark, small):
    got = models.fare_boosted_trees(spark, small).toPandas()
    split = models.fare_split(spark, small, models.BOOSTING_TEST_FRACTION).toPandas()
    assert sorted(got.trip_id) == sorted(split[split.side == "test"].trip_id)
    mean = split[split.side == "train"].label.mean()
    assert ((got.prediction - got.label) ** 2).mean() < ((mean - got.label) ** 2).mean()


def test_comparison_scores_every_model_on_the_same_rows(spark, small):
    rows = {r.model: r for r in models.fare_model_comparison(spark, small).collect()}
    assert set(rows) == {"linear", "forest", "boosting", "mean"}
    baseline = models.baseline_metrics(spark, small).first()
    assert {r.n_test for r in rows.values()} == {baseline.n_test}
    assert rows["mean"].mse == pytest.approx(baseline.mse)
    scored = models.fare_scoring(spark, small).filter("side = 'test'").toPandas()
    assert rows["linear"].mse == pytest.approx(((scored.prediction - scored.label) ** 2).mean())
    assert all(rows[m].mse < rows["mean"].mse for m in ("linear", "forest", "boosting"))


def test_fare_prediction_reports_both_sides_of_every_model(spark, small):
    rows = {(r.model, r.split): r for r in models.fare_prediction(spark, small).collect()}
    assert set(rows) == {(m, s) for m in ("linear", "forest", "boosting", "mean") for s in ("train", "test")}
    total = models.fare_model_input(spark, small).count()
    for m in ("linear", "forest", "boosting", "mean"):
        assert rows[m, "train"].n + rows[m, "test"].n == total
    report = {r.side: r for r in models.fare_train_test_report(spark, small).collect()}
    for side in ("train", "test"):
        assert rows["linear", side].mse == pytest.approx(report[side].mse)
        assert rows["linear", side].r2 == pytest.approx(report[side].r2)


def test_duration_metrics_follow_from_the_fitted_weights(spark, small):
    weights = {r.term: r.weight for r in models.duration_ridge_fit(spark, small).collect()}
    test = models.duration_rows(spark, small).filter(F.col("u") >= 0.2).select(
        "Duration_in_mins", *models.DURATION_FEATURES).toPandas().astype("float64")
    found = weights["intercept"] + sum(test[f] * weights[f] for f in models.DURATION_FEATURES)
    error = found - test.Duration_in_mins
    got = models.duration_model_metrics(spark, small).first()
    assert got.n_test == len(test)
    assert got.mse == pytest.approx((error ** 2).mean(), rel=1e-6)
    assert got.mae == pytest.approx(error.abs().mean(), rel=1e-6)

"""Quotes before the ride, backtests, and transfer between fleets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.operators.dedup import dedup_trips
from cabmeter.operators.enrich import enrich_trips
from cabmeter.operators.models import fit_linear
from cabmeter.plans import models, quotes, trips


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(quotes, "QUOTE_TREES", 5)


def test_saved_models_quote_later_rides_from_what_is_known_before(spark, small, tmp_path):
    clean = dedup_trips(enrich_trips(trips.clean_for_duration(spark, small)))
    quotes.save_quote_models(clean.filter("trip_id % 2 = 0"), str(tmp_path))
    later = clean.filter("trip_id % 2 = 1")
    known = later.select("trip_id", "pickup_ts", "pickup_latitude", "pickup_longitude", "dropoff_latitude",
                         "dropoff_longitude", "passenger_count")
    first, again = (quotes.quote_rides(df, str(tmp_path)).select("trip_id", "quoted_fare", "quoted_minutes")
                    for df in (later, known))
    assert sorted(first.collect()) == sorted(again.collect())


def test_quotes_beat_the_mean(spark, small):
    got = quotes.pretrip_quotes(spark, small).toPandas()
    clean = models.duration_rows(spark, small).select("trip_id", "u", "fare_amount", "Duration_in_mins").toPandas()
    clean = clean.drop_duplicates("trip_id")
    assert sorted(got.trip_id) == sorted(clean[clean.u < 0.2].trip_id)
    assert got.notna().all().all()
    for true, quoted in quotes.QUOTED.items():
        mean = clean[clean.u >= 0.2][true].mean()
        assert (got[quoted] - got[true]).abs().mean() < (mean - got[true]).abs().mean()


def test_backtest_equals_separate_fits(spark, small):
    rows = models.fare_columns(trips.clean_for_fare(spark, small), F.col("tpep_pickup_datetime").alias("t")).filter(
        "t RLIKE '^2016-0[1-6]-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$' AND try_to_timestamp(t) IS NOT NULL").persist()
    got = {r.month: r for r in quotes.fare_model_backtest(spark, small).collect()}
    assert sorted(got) == list(quotes.BACKTEST_MONTHS)
    for month in ("2016-02", "2016-05"):
        fit = fit_linear(rows.filter(F.col("t") < month), models.FARE_FEATURES)
        test = rows.filter(F.col("t").startswith(month)).toPandas()
        error = fit.intercept + test[list(models.FARE_FEATURES)].astype(float) @ np.array(fit.weights) - test.label
        assert (got[month].n_train, got[month].n_test) == (rows.filter(F.col("t") < month).count(), len(test))
        assert got[month].rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-6)
        assert got[month].mae == pytest.approx(error.abs().mean(), rel=1e-6)
        assert got[month].bias == pytest.approx(error.mean(), rel=1e-4, abs=1e-6)
    for before, after in zip(quotes.BACKTEST_MONTHS, quotes.BACKTEST_MONTHS[1:]):
        assert got[after].n_train == got[before].n_train + got[before].n_test


def test_models_transfer_between_fleets(spark, small):
    got = {(r.trained_on, r.tested_on): r for r in quotes.fleet_fare_transfer(spark, small).collect()}
    assert set(got) == {(a, b) for a in ("yellow", "green", "both") for b in ("yellow", "green")}
    assert got["both", "green"].n_train == got["yellow", "green"].n_train + got["green", "green"].n_train
    assert got["yellow", "yellow"].n_test == got["both", "yellow"].n_test

"""Linear fits against the closed form; clustering and tree models on small made-up data."""

import numpy as np
import pyarrow as pa
import pytest

from cabmeter.operators import models
from cabmeter.operators.models import (
    cluster_summary, default_parallelism, fit_kmeans, fit_linear)


def test_ols_and_ridge_match_closed_form(spark):
    rng = np.random.default_rng(5)
    X = np.column_stack([rng.normal(40.7, 0.05, 400), rng.normal(-73.9, 0.05, 400),
                         rng.integers(1, 7, 400), np.full(400, 0.3)])
    y = 3 + X @ np.array([2.0, -1.0, 0.5, 0.0]) + rng.normal(size=400)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)],
                               "a double, b double, c double, k double, label double")
    ols = fit_linear(df, ["a", "b", "c", "k"])
    A = np.column_stack([np.ones(400), X[:, :3]])
    w = np.linalg.lstsq(A, y, rcond=None)[0]
    assert ols.intercept == pytest.approx(w[0], rel=1e-9)
    assert list(ols.weights) == pytest.approx(list(w[1:]) + [0.0], rel=1e-8, abs=1e-12)
    ridge = fit_linear(df, ["a", "b", "c", "k"], reg_param=0.01)
    Xv = X[:, :3]
    C = np.cov(Xv, rowvar=False, bias=True)
    c = np.array([np.mean((Xv[:, j] - Xv[:, j].mean()) * (y - y.mean())) for j in range(3)])
    wr = np.linalg.solve(C + (0.01 / y.std()) * np.diag(np.diag(C)), c)
    assert list(ridge.weights[:3]) == pytest.approx(list(wr), rel=1e-9)
    assert ridge.weights[3] == 0.0
    assert ridge.intercept == pytest.approx(y.mean() - wr @ Xv.mean(0), rel=1e-9)


def test_kmeans_centres_are_means_of_their_points(spark):
    rng = np.random.default_rng(6)
    centres = np.array([[0.0, 0.0], [40.7, -74.0], [40.8, -73.9]])
    pts = np.vstack([c + rng.normal(scale=0.01, size=(200, 2)) for c in centres])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "lat double, lon double")
    fitted = fit_kmeans(df, "lat", "lon", k=3, seed=1)
    summary = {r.cluster_id: r for r in cluster_summary(df, fitted, "lat", "lon").collect()}
    assert sum(r.points for r in summary.values()) == 600
    assert [r.points for r in summary.values()] == [200, 200, 200]
    for cid, la, lo in fitted:
        near = pts[np.argmin(((pts[:, None, :] - np.array([[c[1], c[2]] for c in fitted])) ** 2)
                             .sum(2), axis=1) == cid]
        assert abs(near[:, 0].mean() - la) < 1e-6 and abs(near[:, 1].mean() - lo) < 1e-6


def test_kmeans_rounds_look_at_points_near_borders_only(monkeypatch):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(size=(40_000, 2)), np.zeros((5_000, 2))])
    centres = np.vstack([rng.normal(size=(6, 2)), [[90.0, 90.0]]])
    batch = pa.RecordBatch.from_arrays([pa.array(pts[:, 0]), pa.array(pts[:, 1])], names=["x", "y"])
    runs = [models._runs(b["points"][0].as_py()) for b in models._near_points(iter([batch]))]
    looked, nearest = [], models._nearest
    monkeypatch.setattr(models, "_nearest", lambda p, c: (looked.append(len(p)), nearest(p, c))[1])
    found = sum(models._centre_sums(iter(runs), centres))
    at = ((pts[:, None] - centres)**2).sum(2).argmin(1)
    assert found[:, 2].tolist() == np.bincount(at, minlength=7).tolist()
    assert np.allclose(found[:, :2], [pts[at == i].sum(0) for i in range(7)])
    assert sum(looked) < len(pts) / 2


def test_fits_take_two_partitions_per_core_at_most_whatever_shuffles_take(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        assert default_parallelism(spark.range(5)) == 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

"""Nearest-centre labelling, histograms, densities, correlations, lines and rounding."""

import math

import numpy as np
import pytest

from cabmeter.functions import geo
from cabmeter.functions.features import round_cents_half_even


def test_nearest_centre_ties_and_missing(spark):
    centres = [(2, 0.0, 1.0), (1, 0.0, -1.0), (3, 5.0, 5.0)]
    rows = [(0.0, 0.0), (0.0, 0.9), (float("nan"), 0.0), (None, 1.0), (4.0, 4.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r.z for r in geo.with_nearest(df, "lat", "lon", centres, "z").collect()]
    assert got == [1, 2, None, None, 3]


def test_udf_matches_brute_force_and_chunked_kernel(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(100, 2)))]
    pts = rng.normal(size=(300, 2))
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "lat double, lon double")
    got = [r.z for r in geo.with_nearest(df, "lat", "lon", centres, "z").collect()]
    c = np.array([[a, b] for _, a, b in centres])
    want = [int(np.argmin(((c - p) ** 2).sum(1))) for p in pts]
    assert got == want
    monkeypatch.setattr(geo, "ROW_CHUNK", 17)
    monkeypatch.setattr(geo, "CENTRE_CHUNK", 7)
    idx, d = geo.nearest_arrays(pts[:, 0], pts[:, 1], np.arange(100), c[:, 0], c[:, 1])
    assert idx.tolist() == want
    assert np.allclose(d, ((c[idx] - pts) ** 2).sum(1))


def test_large_centre_sets_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # Two dense towns, a diagonal road, repeated places and one far centre.
    places = np.concatenate([rng.normal((40.7, -74), 0.01, (120_000, 2)), rng.normal((41, -73), 0.2, (60_000, 2)),
                             np.repeat(np.linspace((40, -75), (42, -72), 10_000), 2, axis=0), [(0.5, 0.5)]])
    places = places[rng.permutation(len(places))].round(5)
    points = np.concatenate([rng.normal((40.8, -73.8), 0.3, (300, 2)), places[:100], (places[:50] + places[50:100]) / 2,
                             np.zeros((2000, 2)), [(np.inf, 1.0), (90.0, 180.0)]])
    distance = [((places - p) ** 2) @ [1.0, 1.0] for p in points]
    want = [int(np.argmin(d)) for d in distance]
    idx, d = geo.nearest_arrays(points[:, 0], points[:, 1], np.arange(len(places)), places[:, 0], places[:, 1])
    assert idx.tolist() == want
    assert np.array_equal(d, [x.min() for x in distance])
    centres = [(i, float(a), float(b)) for i, (a, b) in enumerate(places)]
    df = spark.createDataFrame([tuple(map(float, p)) for p in points], "lat double, lon double")
    assert [r.z for r in geo.with_nearest(df, "lat", "lon", centres, "z").collect()] == want


def test_cent_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.345,)], "p double")
    got = [r.c for r in df.select(round_cents_half_even("p").alias("c")).collect()]
    assert got == [0.12, 1.01, 2.35]

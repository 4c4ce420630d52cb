"""Exact quantiles against NumPy, with a hot group, ties and several partitions."""

import numpy as np
import pytest

from cabmeter.operators import quantiles
from cabmeter.operators.quantiles import approx_quantiles, exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.integers(0, 50, 3000)]
    rows += [("cold", float(v)) for v in rng.normal(size=7)]
    rows += [("one", 5.0), ("pair", 1.0), ("pair", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.25, 0.5, 0.9]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"], partitions=6).collect()}
    assert "nulls" not in got
    for g in ("hot", "cold", "one", "pair"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].n == len(vals)
        for p in probs:
            assert got[g][f"q{int(p * 100)}"] == pytest.approx(np.quantile(vals, p), rel=1e-12)


def test_exact_quantiles_without_groups(spark):
    vals = [3.0, 1.0, 2.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = exact_quantiles(df, "v", [0.5], names=["m"]).first()
    assert row.m == pytest.approx(2.5)


def test_sketch_quantiles_are_values_near_the_rank(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(size=5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    row = approx_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    s = np.sort(vals)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert row[name] in set(vals)
        rank = np.searchsorted(s, row[name])
        assert abs(rank - p * len(vals)) <= 0.001 * len(vals) + 1


def test_a_value_that_most_rows_share_is_counted_before_it_moves(spark, monkeypatch):
    placed = []
    wanted_blocks = quantiles._wanted_blocks

    def watched(table, g, probs):
        placed.append(table)
        return wanted_blocks(table, g, probs)

    monkeypatch.setattr(quantiles, "_wanted_blocks", watched)
    vals = [1.0] * 7000 + [float(v) for v in range(2, 3002)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = exact_quantiles(df, "v", [0.5, 0.9], partitions=10).first()
    assert (row.n, row.q50) == (10000, 1.0)
    assert row.q90 == pytest.approx(np.quantile(vals, 0.9), rel=1e-12)
    sizes = [r["count"] for r in placed[0].groupBy("__p").count().collect()]
    assert sum(sizes) == 3001
    assert max(sizes) < 1000

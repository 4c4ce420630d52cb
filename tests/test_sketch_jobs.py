"""Sketch-based jobs stay within their stated error of the exact answers."""

import math

import numpy as np
import pandas as pd

from cabmeter.plans import demand, profiles
from conftest import duck
from cabmeter.plans import sqlparts as q


def test_approx_zone_travel_time_ranks(spark, medium):
    got = demand.approx_zone_travel_time(spark, medium).toPandas()
    trips = duck(medium, f"SELECT pickup_zone, dropoff_zone, Duration_in_mins AS m FROM {q.CLEAN_TRIPS}")
    groups = {k: np.sort(g.m.to_numpy()) for k, g in trips.groupby(["pickup_zone", "dropoff_zone"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(r.pickup_zone, r.dropoff_zone)]
        assert r.trips == len(vals)
        for p, v in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = p * len(vals)
            slack = max(1.0, 0.01 * len(vals))
            assert lo - slack <= target <= hi + slack


def test_approx_distinct_cells_within_five_percent(spark, medium):
    got = demand.approx_distinct_pickup_cells(spark, medium).toPandas().set_index("pickup_zone")
    trips = duck(medium, f"""SELECT pickup_zone, count(*) AS trips,
        count(DISTINCT (floor(pickup_latitude / 0.001), floor(pickup_longitude / 0.001))) AS cells
        FROM {q.CLEAN_TRIPS} GROUP BY pickup_zone""").set_index("pickup_zone")
    assert sorted(got.index) == sorted(trips.index)
    for zone, r in trips.iterrows():
        assert got.loc[zone, "trips"] == r.trips
        assert abs(got.loc[zone, "distinct_cells"] - r.cells) <= 0.05 * r.cells


def test_approx_quartiles_ranks(spark, medium):
    got = profiles.approx_quartiles(spark, medium).toPandas().set_index("column_name")
    clean = duck(medium, f"SELECT * FROM {q.CLEAN_FARE}")
    for col in profiles.FARE_COLUMNS:
        vals = np.sort(clean[col].astype("float64").to_numpy())
        n = len(vals)
        assert got.loc[col, "count"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got.loc[col, name]
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1, (col, name)
            assert np.isclose(vals, v).any()
    assert isinstance(got, pd.DataFrame) and not math.isnan(got["q50"].sum())

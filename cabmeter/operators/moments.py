"""Sums of products that add up, so that one scan serves least-squares fits on many sets of rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.models import LinearFit


@dataclass(frozen=True)
class Moments:
    """Count, sums, products and ranges of the features and the label, as differences from ``centre``."""

    centre: np.ndarray
    rows: int
    sums: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.centre, self.rows + other.rows, self.sums + other.sums, self.products + other.products,
                       np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def fit(self, features: Sequence[str]) -> LinearFit:
        """Least squares with intercept; a constant feature gets weight 0."""
        shift = self.sums / self.rows
        spread = self.products / self.rows - np.outer(shift, shift)
        varies = np.flatnonzero(self.low[:-1] < self.high[:-1])
        weights = np.zeros(len(features))
        if len(varies):
            scale = np.sqrt(np.diag(spread)[varies])
            scale[scale == 0] = 1.0
            weights[varies] = np.linalg.lstsq(spread[np.ix_(varies, varies)] / np.outer(scale, scale),
                                              spread[varies, -1] / scale, rcond=None)[0] / scale
        means = self.centre + shift
        return LinearFit(tuple(features), float(means[-1] - weights @ means[:-1]), tuple(weights.tolist()))


def moments_by_group(df: DataFrame, features: Sequence[str], label: str, group: str) -> dict[str, Moments]:
    """The moments of every group's rows, all about the same centre."""
    columns = [F.col(c).cast("double") for c in (*features, label)]
    rows = df.select(F.col(group).alias("g"), *(c.alias(f"x{i}") for i, c in enumerate(columns))).dropna()
    size = len(columns)
    means = rows.agg(*(F.avg(f"x{i}") for i in range(size))).first()
    centre = np.array([m or 0.0 for m in means])
    near = rows.select("g", *((F.col(f"x{i}") - F.lit(float(centre[i]))).alias(f"x{i}") for i in range(size)))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = near.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), *(f(f"x{i}") for f in (F.sum, F.min, F.max) for i in range(size)),
        *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs)).collect()
    moments = {}
    for name, count, *values in found:
        sums, low, high = np.array(values[:3 * size]).reshape(3, size)
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, values[3 * size:], strict=True):
            products[i, j] = products[j, i] = value
        moments[name] = Moments(centre, count, sums, products, low, high)
    return moments

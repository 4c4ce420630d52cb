"""Nearest-centre labelling in the latitude-longitude degree plane.

The centres (zone centres or fitted cluster centres) are a small table whose
size is checked before use and which travels to the tasks inside the function
closure.  Labelling is a narrow, Arrow-batched NumPy evaluation over each
batch of rows: no join and no shuffle of the trips.  Few centres are all
compared; many are indexed on a grid that is searched ring by ring.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_CENTRES = 2_000_000
"""Default bound of a centre table, about 50 MB in each task's function."""
ROW_CHUNK = 4096
CENTRE_CHUNK = 1024
RINGS = 6
"""Rings of grid cells searched around a point before it is compared with all centres."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collect_centres(df: DataFrame, id_col: str, lat_col: str, lon_col: str,
                    max_centres: int = MAX_CENTRES) -> list[tuple[int, float, float]]:
    """Fetch a centre table to the driver after proving it is small."""
    rows = (df.select(F.col(id_col).cast("int"), F.col(lat_col).cast("double"),
                      F.col(lon_col).cast("double"))
            .limit(max_centres + 1).collect())
    if len(rows) > max_centres:
        raise ValueError(f"centre table has more than {max_centres} rows")
    if not rows:
        raise ValueError("centre table is empty")
    return sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)


def squared_distance(lat: Column, lon: Column, c_lat: float, c_lon: float) -> Column:
    dlat = lat - F.lit(c_lat)
    dlon = lon - F.lit(c_lon)
    return dlat * dlat + dlon * dlon


def _kernel(row_chunk: int, centre_chunk: int):
    """The nearest-centre search over arrays, built as a closure so that it is
    shipped to the Python workers by value with the function that uses it."""

    def search(lat, lon, ids, c_lat, c_lon):
        n = len(lat)
        best_i = np.zeros(n, dtype=np.int64)
        best_d = np.full(n, np.inf)
        for r0 in range(0, n, row_chunk):
            la = lat[r0:r0 + row_chunk, None]
            lo = lon[r0:r0 + row_chunk, None]
            rows = slice(r0, r0 + row_chunk)
            for c0 in range(0, len(ids), centre_chunk):
                dlat = la - c_lat[None, c0:c0 + centre_chunk]
                dlon = lo - c_lon[None, c0:c0 + centre_chunk]
                d = dlat * dlat + dlon * dlon
                j = np.argmin(d, axis=1)
                dj = d[np.arange(len(j)), j]
                better = dj < best_d[rows]
                best_d[rows] = np.where(better, dj, best_d[rows])
                best_i[rows] = np.where(better, j + c0, best_i[rows])
        return best_i, best_d

    return search


def _grid_kernel(ids: np.ndarray, c_lat: np.ndarray, c_lon: np.ndarray, row_chunk: int, centre_chunk: int, rings: int):
    """The same search through a grid over the centres, for large centre sets.

    The grid's lines lie at quantiles of the centres, so that no row or column of cells is
    crowded.  A point is done when its best centre is nearer than anything outside the
    searched cells.  Points far from all centres, such as zero coordinates, are compared with
    every centre, once per distinct point.
    """
    brute = _kernel(row_chunk, centre_chunk)
    # Of centres in the same place only the first can win.
    first = np.sort(np.unique(np.column_stack([c_lat, c_lon]), axis=0, return_index=True)[1])
    lines = max(1, int(np.sqrt(len(first) / 2)))
    steps = np.linspace(0, 1, lines + 1)[:-1]
    edges = [np.unique(np.quantile(c[first], steps, method="lower")) for c in (c_lat, c_lon)]
    width = len(edges[1])

    def cell(values, axis):
        return np.maximum(np.searchsorted(edges[axis], values, "right") - 1, 0)

    cells = cell(c_lat[first], 0) * width + cell(c_lon[first], 1)
    order = first[np.argsort(cells, kind="stable")]
    starts = np.searchsorted(np.sort(cells), np.arange(len(edges[0]) * width + 1))
    low, high = ([np.append(-np.inf, e[1:]) for e in edges], [np.append(e[1:], np.inf) for e in edges])

    def search(lat, lon):
        best_i, best_d = np.full(len(lat), len(ids)), np.full(len(lat), np.inf)
        row, col = cell(lat, 0), cell(lon, 1)
        active = np.arange(len(lat))
        for ring in range(rings):
            for down in range(-ring, ring + 1):
                for right in range(-ring, ring + 1) if abs(down) == ring else (-ring, ring):
                    r, c = row[active] + down, col[active] + right
                    inside = (r >= 0) & (r < len(edges[0])) & (c >= 0) & (c < width)
                    points, at = active[inside], r[inside] * width + c[inside]
                    place, end = starts[at], starts[at + 1]
                    while len(points):
                        held = place < end
                        points, place, end = points[held], place[held], end[held]
                        centre = order[place]
                        dlat, dlon = lat[points] - c_lat[centre], lon[points] - c_lon[centre]
                        d = dlat * dlat + dlon * dlon
                        better = (d < best_d[points]) | ((d == best_d[points]) & (centre < best_i[points]))
                        best_d[points[better]], best_i[points[better]] = d[better], centre[better]
                        place = place + 1
            reach = np.full(len(active), np.inf)
            for axis, (values, own) in enumerate(((lat, row), (lon, col))):
                last = len(edges[axis]) - 1
                with np.errstate(invalid="ignore"):  # infinite coordinates stay active
                    reach = np.minimum(reach, values[active] - low[axis][np.maximum(own[active] - ring, 0)])
                    reach = np.minimum(reach, high[axis][np.minimum(own[active] + ring, last)] - values[active])
            active = active[~(best_d[active] < reach * reach * (1 - 1e-12))]
            if not len(active):
                return best_i, best_d
        points, back = np.unique(np.column_stack([lat[active], lon[active]]), axis=0, return_inverse=True)
        found = brute(points[:, 0], points[:, 1], ids, c_lat, c_lon)
        best_i[active], best_d[active] = (x[back.ravel()] for x in found)
        return best_i, best_d

    return search


def nearest_arrays(lat: np.ndarray, lon: np.ndarray, ids: np.ndarray, c_lat: np.ndarray,
                   c_lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index into the centres and squared distance of each point's nearest centre.

    Centres must be in ascending id order, so the first minimum is the
    smallest id.  Rows are taken in chunks and centres in blocks, so memory
    stays bounded.  Sets of more than one block are searched through a grid.
    """
    return _searcher(ids, c_lat, c_lon)(lat, lon)


def _searcher(ids: np.ndarray, c_lat: np.ndarray, c_lon: np.ndarray):
    if len(ids) > CENTRE_CHUNK:
        return _grid_kernel(ids, c_lat, c_lon, ROW_CHUNK, CENTRE_CHUNK, RINGS)
    every = _kernel(ROW_CHUNK, CENTRE_CHUNK)
    return lambda lat, lon: every(lat, lon, ids, c_lat, c_lon)


_NEAREST_TYPE = T.StructType([T.StructField("id", T.IntegerType()),
                              T.StructField("d", T.DoubleType())])


def nearest_udf(centres: Sequence[tuple[int, float, float]]):
    """Vectorised UDF (lat, lon) -> struct(id, d) of the nearest centre; null when unusable."""
    ordered = sorted(centres)
    ids = np.array([c[0] for c in ordered], dtype=np.int64)
    c_lat = np.array([c[1] for c in ordered], dtype=np.float64)
    c_lon = np.array([c[2] for c in ordered], dtype=np.float64)
    search = _searcher(ids, c_lat, c_lon)

    @F.pandas_udf(_NEAREST_TYPE)
    def nearest(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        la = lat.to_numpy(dtype=np.float64, na_value=np.nan)
        lo = lon.to_numpy(dtype=np.float64, na_value=np.nan)
        bad = np.isnan(la) | np.isnan(lo)
        idx, dist = search(np.where(bad, 0.0, la), np.where(bad, 0.0, lo))
        out = pd.DataFrame({"id": pd.array(ids[idx], dtype="Int32"), "d": dist})
        out.loc[bad, "id"] = pd.NA
        out.loc[bad, "d"] = np.nan
        return out

    return nearest


def with_nearest(df: DataFrame, lat: str | Column, lon: str | Column,
                 centres: Sequence[tuple[int, float, float]], id_col: str,
                 distance_col: str | None = None) -> DataFrame:
    """Add the id of the nearest centre (ties to the smaller id) and, optionally,
    the squared distance to it; both are null when a coordinate is null or NaN."""
    la, lo = _col(lat).cast("double"), _col(lon).cast("double")
    usable = la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
    tmp = f"__{id_col}_nearest"
    out = df.withColumn(tmp, nearest_udf(centres)(la, lo))
    out = out.withColumn(id_col, F.when(usable, F.col(f"{tmp}.id")))
    if distance_col:
        out = out.withColumn(distance_col, F.when(usable, F.col(f"{tmp}.d")))
    return out.drop(tmp)


def grid_cell(value: str | Column, size: float) -> Column:
    """Index of the cell of width ``size`` holding a value (floor division)."""
    return F.floor(_col(value) / F.lit(float(size))).cast("bigint")

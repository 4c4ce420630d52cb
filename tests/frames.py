"""Order-insensitive comparison of a Spark result with a pandas frame."""

import numpy as np
import pandas as pd


def _kind(col: pd.Series) -> str:
    if col.dtype.kind == "M":
        return "t"
    if col.dtype.kind in "iufb" or str(col.dtype)[:1] in "IUFB":
        return "n"
    return "s"


def _canon(df: pd.DataFrame) -> tuple[pd.DataFrame, dict]:
    df = df.copy()
    kinds = {c: _kind(df[c]) for c in df.columns}
    for c, k in kinds.items():
        if k == "t":
            df[c] = df[c].astype("datetime64[us]").astype(str)
        elif k == "n":
            df[c] = pd.to_numeric(df[c], errors="coerce").astype("float64")
        else:
            df[c] = df[c].astype(object).where(df[c].notna(), None).astype(str)
    return df, kinds


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-7) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if len(got) == 0:
        return
    a, kinds = _canon(got)
    b, _ = _canon(want.set_axis(got.columns, axis=1))
    order = list(a.columns)
    rounded = {c: 4 for c in a.columns if kinds[c] == "n"}
    a = a.loc[a.round(rounded).sort_values(order, na_position="first").index].reset_index(drop=True)
    b = b.loc[b.round(rounded).sort_values(order, na_position="first").index].reset_index(drop=True)
    for c in a.columns:
        if kinds[c] == "n":
            ok = np.isclose(a[c].to_numpy(), b[c].to_numpy(), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = (a[c] == b[c]).to_numpy()
        assert ok.all(), (c, a.loc[~ok, c].head(3).tolist(), b.loc[~ok, c].head(3).tolist())

"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("vital_samples", "recordings", "protocol_schedule", "gaze_frames", "landing_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _same(a, b, tol: float) -> bool:
    a_na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_na = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if a_na or b_na:
        return a_na and b_na
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    """Same key set and, per key, the same values within ``tol`` (relative)."""
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    )
    want = want[list(got.columns)]
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    assert not got.duplicated(key).any(), "duplicate keys in result"
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (x, y) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            x = None if x is pd.NA else x
            y = None if y is pd.NA else y
            if hasattr(x, "to_pydatetime"):
                x = x.to_pydatetime()
            if hasattr(y, "to_pydatetime"):
                y = y.to_pydatetime()
            if not _same(x, y, tol):
                bad.append((c, g.loc[i, key].tolist(), x, y))
                break
    assert not bad, f"values differ: {bad[:5]}"

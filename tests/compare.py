"""Row-set comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    try:
        if v is None or pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, str)):
        return v
    if hasattr(v, "year"):
        return pd.Timestamp(v).isoformat()
    try:
        f = float(v)
    except (TypeError, ValueError):
        return v
    return f


def _rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)),
                  key=lambda r: tuple("" if v is None else str(v) if not isinstance(v, float) else f"{v:.6f}" for v in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert va == vb, (ra, rb)

"""Compare a Spark job with its SQL statement run by DuckDB on the same tables."""

import math
import os

import duckdb
import pandas as pd

from tests.conftest import TABLES


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9, key=None):
    """Same columns, same row count and equal rows (floats within tolerance)."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    assert len(got) == len(want), (len(got), len(want))
    key_idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    g = sorted(_rows(got, cols), key=lambda r: _sort_key([r[i] for i in key_idx]))
    w = sorted(_rows(want, cols), key=lambda r: _sort_key([r[i] for i in key_idx]))
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)

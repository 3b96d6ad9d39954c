"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("movies", "users", "ratings", "movie_lines", "user_lines", "rating_lines")


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_result(table_folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_folder}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if type(v).__name__ in ("int64", "int32"):
        return int(v)
    if type(v).__name__ in ("float64", "float32"):
        return float(v)
    if type(v).__name__ == "bool_":
        return bool(v)
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9) -> None:
    """Assert a Spark DataFrame has the same rows as ``expected`` (order ignored, floats close)."""
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = _rows([r.asDict() for r in spark_df.collect()], columns)
    want = _rows(expected.to_dict("records"), columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    key_idx = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in key_idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n got  {g}\n want {w}"

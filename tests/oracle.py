"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("projects", "subject_samples", "sample_run_results", "result_deliveries", "passing_projects", "passing_subject_samples",
          "passing_run_results")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.isoformat()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = pd.Timestamp(value).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), _rows(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    return list(pdf.columns), _rows(pdf)


def assert_matches(df, con, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert a == b, f"rows differ:\n spark {a}\n duck  {b}"
    return len(s_rows)

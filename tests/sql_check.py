"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import numbers
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(value).tz_localize(None) if pd.Timestamp(value).tzinfo else pd.Timestamp(value)
    return value


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows; doubles compared with a relative tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    # By declared type, since pandas turns whole numbers with nulls among them into floats.
    float_cols = [f.name for f in spark_df.schema if f.dataType.typeName() in ("double", "float", "decimal")]
    key_cols = [c for c in got.columns if c not in float_cols]

    def rows(frame):
        out = []
        for rec in frame.itertuples(index=False):
            out.append(tuple(_norm(v) for v in rec))
        return out

    idx = [list(got.columns).index(c) for c in key_cols]

    def sort_key(row):
        return tuple((v is None, str(float(v) if isinstance(v, numbers.Number) else v)) for v in (row[i] for i in idx))

    a = sorted(rows(got), key=sort_key)
    b = sorted(rows(expected), key=sort_key)
    for ra, rb in zip(a, b):
        for col, va, vb in zip(got.columns, ra, rb):
            if col in float_cols and va is not None and vb is not None:
                assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=1e-9), (col, ra, rb)
            else:
                assert va == vb or (pd.isna(va) and pd.isna(vb)), (col, ra, rb)

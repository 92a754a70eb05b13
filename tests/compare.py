"""Compare a Spark result with the rows an SQL statement gives over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd

TRIP_TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types"]


def sql_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, v)
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    if hasattr(v, "as_tuple"):
        return (1, float(v))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (1, float(v))
    return (1, str(v))


def _sort_key(row: tuple) -> tuple:
    return tuple((k, round(v, 6) if isinstance(v, float) else v) for k, v in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel_tol: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u[1], float) and isinstance(v[1], float):
                assert math.isclose(u[1], v[1], rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)

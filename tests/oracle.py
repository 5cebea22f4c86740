"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import json
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_rows(data_dir: str, query: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(query).df()


def _norm(v, digits: int):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _parse_json_columns(rows, columns, json_columns):
    idx = [columns.index(c) for c in json_columns]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if isinstance(r[i], str):
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return out


def assert_same_rows(spark_df, data_dir: str, query: str, digits: int = 6, json_columns=()) -> int:
    """Assert the Spark rows equal the DuckDB rows as multisets; returns the row count.

    ``json_columns`` hold JSON text whose key order is free: they compare parsed.
    """
    expected = duckdb_rows(data_dir, query)
    got_rows = _parse_json_columns(spark_rows(spark_df), spark_df.columns, json_columns)
    want_rows = _parse_json_columns(
        [tuple(r) for r in expected.astype(object).itertuples(index=False)], spark_df.columns, json_columns
    )
    got = normalized(got_rows, digits)
    want = normalized(want_rows, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert spark_df.columns == list(expected.columns)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark  {g}\n duckdb {w}"
    return len(got)

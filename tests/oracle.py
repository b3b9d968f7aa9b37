"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if path.is_dir() else ''}')")
    return con


def _plain(x):
    """JSON values compared by value: integral floats as integers."""
    if isinstance(x, float) and x.is_integer():
        return int(x)
    if isinstance(x, dict):
        return {k: _plain(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_plain(v) for v in x]
    return x


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Means of millisecond times often end in a 5 at the seventh digit.
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(v).isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(_plain(json.loads(v)), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def compare(df, con, sql: str) -> tuple[bool, str]:
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(df.select(*cols))
    a, b = Counter(got), Counter(expected)
    if a == b:
        return True, f"{len(got)} rows match"
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    return False, (f"spark {len(got)} rows, sql {len(expected)} rows; "
                   f"missing {missing}; extra {extra}")

"""Comparison helpers: Spark results against DuckDB reference SQL or literal rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("ledger_events", "persons", "managers", "currencies", "client_feed",
                "currency_feed", "recent_events", "manager_requests", "client_requests", "currency_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return v
    except ImportError:
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    from decimal import Decimal
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    gs = sorted(got, key=_key)
    ws = sorted(want, key=_key)
    for g, w in zip(gs, ws):
        assert len(g) == len(w), f"{label}: row width {g} vs {w}"
        assert all(_close(a, b) for a, b in zip(g, w)), f"{label}: {g} != {w}"


def assert_matches_sql(df, con, sql: str, label: str = "") -> None:
    cols, want = rows_of_sql(con, sql)
    assert list(df.columns) == list(cols), f"{label}: columns {df.columns} vs {cols}"
    assert_same_rows(rows_of_spark(df), want, label)

"""Helpers for comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "web_events", "devices", "ip_ranges", "purchases", "actor_films", "games",
    "game_details", "matches", "match_details", "medals_matches_players", "maps", "medals",
    "late_web_events", "report_loads",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9, as_map: bool = False):
    """Comparable plain-Python form of a value from Spark or DuckDB.

    Spark maps and DuckDB structs both arrive as dicts: a map becomes sorted
    (key, value) pairs, a struct its values in field order.
    """
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        if as_map:
            return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=lambda kv: str(kv[0])))
        return tuple(norm(x, digits, as_map) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits, as_map) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits, as_map) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x, as_map=True) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, as_map: bool = False) -> list[tuple]:
    return [tuple(norm(x, as_map=as_map) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    if g == w:
        return ""
    from collections import Counter
    cg, cw = Counter(g), Counter(w)
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    return f"rows {len(g)} vs {len(w)}; unexpected {extra}; missing {missing}"

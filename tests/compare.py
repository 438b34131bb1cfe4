"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

FEED_TABLE_NAMES = [
    "critic_scores", "audience_ratings", "domestic_gross", "international_gross", "film_financials",
    "corrections", "feed_files", "feed_registry", "film_listings", "events",
]


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}") + 0.0
    if isinstance(v, Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff_rows(actual, expected, limit: int = 5) -> list[str]:
    """Differences between two row multisets, as readable lines (empty if equal)."""
    a, e = normalise_rows(actual), normalise_rows(expected)
    if a == e:
        return []
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    only_a = list((ca - ce).elements())
    only_e = list((ce - ca).elements())
    out = [f"rows: spark {len(a)} duckdb {len(e)}; only spark {len(only_a)}, only duckdb {len(only_e)}"]
    out += [f"  spark : {r}" for r in only_a[:limit]]
    out += [f"  duckdb: {r}" for r in only_e[:limit]]
    return out

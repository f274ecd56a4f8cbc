"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("purchase_records", "purchase_lines", "edge_lines", "orders", "lineitem", "customer", "nation", "region")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, base_dir: str, sql: str, rel_tol: float = 1e-6) -> str | None:
    """None when the two results hold the same rows (as multisets), else a short description."""
    cols, expected = duckdb_rows(base_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalized(got_rows), normalized(expected)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    # Allow tiny floating differences (means computed in a different order).
    if sum(only_a.values()) == sum(only_b.values()):
        la, lb = sorted(only_a.elements(), key=repr), sorted(only_b.elements(), key=repr)
        def close(x, y):
            return all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=rel_tol, abs_tol=1e-6))
                for p, q in zip(x, y)
            )
        if all(close(x, y) for x, y in zip(la, lb)):
            return None
    return (
        f"{len(got_rows)} rows vs {len(expected)} expected; only in Spark: {list(only_a.elements())[:3]}; "
        f"only in reference: {list(only_b.elements())[:3]}"
    )

"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["person_records", "wire_records", "events", "log_events", "log_lines", "timer_cancels"]


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of(rel.fetchall())


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    """Empty when equal, else a short description of the difference."""
    if spark_rows == sql_rows:
        return ""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")

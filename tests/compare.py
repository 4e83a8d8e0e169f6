"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "import_lines", "text_lines", "people_lines", "people_json", "kv_pairs", "cell_puts", "row_deletes",
    "cell_families", "stream_lines", "topic_records", "lookup_requests",
]


def normalize(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return "hex:" + bytes(value).hex()
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def differences(spark_df, data_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Empty when the Spark rows equal the SQL rows as a multiset, column names included."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
    got = Counter(tuple(normalize(v) for v in row) for row in spark_df.collect())
    want = Counter(tuple(normalize(v) for v in row) for row in expected)
    extra, missing = got - want, want - got
    if extra or missing:
        problems.append(f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:limit]}")
        problems.append(f"{sum(missing.values())} missing rows, e.g. {list(missing)[:limit]}")
    return problems

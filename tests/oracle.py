"""Compare a Spark result with an expected-result DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("book_records", "reader_records", "rating_records", "rating_updates", "csv_exports", "country_aliases")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            v = v.replace(tzinfo=None)
        except TypeError:
            pass
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 6, ordered: bool = False) -> None:
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    if ordered:
        assert a == b, f"first differences: {[(x, y) for x, y in zip(a, b) if x != y][:5]}"
        return
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    assert ca == cb, f"rows {len(a)} vs {len(b)}; only in spark: {only_a}; only in expected: {only_b}"


def check_against_sql(df, sf_dir: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    con = duck(sf_dir)
    expected = con.execute(sql).fetchall()
    assert_same_rows(rows_of_spark(df), expected, digits, ordered)

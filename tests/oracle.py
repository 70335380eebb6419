"""Compare Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from clubhouse.schema import TABLES


def duck(sf_dir: str, sql: str, tables=tuple(TABLES)) -> list[tuple]:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple]) -> None:
    got = Counter(tuple(norm(v) for v in r) for r in spark_rows)
    want = Counter(tuple(norm(v) for v in r) for r in duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )

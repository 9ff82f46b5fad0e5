"""Comparing a Spark result with an expected set of rows, order ignored."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df: DataFrame, expected: Counter, columns: list[str] | None = None) -> None:
    if columns is not None:
        assert df.columns == columns, df.columns
    got = rows_of(df)
    if got != expected:
        missing = expected - got
        extra = got - expected
        raise AssertionError(
            f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;"
            f" missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
        )

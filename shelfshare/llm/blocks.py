"""Comparing a set of vectors with all vectors, one pair of blocks at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192  # rows in a block, about
QUERY_ROWS = 16384  # queries compared with a block at once, about


def whole(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component, NULL if one is NULL or not finite."""
    number = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(number(x) * scale)))


def matrix(rows: pd.DataFrame) -> np.ndarray:
    """The vectors of some rows of equal width as a matrix of doubles."""
    return np.array(rows["vector"].tolist(), dtype=np.float64).reshape(len(rows), -1)


def compared(rows: DataFrame, queries: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare(rows, queries)`` returns for every pair of blocks.

    Both tables have ``vec_id`` and ``vector``; only vectors of the same width
    meet. Rows and queries are dealt into blocks by the hash of their id, and
    each pair of blocks is one task's work, so no task's memory grows with
    the tables.
    """
    blocks, parts = -(-rows.count() // BLOCK_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = ["__block", "__part", "__width"]
    width = F.size("vector")
    left = rows.withColumn("__width", width).withColumn("__block", deal(blocks)).withColumn("__part", every(parts))
    fresh = queries.toDF(*queries.columns)  # both tables may come from one
    right = fresh.withColumn("__width", width).withColumn("__part", deal(parts)).withColumn("__block", every(blocks))
    empty = pd.DataFrame({f.split()[0]: [] for f in schema.split(", ")})
    meet = lambda a, b: compare(a, b) if len(a) and len(b) else empty
    return left.groupBy(*place).cogroup(right.groupBy(*place)).applyInPandas(meet, schema)


def best(found: DataFrame, per: list[str], k: int) -> DataFrame:
    """The k rows of highest ``score`` for each key, ties to the smaller vec_id, numbered by ``rank``."""
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

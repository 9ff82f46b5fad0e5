"""Running totals and running minima over ordered rows of each key, split into chunks.

A window partitioned by key alone puts all rows of a key into one task, and
one member may hold a large share of all requests. Here the rows of a key are
cut into consecutive chunks (for example the hour of the request time). Each
chunk is scanned on its own, and a small table with one row per (key, chunk)
carries the totals of all earlier chunks, so no task holds more than one
chunk of one key, and the per-chunk table grows only with keys times chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = (Window.unboundedPreceding, -1)
_UPTO = (Window.unboundedPreceding, Window.currentRow)


def running_sums(
    df: DataFrame,
    key: Sequence[str],
    chunk: str,
    order: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add, for each ``name`` in ``values``, the inclusive running sum ``name``.

    Rows are ordered by ``chunk`` and then ``order`` within each key; chunk
    values must increase with ``order``.
    """
    within = Window.partitionBy(*key, chunk).orderBy(*order).rowsBetween(*_UPTO)
    staged = df
    for name, v in values.items():
        staged = staged.withColumn(f"_v_{name}", v).withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(within))
    totals = staged.groupBy(*key, chunk).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*key).orderBy(chunk).rowsBetween(*_BEFORE)
    offsets = totals.select(
        *key, chunk, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values]
    )
    out = staged.join(offsets, [*key, chunk])
    for n in values:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.col(f"_in_{n}")).drop(f"_v_{n}", f"_in_{n}", f"_o_{n}")
    return out


def running_min_before(
    df: DataFrame,
    key: Sequence[str],
    chunk: str,
    order: Sequence[Column],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the minimum of ``value`` over the key's earlier rows (NULL for the first)."""
    within = Window.partitionBy(*key, chunk).orderBy(*order).rowsBetween(*_BEFORE)
    staged = df.withColumn("_m_in", F.min(value).over(within))
    mins = staged.groupBy(*key, chunk).agg(F.min(value).alias("_m_t"))
    before = Window.partitionBy(*key).orderBy(chunk).rowsBetween(*_BEFORE)
    offsets = mins.select(*key, chunk, F.min("_m_t").over(before).alias("_m_o"))
    out = staged.join(offsets, [*key, chunk])
    return out.withColumn(name, F.least("_m_in", "_m_o")).drop("_m_in", "_m_o")

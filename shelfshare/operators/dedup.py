"""Collapsing repeated rows and merging re-sent versions of a keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows once. A hash aggregate with map-side combine."""
    return df.distinct()


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    drop_ties: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (compared left to right).

    Identical rows collapse first. Each key's greatest ``order`` tuple is found
    with a map-side combined aggregation and joined back, so a key with very
    many versions is not gathered into one task. With ``drop_ties`` a key
    whose different rows share the greatest tuple is left out; without it,
    ``order`` must cover every non-key column so that the greatest row is unique.
    """
    rows = df.distinct()
    ordered = F.struct(*[F.col(c) for c in order])
    best = rows.groupBy(*key).agg(F.max(ordered).alias("_best"))
    top = rows.join(best, list(key)).where(ordered == F.col("_best")).drop("_best")
    if not drop_ties:
        return top
    counts = top.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    return top.join(counts, list(key), "left_semi")

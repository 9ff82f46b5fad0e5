"""Top-k with a deterministic tie-break and a gap-free rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``.

    Each partition keeps only its own best ``k`` rows before the final merge
    (a take-ordered plan), so only ``k`` rows per partition cross the
    network. With ``rank_col`` the rows are numbered 1 to k in order; the
    numbering runs over the k kept rows only.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))

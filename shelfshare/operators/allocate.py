"""Serving ordered requests from two shared stocks at once.

Each request draws on one stock of either kind, for example a title's copies
and a member's points, and gets as much as it wants and both still hold. What
is left for a request depends on all earlier requests of either stock, and
through them on others, so a plain walk would go through all requests in one
task. Here every request has a lower and an upper bound of what it gets. What
earlier requests get at most and at least bounds what is left, which narrows
the bounds of all requests side by side, until they meet everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.operators.scan import running_sums
from shelfshare.sources.store import checkpointed


def allocate(requests: DataFrame, one: str, other: str, chunk: str, order: Sequence[Column]) -> DataFrame:
    """Add ``granted``: what each request gets when served one after another.

    ``requests`` has the stocks' keys ``one`` and ``other``, their sizes
    ``<one>_stock`` and ``<other>_stock``, and ``wanted``. ``order`` tells all
    rows apart, and ``chunk`` increases with it (see ``running_sums``). Requests that
    get nothing are left out.

    A pass settles at least the first open request of every group of linked
    stocks. In practice most are settled in the first few passes, since a request
    stays open only while an earlier open one competes for something scarce.
    """
    keys = (one, other)
    stock = {k: F.greatest(F.coalesce(F.col(f"{k}_stock"), F.lit(0)), F.lit(0)).cast("long") for k in keys}
    rows = requests.withColumns({f"{k}_stock": stock[k] for k in keys})
    most = F.least(F.col("wanted").cast("long"), *[f"{k}_stock" for k in keys])
    rows = rows.withColumn("_high", most).where("_high > 0").withColumn("_low", F.lit(0).cast("long"))
    while True:
        rows = checkpointed(rows)
        if rows.where("_low < _high").isEmpty():
            return rows.withColumnRenamed("_high", "granted").drop("_low")
        for k in keys:
            rows = running_sums(rows, [k], chunk, order, {f"_{k}_low": F.col("_low"), f"_{k}_high": F.col("_high")})
        left = lambda k, bound: F.greatest(F.col(f"{k}_stock") - (F.col(f"_{k}{bound}") - F.col(bound)), F.lit(0))
        low = F.least("_high", *[left(k, "_high") for k in keys])
        high = F.least("_high", *[left(k, "_low") for k in keys])
        rows = rows.withColumns({"_low": low, "_high": high}).where("_high > 0").drop(*[f"_{k}{b}" for k in keys for b in ("_low", "_high")])

"""Moving long-taken copies out of the ledger while balances stay the same."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.functions.columns import ntz
from shelfshare.plans import metrics
from shelfshare.sources.store import exists

# The tables that an archived ledger consists of.
REMAINING, ARCHIVED, CARRIED = "books_on_stock", "archived_copies", "carried_balances"

# What each member gave and took among the archived copies.
ARCHIVE_LEDGER_SQL = """
WITH a AS (SELECT DISTINCT * FROM books_on_stock
           WHERE received_by IS NOT NULL AND updated_at < TIMESTAMP '2020-03-01 00:00:00'
             AND (reserved_by IS NULL OR reserved_by = received_by)),
m AS (SELECT received_from AS user_id, 1 AS d, 0 AS t FROM a UNION ALL SELECT received_by, 0, 1 FROM a)
SELECT user_id, SUM(d)::BIGINT AS donated, SUM(t)::BIGINT AS taken FROM m WHERE user_id IS NOT NULL GROUP BY user_id
"""


def earlier_sums(spark: SparkSession, folder: str) -> DataFrame | None:
    """The sums that an earlier archive left beside the ledger in ``folder``, if any."""
    path = f"{folder}/{CARRIED}.parquet"
    return spark.read.parquet(path) if exists(spark, path) else None


def archive_ledger(db: Mapping[str, DataFrame], before: dt.datetime, carried: DataFrame | None = None) -> dict[str, DataFrame]:
    """Split the ledger into the copies that may still matter and those done with.

    A copy is done with if it was taken, last changed earlier than ``before``
    and holds no reservation of another member. Returns the remaining ledger,
    the archived copies, and ``user_id, donated, taken`` summed over all
    archived copies. ``carried`` has such sums of earlier archives, which are
    added.
    """
    copies = metrics.ledger(db)
    done = F.col("received_by").isNotNull() & (F.col("updated_at") < ntz(before)) & F.coalesce(F.col("reserved_by") == F.col("received_by"), F.col("reserved_by").isNull())
    done = F.coalesce(done, F.lit(False))
    archived = copies.where(done)
    sums = metrics.member_flows({"books_on_stock": archived})
    if carried is not None:
        sums = sums.unionByName(carried).groupBy("user_id").agg(F.sum("donated").alias("donated"), F.sum("taken").alias("taken"))
    return {REMAINING: copies.where(~done), ARCHIVED: archived, CARRIED: sums}


def user_points(db: Mapping[str, DataFrame], carried: DataFrame) -> DataFrame:
    """Every member's points from a ledger whose archived copies ``carried`` sums up."""
    past = carried.select("user_id", (F.col("donated") - F.col("taken")).alias("past"))
    balance = F.col("balance") + F.coalesce("past", F.lit(0))
    return metrics.user_balances(db).join(past, "user_id", "left").select("user_id", F.greatest(balance, F.lit(0)).cast("long").alias("points"))

"""Merging repeated exports of keyed tables into one current row per key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.operators.dedup import latest_per_key

# One current row per copy: the latest change; copies with conflicting latest rows are left out.
LEDGER_LATEST_STATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM books_on_stock),
m AS (SELECT id, MAX(updated_at) AS u FROM r GROUP BY id),
top AS (SELECT r.* FROM r JOIN m ON m.id = r.id AND m.u = r.updated_at),
ok AS (SELECT id FROM top GROUP BY id HAVING COUNT(*) = 1)
SELECT top.* FROM top JOIN ok USING (id)
"""

# One current wish per member and title: latest change, then the larger count.
WISHLIST_UPSERT_SQL = """
SELECT id_users, id_books, wish_count, created_at, updated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id_users, id_books
                               ORDER BY updated_at DESC, wish_count DESC NULLS LAST, created_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM users_wishlists))
WHERE rn = 1
"""


def ledger_latest_state(db: Mapping[str, DataFrame]) -> DataFrame:
    """One current row per copy id: the row with the latest ``updated_at``.

    A copy whose different rows tie on the latest time is a key conflict and is
    left out. Applying the merge to its own output returns the same rows.
    """
    return latest_per_key(db["books_on_stock"], ["id"], ["updated_at"], drop_ties=True)


def wishlist_upsert(db: Mapping[str, DataFrame]) -> DataFrame:
    """One current wish per (member, title): the latest row, then the larger count (NULL lowest)."""
    w = db["users_wishlists"].withColumn("_count", F.coalesce(F.col("wish_count").cast("long"), F.lit(-(2**31) - 1)))
    merged = latest_per_key(w, ["id_users", "id_books"], ["updated_at", "_count", "created_at"])
    return merged.drop("_count")

"""Turning wishes into reservations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.functions.columns import AS_OF
from shelfshare.operators.allocate import allocate
from shelfshare.operators.scan import running_sums
from shelfshare.operators.update import update_rows
from shelfshare.plans import merges, metrics
from shelfshare.sources.tables import with_tables

# Copies of a title are numbered in pieces of this many ids, so that a title with very many copies is not one task's work.
IDS_PER_CHUNK = 100_000


def open_wishes(db: Mapping[str, DataFrame]) -> DataFrame:
    """``id_users, id_books, wanted, since``: each pair's current count and the day it was first wished."""
    since = db["users_wishlists"].groupBy("id_users", "id_books").agg(F.min("created_at").alias("since"))
    current = merges.wishlist_upsert(db).select("id_users", "id_books", F.col("wish_count").cast("long").alias("wanted"))
    return current.where("wanted > 0").join(since, ["id_users", "id_books"])


def reserve_wished_copies(db: Mapping[str, DataFrame]) -> DataFrame:
    """``copy_id, id_books, user_id``: free copies reserved for those who wish them.

    Wishes are served from the oldest to the newest, then by member and title.
    Each gets as many copies as it wants, as long as the title has free ones
    and the member has points that no open reservation needs; a wish served
    in part keeps its copies. A title's copies go out by ascending id.
    """
    free = metrics.ledger(db, "id_books", "reserved_by", "received_by", where=F.expr("reserved_by IS NULL AND received_by IS NULL AND id_books IS NOT NULL"))
    copies = free.select("id_books", F.col("id").alias("copy_id"), F.floor(F.col("id") / IDS_PER_CHUNK).alias("_piece"))
    stock = copies.groupBy("id_books").agg(F.count("*").alias("id_books_stock"))
    allowance = metrics.user_points(db).join(metrics.open_reservations(db), "user_id")
    allowance = allowance.select(F.col("user_id").alias("id_users"), (F.col("points") - F.col("reserved")).alias("id_users_stock"))
    wishes = open_wishes(db).join(stock, "id_books").join(allowance.where("id_users_stock > 0"), "id_users")
    order = [F.col("since"), F.col("id_users"), F.col("id_books")]
    granted = allocate(wishes.withColumn("_month", F.date_trunc("month", "since")), "id_books", "id_users", "_month", order)

    # The n-th copy that a title gives away is its n-th free copy.
    last = running_sums(granted, ["id_books"], "_month", order, {"_last": F.col("granted")})
    given = last.select("id_books", F.col("id_users").alias("user_id"), F.explode(F.sequence(F.col("_last") - F.col("granted") + 1, "_last")).alias("_n"))
    numbered = running_sums(copies, ["id_books"], "_piece", [F.col("copy_id")], {"_n": F.lit(1).cast("long")})
    return numbered.join(given, ["id_books", "_n"]).select("copy_id", "id_books", "user_id")


def with_reservations(db: Mapping[str, DataFrame], reserved: DataFrame, as_of: dt.datetime = AS_OF) -> dict[str, DataFrame]:
    """The snapshot whose ledger holds the reservations ``copy_id, user_id``."""
    changes = reserved.select(F.col("copy_id").alias("id"), F.col("user_id").alias("reserved_by"))
    return with_tables(db, books_on_stock=update_rows(metrics.ledger(db), changes, ["id"], as_of))

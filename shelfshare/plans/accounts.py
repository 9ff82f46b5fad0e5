"""Merging member accounts that the unique key on e-mails treats as one."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.functions.columns import AS_OF
from shelfshare.operators.dedup import latest_per_key
from shelfshare.plans import counters, merges, metrics
from shelfshare.sources.tables import with_tables

# Unicode's root collation at its first level: neither letter case nor accents count, white space and punctuation do.
SAME_LETTERS = "UNICODE_CI_AI"

MEMBER_REFERENCES: tuple[tuple[str, str], ...] = (
    ("books_on_stock", "received_from"),
    ("books_on_stock", "reserved_by"),
    ("books_on_stock", "received_by"),
    ("users_wishlists", "id_users"),
    ("users_comments", "id_users"),
    ("books_rating", "id_users"),
    ("exchange_requests", "user_id"),
)


def merged_accounts(users: DataFrame, collation: str | None = SAME_LETTERS) -> DataFrame:
    """``user_id, kept_id`` of every account whose e-mail a smaller id has too.

    E-mails are compared by the named collation, or exactly if it is None.
    Accounts without an e-mail are never merged.
    """
    email = F.collate("e_mail", collation) if collation else F.col("e_mail")
    keyed = users.where("e_mail IS NOT NULL").select(F.col("id").alias("user_id"), email.alias("_key"))
    shared = keyed.groupBy("_key").agg(F.min("user_id").alias("kept_id"), F.max("user_id").alias("_last")).where("kept_id < _last")
    return keyed.join(shared, "_key").where("user_id > kept_id").select("user_id", "kept_id").distinct()


def merge_accounts(db: Mapping[str, DataFrame], merged: DataFrame, as_of: dt.datetime = AS_OF) -> dict[str, DataFrame]:
    """The snapshot in which the accounts of ``merged`` (user_id, kept_id) are one.

    Merged accounts are removed, and whatever named them names the account kept.
    Where that gives an account several wishes or ratings for one title, the
    latest stays. The kept accounts' point counters are refreshed. Other
    members' rows don't change.
    """
    new = {"books_on_stock": metrics.ledger(db)}
    for table, column in MEMBER_REFERENCES:
        rows = new.get(table, db[table])
        moved = merged.select(F.col("user_id").alias(column), F.col("kept_id").alias("_kept"))
        new[table] = rows.join(moved, column, "left").withColumn(column, F.coalesce("_kept", column)).select(*db[table].columns)

    kept = merged.select(F.col("kept_id").alias("id_users")).distinct()
    theirs = lambda table, how: new[table].join(kept, "id_users", how)
    wishes = merges.wishlist_upsert({"users_wishlists": theirs("users_wishlists", "left_semi")})
    labelled = theirs("books_rating", "left_semi").withColumn("_label", F.coalesce("rating", F.lit("")))
    ratings = latest_per_key(labelled, ["id_users", "id_books"], ["updated_at", "created_at", "_label"]).drop("_label")
    new["users_wishlists"] = theirs("users_wishlists", "left_anti").unionByName(wishes)
    new["books_rating"] = theirs("books_rating", "left_anti").unionByName(ratings)

    new["users"] = db["users"].join(merged.select(F.col("user_id").alias("id")), "id", "left_anti")
    after = with_tables(db, **new)
    return with_tables(after, users=counters.refresh_user_points(after, kept.withColumnRenamed("id_users", "id"), as_of))


def merge_report(db: Mapping[str, DataFrame], after: Mapping[str, DataFrame], merged: DataFrame) -> DataFrame:
    """Per account before the merge: the account kept, and its points, wished and rated titles after it."""
    accounts = db["users"].select(F.col("id").alias("user_id")).join(merged, "user_id", "left")
    accounts = accounts.select("user_id", F.coalesce("kept_id", "user_id").alias("kept_id"))
    titles = lambda table, name: after[table].select(F.col("id_users").alias("kept_id"), "id_books").distinct().groupBy("kept_id").agg(F.count("id_books").alias(name))
    out = accounts.join(metrics.user_points(after).withColumnRenamed("user_id", "kept_id"), "kept_id", "left")
    out = out.join(titles("users_wishlists", "wished_titles"), "kept_id", "left").join(titles("books_rating", "rated_titles"), "kept_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return out.select("user_id", "kept_id", "points", count("wished_titles"), count("rated_titles"))

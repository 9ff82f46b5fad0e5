"""Deleting and re-keying parents with their declared consequences.

Deleting a member removes their wishes, ratings and the copies they hold, and
clears them as donor, reserver and comment writer. Deleting a title removes
its links, wishes, comments and ratings and clears it on its ledger copies.
Re-keying titles moves every reference along. No table that loses rows has
children of its own, so each consequence is one join of a child to the keys.

Each function returns the new snapshot and one row of counts per affected
table: ``table_name, rows_removed, cells_cleared`` (repeated rows count each
time) or, for re-keying, ``table_name, column_name, values_changed``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.sources.tables import with_tables

STATS_SCHEMA = "table_name string, rows_removed long, cells_cleared long"


def _flag(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: ``column`` names one of ``keys``."""
    k = keys.select(F.col("id").alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(k, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _cascade(
    df: DataFrame, name: str, keys: DataFrame, remove_on: Sequence[str], clear_on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Remove rows whose ``remove_on`` column names a key; clear ``clear_on`` cells naming a key."""
    cols = df.columns
    flagged = df
    for c in list(remove_on) + list(clear_on):
        flagged = _flag(flagged, c, keys, f"_hit_{c}")
    removed = F.lit(False)
    for c in remove_on:
        removed = removed | F.col(f"_hit_{c}")
    flagged = flagged.withColumn("_removed", removed)
    cleared = F.lit(0)
    for c in clear_on:
        cleared = cleared + F.when(~F.col("_removed") & F.col(f"_hit_{c}"), 1).otherwise(0)
    stats = flagged.agg(
        F.lit(name).alias("table_name"),
        F.sum(F.col("_removed").cast("long")).alias("rows_removed"),
        F.sum(cleared).cast("long").alias("cells_cleared"),
    ).select("table_name", F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"), F.coalesce("cells_cleared", F.lit(0)).alias("cells_cleared"))
    kept = flagged.where(~F.col("_removed"))
    for c in clear_on:
        kept = kept.withColumn(c, F.when(F.col(f"_hit_{c}"), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)))
    return kept.select(*cols), stats


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delete_members(db: Mapping[str, DataFrame], ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the members in ``ids`` (column ``id``) and apply the consequences."""
    plan = {
        "users": (["id"], []),
        "books_on_stock": (["received_by"], ["received_from", "reserved_by"]),
        "users_wishlists": (["id_users"], []),
        "users_comments": ([], ["id_users"]),
        "books_rating": (["id_users"], []),
    }
    new, stats = {}, []
    for name, (remove_on, clear_on) in plan.items():
        new[name], s = _cascade(db[name], name, ids, remove_on, clear_on)
        stats.append(s)
    return with_tables(db, **new), _union(stats)


def delete_titles(db: Mapping[str, DataFrame], ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the titles in ``ids`` (column ``id``) and apply the consequences.

    Ledger copies of deleted titles stay, with the title cleared.
    """
    plan = {
        "books": (["id"], []),
        "books_authors": (["id_books"], []),
        "books_categories": (["id_books"], []),
        "books_on_stock": ([], ["id_books"]),
        "users_wishlists": (["id_books"], []),
        "users_comments": (["id_books"], []),
        "books_rating": (["id_books"], []),
    }
    new, stats = {}, []
    for name, (remove_on, clear_on) in plan.items():
        new[name], s = _cascade(db[name], name, ids, remove_on, clear_on)
        stats.append(s)
    return with_tables(db, **new), _union(stats)


TITLE_REFERENCES: tuple[tuple[str, str], ...] = (
    ("books", "id"),
    ("books_authors", "id_books"),
    ("books_categories", "id_books"),
    ("books_on_stock", "id_books"),
    ("users_wishlists", "id_books"),
    ("users_comments", "id_books"),
    ("books_rating", "id_books"),
)


def rekey_collisions(db: Mapping[str, DataFrame], mapping: DataFrame) -> DataFrame:
    """New ids that would collide: an existing id not itself re-keyed, or a new id given twice."""
    books = db["books"].select(F.col("id").alias("new_id"))
    moved = mapping.select(F.col("old_id").alias("new_id"))
    taken = books.join(moved, "new_id", "left_anti")
    clash = mapping.select("new_id").join(taken, "new_id", "left_semi")
    twice = mapping.groupBy("new_id").agg(F.count_distinct("old_id").alias("n")).where(F.col("n") > 1).select("new_id")
    return clash.unionByName(twice)


def rekey_titles(db: Mapping[str, DataFrame], mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, bool]:
    """Change title ids by ``mapping`` (old_id, new_id) in every referencing column.

    The mapping is refused as a whole, changing nothing, when a new id would
    collide. Returns the snapshot, counts of changed values and whether the
    mapping was applied.
    """
    m = mapping.select("old_id", "new_id").distinct()
    refused = rekey_collisions(db, m).limit(1).count() > 0
    new, stats = {}, []
    for name, column in TITLE_REFERENCES:
        df = db[name]
        if refused:
            n = F.lit(0).cast("long")
            stats.append(df.sparkSession.range(1).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), n.alias("values_changed")))
            continue
        j = df.join(m.withColumnRenamed("old_id", column), column, "left")
        stats.append(j.agg(F.count("new_id").cast("long").alias("values_changed")).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "values_changed"))
        new[name] = j.withColumn(column, F.coalesce("new_id", column)).select(*df.columns)
    return with_tables(db, **new), _union(stats), not refused

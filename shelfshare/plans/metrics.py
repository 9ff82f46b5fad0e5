"""Per-title and per-member metrics derived from the ledger and the ratings.

The exchange computes each of these for one id at a time; here each metric is
computed for every id at once with one aggregation and a join back to the
dimension, so ids without activity get their zero or NULL.

Identical rows of a table are one fact: every metric first collapses repeated
ledger, rating or wishlist rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.functions.columns import mean_hundredths, score_as_written, score_corrected

# Mean score per title on the exchange's own scale; the stored worst label and NULL score 4.
BOOK_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM books_rating),
s AS (
  SELECT id_books,
         SUM(CASE WHEN rating = 'Awful' THEN 0 WHEN rating = 'Bad' THEN 1 WHEN rating = 'Normal' THEN 2
                  WHEN rating = 'Good' THEN 3 ELSE 4 END) * 100 AS t,
         COUNT(*) AS n
  FROM r GROUP BY id_books)
SELECT b.id AS id_books,
       CAST(t // n + CASE WHEN 2 * (t % n) > n OR (2 * (t % n) = n AND (t // n) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 AS rating
FROM books b LEFT JOIN s ON s.id_books = b.id
"""

# Mean score per title with the label scale corrected; unknown labels are skipped.
BOOK_RATINGS_CORRECTED_SQL = """
WITH r AS (SELECT DISTINCT * FROM books_rating),
s AS (
  SELECT id_books,
         SUM(CASE WHEN rating = 'Awfull' THEN 0 WHEN rating = 'Bad' THEN 1 WHEN rating = 'Normal' THEN 2
                  WHEN rating = 'Good' THEN 3 WHEN rating = 'Perfect' THEN 4 END) * 100 AS t,
         COUNT(CASE WHEN rating IN ('Awfull', 'Bad', 'Normal', 'Good', 'Perfect') THEN 1 END) AS n
  FROM r GROUP BY id_books)
SELECT b.id AS id_books,
       CASE WHEN n > 0 THEN
         CAST(t // n + CASE WHEN 2 * (t % n) > n OR (2 * (t % n) = n AND (t // n) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
       END AS rating
FROM books b LEFT JOIN s ON s.id_books = b.id
"""

# Point balance per member: copies donated minus copies taken, floored at zero.
USER_POINTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM books_on_stock),
d AS (SELECT received_from AS u, COUNT(*) AS n FROM l WHERE received_from IS NOT NULL GROUP BY 1),
t AS (SELECT received_by AS u, COUNT(*) AS n FROM l WHERE received_by IS NOT NULL GROUP BY 1)
SELECT us.id AS user_id, GREATEST(COALESCE(d.n, 0) - COALESCE(t.n, 0), 0)::BIGINT AS points
FROM users us LEFT JOIN d ON d.u = us.id LEFT JOIN t ON t.u = us.id
"""

# Copies of each title still on the shelf.
COPIES_AVAILABLE_SQL = """
WITH l AS (SELECT DISTINCT * FROM books_on_stock)
SELECT b.id AS id_books, COUNT(l.id)::BIGINT AS available
FROM books b LEFT JOIN l ON l.id_books = b.id AND l.received_by IS NULL
GROUP BY b.id
"""

# Open reservations per member, including copies another member took.
OPEN_RESERVATIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM books_on_stock)
SELECT u.id AS user_id, COUNT(l.id)::BIGINT AS reserved
FROM users u LEFT JOIN l ON l.reserved_by = u.id AND (l.received_by IS NULL OR l.received_by <> u.id)
GROUP BY u.id
"""


def ledger(db: Mapping[str, DataFrame], *columns: str, where: Column | None = None) -> DataFrame:
    """The copy ledger with identical rows once.

    With ``columns`` only ``id`` and those columns are read, one row per copy
    id: the tables promise that ledger rows sharing an id are copies of one
    row, so deduplicating on the id equals deduplicating whole rows while the
    scan reads only the columns a metric needs. Rows that break the promise
    are reported by the integrity checks and rejected by snapshot loading.
    For the same reason a ``where`` condition on those columns holds for all
    copies of a row or for none, so it is applied before deduplicating and
    reaches the Parquet scan as a pushed filter.
    """
    if not columns:
        return db["books_on_stock"].distinct()
    rows = db["books_on_stock"].select("id", *columns)
    if where is not None:
        rows = rows.where(where)
    return rows.dropDuplicates(["id"])


def title_scores(db: Mapping[str, DataFrame], scale: str = "as_written") -> DataFrame:
    """Per rated title: ``total`` score and ``n`` scored rows."""
    if scale not in ("as_written", "corrected"):
        raise ValueError(f"unknown scale {scale!r}")
    score = score_as_written() if scale == "as_written" else score_corrected()
    rows = db["books_rating"].distinct().select("id_books", score.alias("score"))
    if scale == "corrected":
        rows = rows.where(F.col("score").isNotNull())
    return rows.groupBy("id_books").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n"))


def rated_titles(db: Mapping[str, DataFrame], scale: str = "as_written") -> DataFrame:
    """``id_books, rating`` for every id that has a scored rating row, book or not."""
    s = title_scores(db, scale)
    return s.select("id_books", mean_hundredths("total", "n").alias("rating"))


def book_ratings(db: Mapping[str, DataFrame], scale: str = "as_written") -> DataFrame:
    """Mean rating of every title to two places, half to even; NULL when unrated.

    ``scale="as_written"`` reproduces the exchange's own scoring, in which the
    stored worst label and NULL score 4; ``"corrected"`` scores the labels 0
    to 4 and skips unknown values.
    """
    books = db["books"].select(F.col("id").alias("id_books"))
    return books.join(rated_titles(db, scale), "id_books", "left").select("id_books", "rating")


def book_ratings_corrected(db: Mapping[str, DataFrame]) -> DataFrame:
    return book_ratings(db, "corrected")


def member_flows(db: Mapping[str, DataFrame]) -> DataFrame:
    """``user_id, donated, taken`` for every member id named in the ledger.

    One pass over the ledger: each copy contributes a donation to its donor and
    a pickup to its holder; the sum is pre-aggregated on the map side, so a
    member who donates a large share of the copies costs no more than others.
    """
    l = ledger(db, "received_from", "received_by")
    moves = l.select(
        F.explode(
            F.array(
                F.struct(F.col("received_from").alias("user_id"), F.lit(1).alias("d"), F.lit(0).alias("t")),
                F.struct(F.col("received_by").alias("user_id"), F.lit(0).alias("d"), F.lit(1).alias("t")),
            )
        ).alias("m")
    ).select("m.*").where(F.col("user_id").isNotNull())
    return moves.groupBy("user_id").agg(F.sum("d").cast("long").alias("donated"), F.sum("t").cast("long").alias("taken"))


def standing(db: Mapping[str, DataFrame], ids: DataFrame) -> DataFrame:
    """``user_id, balance, open``: donated minus taken copies, not floored, and open
    reservations of the members in ``ids``; members whom the ledger does not name are left out."""
    waits = ~F.col("reserved_by").eqNullSafe(F.col("received_by"))
    roles = F.array(
        F.struct(F.col("received_from").alias("user_id"), F.lit(1).alias("balance"), F.lit(0).alias("open")),
        F.struct(F.col("received_by").alias("user_id"), F.lit(-1).alias("balance"), F.lit(0).alias("open")),
        F.struct(F.when(waits, F.col("reserved_by")).alias("user_id"), F.lit(0).alias("balance"), F.lit(1).alias("open")),
    )
    named = ledger(db, "received_from", "received_by", "reserved_by").select(F.explode(roles).alias("r")).select("r.*")
    named = named.where("user_id IS NOT NULL").join(ids.select("user_id").distinct(), "user_id", "left_semi")
    return named.groupBy("user_id").agg(F.sum("balance").alias("balance"), F.sum("open").alias("open"))


def user_balances(db: Mapping[str, DataFrame]) -> DataFrame:
    """``user_id, balance`` (donated minus taken, not floored) for every users row."""
    users = db["users"].select(F.col("id").alias("user_id"))
    f = member_flows(db)
    return users.join(f, "user_id", "left").select(
        "user_id", (F.coalesce("donated", F.lit(0)) - F.coalesce("taken", F.lit(0))).cast("long").alias("balance")
    )


def user_points(db: Mapping[str, DataFrame]) -> DataFrame:
    """Point balance of every member: copies donated minus copies taken, floored at 0."""
    return user_balances(db).select("user_id", F.greatest("balance", F.lit(0)).cast("long").alias("points"))


def copies_available(db: Mapping[str, DataFrame]) -> DataFrame:
    """Copies of every title still on the shelf (not taken); reserved copies count."""
    shelf = ledger(db, "id_books", "received_by", where=F.col("received_by").isNull()).groupBy("id_books").agg(F.count(F.lit(1)).alias("n"))
    books = db["books"].select(F.col("id").alias("id_books"))
    return books.join(shelf, "id_books", "left").select("id_books", F.coalesce("n", F.lit(0)).cast("long").alias("available"))


def open_reservation_counts(db: Mapping[str, DataFrame]) -> DataFrame:
    """``user_id, reserved`` for member ids with open reservations."""
    l = ledger(db, "reserved_by", "received_by", where=F.col("reserved_by").isNotNull())
    open_ = l.where(F.col("reserved_by").isNotNull() & ~F.col("received_by").eqNullSafe(F.col("reserved_by")))
    return open_.groupBy(F.col("reserved_by").alias("user_id")).agg(F.count(F.lit(1)).alias("reserved"))


def open_reservations(db: Mapping[str, DataFrame]) -> DataFrame:
    """Copies each member reserved and did not take themselves, 0 for none.

    A reservation on a copy that another member took stays open.
    """
    users = db["users"].select(F.col("id").alias("user_id"))
    return users.join(open_reservation_counts(db), "user_id", "left").select(
        "user_id", F.coalesce("reserved", F.lit(0)).cast("long").alias("reserved")
    )

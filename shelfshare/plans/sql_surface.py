"""The views and metrics by name, for users' own Spark SQL.

Registers the member profile, title catalogue and wishlist digest as
temporary views, the per-id metrics as temporary views, and SQL functions
that read them:

- ``book_rating(id)``: the title's mean rating on the exchange's own scale;
- ``user_points(id)``: the member's point balance;
- ``book_copies_available(id)``: the title's copies on the shelf;
- ``user_reserved_count(id)``: the member's open reservations.

Each function is a scalar subquery over its metric view. Spark rewrites the
subquery into a join, so calling a function over a whole table costs one
join, not one query per row.

``member_comment_report(id)`` is a table function. It returns the member's
comment report as rows, for one id or, with LATERAL, for each row of a table:

    SELECT u.id, r.* FROM vw_users_information u, LATERAL member_comment_report(u.id) r
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfshare.functions.columns import AS_OF
from shelfshare.plans import metrics, views

FUNCTIONS: tuple[tuple[str, str, str, str, str], ...] = (
    ("book_rating", "DOUBLE", "metric_book_ratings", "rating", "id_books"),
    ("user_points", "BIGINT", "metric_user_points", "points", "user_id"),
    ("book_copies_available", "BIGINT", "metric_copies_available", "available", "id_books"),
    ("user_reserved_count", "BIGINT", "metric_open_reservations", "reserved", "user_id"),
)

# A catalogue query through the registered functions.
SAMPLE_QUERY = """
SELECT c.id, c.name_book, book_rating(c.id) AS rating, book_copies_available(c.id) AS available
FROM vw_books_information c
"""

# Lines per author list in every member's comment report, through the table function.
COMMENT_LINES_QUERY = """
SELECT u.id AS user_id, r.book_author, COUNT(*) AS lines
FROM report_members u, LATERAL member_comment_report(u.id) r
GROUP BY u.id, r.book_author
"""

# The same counts from the tables themselves.
SQL_COMMENT_REPORT_SQL = f"""
SELECT user_id, book_author, COUNT(*) AS lines FROM ({views.USER_COMMENT_REPORT_SQL}) GROUP BY user_id, book_author
"""


def register(spark: SparkSession, db: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF) -> None:
    """Register the views, metric views and SQL functions in the session."""
    views.user_profiles(db, as_of).createOrReplaceTempView("vw_users_information")
    views.book_catalog(db).createOrReplaceTempView("vw_books_information")
    views.wishlist_digest(db).createOrReplaceTempView("vw_wishlists_information")
    metrics.book_ratings(db).createOrReplaceTempView("metric_book_ratings")
    metrics.user_points(db).createOrReplaceTempView("metric_user_points")
    metrics.copies_available(db).createOrReplaceTempView("metric_copies_available")
    metrics.open_reservations(db).createOrReplaceTempView("metric_open_reservations")
    for name, rtype, view, value, key in FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x BIGINT) RETURNS {rtype} "
            f"RETURN (SELECT FIRST({value}) FROM {view} WHERE {key} = x)"
        )
    register_comment_report(spark, db)


def register_comment_report(spark: SparkSession, db: Mapping[str, DataFrame]) -> None:
    """Register the table function ``member_comment_report``; an unknown or NULL id gives no rows."""
    views.comment_report_rows(db).createOrReplaceTempView("vw_comment_reports")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION member_comment_report(member BIGINT) "
        "RETURNS TABLE (comments STRING, book STRING, book_author STRING) "
        "RETURN SELECT comments, book, book_author FROM vw_comment_reports WHERE user_id = member"
    )


def sql_function_surface(spark: SparkSession, db: Mapping[str, DataFrame]) -> DataFrame:
    """Register everything and return the catalogue with ratings and shelf counts, through SQL."""
    register(spark, db)
    return spark.sql(SAMPLE_QUERY)


def sql_comment_report(spark: SparkSession, db: Mapping[str, DataFrame]) -> DataFrame:
    """Register the comment report and count its lines per member and author list, through SQL."""
    register_comment_report(spark, db)
    db["users"].select("id").createOrReplaceTempView("report_members")
    return spark.sql(COMMENT_LINES_QUERY)

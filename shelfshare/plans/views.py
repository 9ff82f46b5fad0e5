"""Denormalised views: member profiles, the title catalogue, wishlist digests
and the per-member comment report.

Many-to-many links are aggregated to one row per title before they are joined
to the title, so no join fans out. List items are sorted by text (code point
order) and then by id, which makes every list deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.functions.columns import AS_OF, age_years, display_name, gender_label, sorted_join

# Public member profile.
USER_PROFILES_SQL = """
SELECT id AS user_id,
       last_name || ' ' || first_name AS user_name,
       CASE WHEN male = 'м' THEN 'мужской' ELSE 'женский' END AS gender,
       date_of_birth,
       CAST(2021 - year(date_of_birth)
            - CASE WHEN 301 < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS age,
       e_mail, books_count
FROM users
"""

_AUTHOR_LIST_SQL = """
  SELECT id_books, string_agg(name, ', ' ORDER BY name, id) AS author FROM (
    SELECT DISTINCT ba.id_books, a.id, a.last_name || ' ' || a.first_name AS name
    FROM (SELECT DISTINCT * FROM books_authors) ba JOIN authors a ON a.id = ba.id_authors
  ) GROUP BY id_books
"""

# One row per title with publisher name and sorted category and author lists.
BOOK_CATALOG_SQL = f"""
WITH cat AS (
  SELECT id_books, string_agg(name_category, ', ' ORDER BY name_category, id) AS category FROM (
    SELECT DISTINCT bc.id_books, c.id, c.name_category
    FROM (SELECT DISTINCT * FROM books_categories) bc JOIN categories c ON c.id = bc.id_categories
  ) GROUP BY id_books),
auth AS ({_AUTHOR_LIST_SQL})
SELECT b.id, b.name_book, b.ISBN, b.anotation, b.publish_year, p.name_publisher,
       cat.category, auth.author, b.book_count
FROM books b
LEFT JOIN publishers p ON p.id = b.id_publishers
LEFT JOIN cat ON cat.id_books = b.id
LEFT JOIN auth ON auth.id_books = b.id
"""

# Per member: wished titles with their authors and counts, and the total count.
WISHLIST_DIGEST_SQL = f"""
WITH auth AS ({_AUTHOR_LIST_SQL}),
items AS (
  SELECT w.id_users, b.name_book || ' (' || auth.author || '): ' || CAST(w.wish_count AS VARCHAR) AS item, w.wish_count
  FROM (SELECT DISTINCT * FROM users_wishlists) w
  JOIN books b ON b.id = w.id_books
  JOIN auth ON auth.id_books = b.id
  WHERE w.wish_count IS NOT NULL),
agg AS (
  SELECT id_users, string_agg(item, ',\n' ORDER BY item) AS books_information, SUM(wish_count)::BIGINT AS total_books
  FROM items GROUP BY id_users)
SELECT u.last_name || ' ' || u.first_name AS user_name, u.id AS user_id, agg.books_information, agg.total_books
FROM users u LEFT JOIN agg ON agg.id_users = u.id
"""

# Per member: a header row, then the member's distinct (comment, title, authors) rows.
USER_COMMENT_REPORT_SQL = f"""
WITH auth AS ({_AUTHOR_LIST_SQL})
SELECT DISTINCT * FROM (
  SELECT id AS user_id, 'Пользователь: ' || (last_name || ' ' || first_name) AS comments,
         'ID: ' || CAST(id AS VARCHAR) AS book, CAST(NULL AS VARCHAR) AS book_author
  FROM users
  UNION ALL
  SELECT u.id, c.user_comment, b.name_book, auth.author
  FROM users u
  JOIN users_comments c ON c.id_users = u.id
  JOIN books b ON b.id = c.id_books
  LEFT JOIN auth ON auth.id_books = b.id)
"""


def user_profiles(db: Mapping[str, DataFrame], as_of: dt.date | dt.datetime = AS_OF) -> DataFrame:
    """Public member profile without the password hash.

    Gender reads 'мужской' for the stored code 'м' and 'женский' otherwise,
    also for NULL. Age is in completed years on ``as_of``.
    """
    u = db["users"]
    return u.select(
        F.col("id").alias("user_id"),
        display_name().alias("user_name"),
        gender_label().alias("gender"),
        "date_of_birth",
        age_years("date_of_birth", as_of).alias("age"),
        "e_mail",
        "books_count",
    )


def author_lists(db: Mapping[str, DataFrame]) -> DataFrame:
    """``id_books, author``: linked existing authors as 'last first', sorted, joined by ', '.

    Repeated link rows count once; two linked authors sharing a name both appear.
    """
    links = db["books_authors"].distinct()
    authors = db["authors"].select(F.col("id").alias("id_authors"), display_name().alias("name"))
    return links.join(authors, "id_authors").groupBy("id_books").agg(sorted_join("name", "id_authors", ", ").alias("author"))


def category_lists(db: Mapping[str, DataFrame]) -> DataFrame:
    """``id_books, category``: linked existing category names, sorted, joined by ', '."""
    links = db["books_categories"].distinct()
    cats = db["categories"].select(F.col("id").alias("id_categories"), "name_category")
    return links.join(cats, "id_categories").groupBy("id_books").agg(sorted_join("name_category", "id_categories", ", ").alias("category"))


def book_catalog(db: Mapping[str, DataFrame]) -> DataFrame:
    """One row per title: stored columns, publisher name, category and author lists.

    A title without a remaining list item gets NULL for that list.
    """
    b = db["books"]
    pubs = db["publishers"].select(F.col("id").alias("id_publishers"), "name_publisher")
    cats = category_lists(db).withColumnRenamed("id_books", "id")
    auths = author_lists(db).withColumnRenamed("id_books", "id")
    return (
        b.join(pubs, "id_publishers", "left")
        .join(cats, "id", "left")
        .join(auths, "id", "left")
        .select("id", "name_book", "ISBN", "anotation", "publish_year", "name_publisher", "category", "author", "book_count")
    )


def wishlist_digest(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per member: ``title (authors): count`` items joined by ',\\n', and their total.

    Only wishes for existing titles with at least one existing author make an
    item, and a NULL count drops its item; a member left with no item gets
    NULL and NULL.
    """
    w = db["users_wishlists"].distinct().where(F.col("wish_count").isNotNull())
    books = db["books"].select(F.col("id").alias("id_books"), "name_book")
    items = (
        w.join(books, "id_books")
        .join(author_lists(db), "id_books")
        .select(
            "id_users",
            F.concat("name_book", F.lit(" ("), "author", F.lit("): "), F.col("wish_count").cast("string")).alias("item"),
            "wish_count",
        )
    )
    agg = items.groupBy("id_users").agg(
        F.array_join(F.sort_array(F.collect_list("item")), ",\n").alias("books_information"),
        F.sum("wish_count").cast("long").alias("total_books"),
    )
    u = db["users"]
    return u.join(agg, u["id"] == agg["id_users"], "left").select(
        display_name(u["last_name"], u["first_name"]).alias("user_name"),
        u["id"].alias("user_id"),
        "books_information",
        "total_books",
    )


def user_comment_report(db: Mapping[str, DataFrame], user_ids: DataFrame | None = None) -> DataFrame:
    """For each member, a header row and then their distinct commented titles, in this order."""
    return comment_report_rows(db, user_ids).orderBy("user_id", "_h", "comments", "book").drop("_h")


def comment_report_rows(db: Mapping[str, DataFrame], user_ids: DataFrame | None = None) -> DataFrame:
    """The rows of the comment report in no order; ``_h`` is 0 for header rows and 1 for others.

    The header reads 'Пользователь: <name>' and 'ID: <id>'. Comment rows carry
    the comment text as stored, the title and its author list; comments on
    missing titles and comments without a writer are left out. Identical rows
    of one member collapse.
    ``user_ids`` (column ``id``) limits the report to some members.
    """
    u = db["users"]
    if user_ids is not None:
        u = u.join(user_ids.select("id").distinct(), "id", "left_semi")
    header = u.select(
        F.col("id").alias("user_id"),
        F.concat(F.lit("Пользователь: "), display_name()).alias("comments"),
        F.concat(F.lit("ID: "), F.col("id").cast("string")).alias("book"),
        F.lit(None).cast("string").alias("book_author"),
    )
    c = db["users_comments"].select(F.col("id_users").alias("user_id"), "id_books", "user_comment")
    c = c.join(u.select(F.col("id").alias("user_id")), "user_id")
    books = db["books"].select(F.col("id").alias("id_books"), "name_book")
    rows = (
        c.join(books, "id_books")
        .join(author_lists(db), "id_books", "left")
        .select("user_id", F.col("user_comment").alias("comments"), F.col("name_book").alias("book"), F.col("author").alias("book_author"))
    )
    both = header.withColumn("_h", F.lit(0)).unionByName(rows.withColumn("_h", F.lit(1)))
    return both.groupBy("user_id", "comments", "book", "book_author").agg(F.min("_h").alias("_h"))

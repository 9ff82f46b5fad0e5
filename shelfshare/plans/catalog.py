"""Catalogue maintenance: adding titles, exporting the catalogue by category and
reading publishers' free JSON attributes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.functions.columns import AS_OF, is_json, ntz
from shelfshare.operators.ids import consecutive_ids
from shelfshare.plans.views import book_catalog
from shelfshare.sources.tables import with_tables

INTEGRITY_STATE = "23000"

# Placement of each title under each existing linked category, or under NULL.
EXPORT_CATALOG_BY_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT bc.id_books, bc.id_categories FROM books_categories bc JOIN categories c ON c.id = bc.id_categories)
SELECT p.id_categories, b.id AS id_books FROM books b JOIN p ON p.id_books = b.id
UNION ALL
SELECT NULL, b.id FROM books b WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.id_books = b.id)
"""

# City and founding year from publishers' JSON attributes.
PUBLISHER_ATTRIBUTES_SQL = """
SELECT id,
       CASE WHEN publisher_information IS NOT NULL THEN json_valid(publisher_information) END AS valid_json,
       CASE WHEN json_valid(publisher_information) AND json_type(publisher_information, '$.city') = 'VARCHAR'
            THEN publisher_information ->> '$.city' END AS city,
       CASE WHEN json_valid(publisher_information) AND json_type(publisher_information, '$.founded') IN ('BIGINT', 'UBIGINT')
            THEN CAST(publisher_information ->> '$.founded' AS INTEGER) END AS founded
FROM publishers
"""


def add_books_status(db: Mapping[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Success or the failing part of each add-title request.

    A request carries ``request_id, name_book, ISBN, anotation, publish_year,
    id_publishers, category, author``. When several parts fail, the one
    reported is the first of 'category' (unknown or NULL), 'author' (unknown or
    NULL) and 'title' (NULL name or year, or unknown publisher).
    """
    cats = db["categories"].select(F.col("id").alias("category")).distinct().withColumn("_c", F.lit(True))
    auths = db["authors"].select(F.col("id").alias("author")).distinct().withColumn("_a", F.lit(True))
    pubs = db["publishers"].select(F.col("id").alias("id_publishers")).distinct().withColumn("_p", F.lit(True))
    j = requests.join(cats, "category", "left").join(auths, "author", "left").join(pubs, "id_publishers", "left")
    failed = (
        F.when(F.col("_c").isNull(), "category")
        .when(F.col("_a").isNull(), "author")
        .when(F.col("name_book").isNull() | F.col("publish_year").isNull() | (F.col("id_publishers").isNotNull() & F.col("_p").isNull()), "title")
    )
    j = j.withColumn("failed_on", failed)
    return j.select(
        *requests.columns,
        F.col("failed_on").isNull().alias("ok"),
        "failed_on",
        F.when(F.col("failed_on").isNotNull(), F.lit(INTEGRITY_STATE)).alias("sqlstate"),
        F.when(F.col("failed_on").isNull(), F.lit("title added"))
        .otherwise(F.concat(F.lit("request refused: invalid "), F.col("failed_on")))
        .alias("message"),
    )


def add_books(
    db: Mapping[str, DataFrame], requests: DataFrame, as_of: dt.datetime = AS_OF
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Add each valid request's title with one author and one category link.

    All or nothing per request: an invalid request writes nothing. Valid
    requests get consecutive new ids after the largest title id, in request
    order. Returns the status of every request, ``request_id, new_id`` of
    the added titles and the new snapshot.
    """
    status = add_books_status(db, requests)
    valid = status.where("ok")
    m = int(db["books"].agg(F.max("id")).first()[0] or 0)
    added = consecutive_ids(valid, m, [F.col("request_id").asc()], name="new_id")
    books = added.select(
        F.col("new_id").alias("id"),
        "name_book",
        "ISBN",
        "anotation",
        F.col("publish_year").cast("int"),
        F.lit(0).cast("int").alias("book_count"),
        "id_publishers",
        ntz(as_of).alias("created_at"),
        ntz(as_of).alias("updated_at"),
    )
    new = with_tables(
        db,
        books=db["books"].unionByName(books),
        books_authors=db["books_authors"].unionByName(added.select(F.col("new_id").alias("id_books"), F.col("author").alias("id_authors"))),
        books_categories=db["books_categories"].unionByName(added.select(F.col("new_id").alias("id_books"), F.col("category").alias("id_categories"))),
    )
    return status, added.select("request_id", "new_id"), new


def catalog_placements(db: Mapping[str, DataFrame]) -> DataFrame:
    """``id_categories, id_books``: each title under every existing category it links to.

    Titles without an existing category are placed under NULL.
    """
    links = db["books_categories"].distinct().join(db["categories"].select(F.col("id").alias("id_categories")), "id_categories", "left_semi")
    books = db["books"].select(F.col("id").alias("id_books"))
    return books.join(links, "id_books", "left").select("id_categories", "id_books")


def catalog_by_category(db: Mapping[str, DataFrame]) -> DataFrame:
    """Catalogue rows with the category they are filed under."""
    cat = book_catalog(db)
    return catalog_placements(db).join(cat, cat["id"] == F.col("id_books")).drop("id_books")


def publisher_attributes(db: Mapping[str, DataFrame]) -> DataFrame:
    """``id, valid_json, city, founded`` from each publisher's JSON attributes.

    ``valid_json`` is NULL when there is no document. ``city`` is the
    top-level string field and ``founded`` the top-level integer field; other
    types, invalid documents and missing fields give NULL.
    """
    p = db["publishers"]
    valid = is_json("publisher_information")
    # Only the two fields are read as variants, so keys repeated elsewhere do no harm.
    fields = F.when(valid, F.from_json("publisher_information", "city variant, founded variant"))
    typed = lambda name, kind, target: F.when(F.schema_of_variant(fields[name]) == kind, F.try_variant_get(fields[name], "$", target))
    return p.select(
        "id",
        F.when(F.col("publisher_information").isNotNull(), valid).alias("valid_json"),
        typed("city", "STRING", "string").alias("city"),
        typed("founded", "BIGINT", "int").alias("founded"),
    )

"""Catalogue maintenance on small rows built here, and two queries against SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.operators.integrity import orphan_references
from shelfshare.plans import catalog, maintenance
from shelfshare.sources import convert
from shelfshare.sources.schemas import SCHEMAS, TABLES

from .compare import assert_same, duck_rows
from .conftest import data_dir

T0 = dt.datetime(2020, 1, 1)


def small_db(spark):
    rows = {
        "users": [(1, "A", "a", "м", None, 2, "a@x", "h", T0, T0), (2, "B", "b", None, None, 0, "b@x", "h", T0, T0), (50, "C", "c", "ж", None, 1, "c@x", "h", T0, T0)],
        "books": [(10, "T", None, None, 2000, 1, None, T0, T0), (50, "U", None, None, 0, 0, 7, T0, T0)],
        "books_on_stock": [
            (1, 10, 1, T0, T0, 50, 2),
            (1, 10, 1, T0, T0, 50, 2),
            (2, 50, 50, T0, T0, None, None),
            (3, 10, 2, T0, T0, 2, 50),
        ],
        "users_wishlists": [(50, 10, 1, T0, T0), (1, 50, None, T0, T0), (1, 10, 2, T0, T0)],
        "users_comments": [(1, "hi", T0, T0, 50, 10), (2, "yo", T0, T0, 1, 50)],
        "books_rating": [(50, 10, T0, T0, "Good"), (1, 50, T0, T0, None)],
        "books_authors": [(10, 5), (50, 5), (50, 5)],
        "books_categories": [(10, 1), (50, 2)],
        "authors": [(5, "X", "", None)],
        "categories": [(1, "c1"), (2, "c2"), (3, "c3")],
        "publishers": [(7, "P", '{"city": "Z", "founded": 1990}')],
        "exchange_requests": [],
    }
    return {t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in TABLES}


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "id long")


def test_delete_members_counts_and_laws(spark):
    db = small_db(spark)
    after, stats = maintenance.delete_members(db, ids(spark, 50))
    got = {r.table_name: (r.rows_removed, r.cells_cleared) for r in stats.collect()}
    assert got == {
        "users": (1, 0),
        "books_on_stock": (1, 3),
        "users_wishlists": (1, 0),
        "users_comments": (0, 1),
        "books_rating": (1, 0),
    }
    orphans = orphan_references(after).where(F.col("value") == 50).where(F.col("table_name") != "books").count()
    assert orphans == 0
    again, stats2 = maintenance.delete_members(after, ids(spark, 50))
    assert all(r.rows_removed == 0 and r.cells_cleared == 0 for r in stats2.collect())


def test_delete_titles_keeps_copies(spark):
    db = small_db(spark)
    after, stats = maintenance.delete_titles(db, ids(spark, 50))
    got = {r.table_name: (r.rows_removed, r.cells_cleared) for r in stats.collect()}
    assert got["books_authors"] == (2, 0)
    assert got["books_on_stock"] == (0, 1)
    assert after["books_on_stock"].count() == 4
    assert after["books_on_stock"].where("id = 2").first().id_books is None


def test_rekey_refuses_collisions(spark):
    db = small_db(spark)
    clash = spark.createDataFrame([(10, 50)], "old_id long, new_id long")
    _, stats, applied = maintenance.rekey_titles(db, clash)
    assert not applied and all(r.values_changed == 0 for r in stats.collect())
    swap = spark.createDataFrame([(10, 50), (50, 10)], "old_id long, new_id long")
    after, stats, applied = maintenance.rekey_titles(db, swap)
    assert applied
    assert sorted(r.id_books for r in after["books_on_stock"].collect()) == [10, 50, 50, 50]


def test_coerce_types_rejects_bad_values(spark):
    # Made-up text export with one value that is not a number.
    raw = spark.createDataFrame(
        [("1", "10", None, "2020-01-02", "2020-01-02 03:04:05.000006", None, "x7"), ("2", "10", "3", "2020-01-02 00:00:00.5", "2020-01-02", None, None)],
        "id string, id_books string, received_from string, registred_at string, updated_at string, reserved_by string, received_by string",
    )
    typed, rejects = convert.coerce_types(raw, "books_on_stock")
    assert [tuple(r)[:3] for r in typed.collect()] == [(2, 10, 3)]
    assert typed.first().updated_at == dt.datetime(2020, 1, 2)
    r = rejects.collect()
    assert [(x.column_name, x.raw_value) for x in r] == [("received_by", "x7")]


def test_apply_defaults_keeps_explicit_null(spark):
    partial = spark.createDataFrame([(1, None), (2, "978")], "id long, ISBN string")
    out = convert.apply_defaults(partial, "books", dt.datetime(2021, 3, 1)).orderBy("id").collect()
    assert out[0].ISBN is None and out[0].name_book == "Без названия" and out[0].publish_year == 0
    assert out[1].created_at == dt.datetime(2021, 3, 1)


def test_add_books_all_or_nothing(spark):
    db = small_db(spark)
    # Made-up requests: one valid, one with an unknown author, one with an unknown category and author.
    reqs = spark.createDataFrame(
        [(1, "New", None, None, 2021, None, 1, 5), (2, "Bad", None, None, 2021, 7, 1, 99), (3, None, None, None, None, 99, 99, 99)],
        "request_id long, name_book string, ISBN string, anotation string, publish_year int, id_publishers long, category long, author long",
    )
    status, added, after = catalog.add_books(db, reqs)
    st = {r.request_id: (r.ok, r.failed_on, r.sqlstate) for r in status.collect()}
    assert st == {1: (True, None, None), 2: (False, "author", "23000"), 3: (False, "category", "23000")}
    assert [tuple(r) for r in added.collect()] == [(1, 51)]
    assert after["books"].count() == 3 and after["books_authors"].count() == 4 and after["books_categories"].count() == 3


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.publisher_attributes, catalog.PUBLISHER_ATTRIBUTES_SQL), (jobs.export_catalog_by_category, catalog.EXPORT_CATALOG_BY_CATEGORY_SQL)])
def test_catalog_jobs(spark, duck_small, duck_odd, job, sql, where):
    con = duck_small if where == "sf0.01" else duck_odd
    path = data_dir(where) if where != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, path), duck_rows(con, sql))


def test_load_snapshot_counts(spark, duck_odd):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = {r.table_name: r for r in jobs.load_snapshot(spark, path).collect()}
    for t in TABLES:
        distinct = duck_odd.sql(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})").fetchall()[0][0]
        total = duck_odd.sql(f"SELECT COUNT(*) FROM {t}").fetchall()[0][0]
        assert out[t].rows_read == total
        assert out[t].rows_written + out[t].rows_rejected == distinct
    assert out["books_rating"].rows_rejected > 0


def test_report_options(spark):
    from shelfshare.plans import reports, views

    db = small_db(spark)
    shelf = {r.name_publisher: r.total_books for r in reports.copies_per_publisher(db, on_shelf_only=True).collect()}
    every = {r.name_publisher: r.total_books for r in reports.copies_per_publisher(db).collect()}
    assert every == {"P": 1, None: 1} and shelf == {"P": 1, None: 1}
    # Made-up titles that differ only in case and in ё/е.
    rows = [(1, "Ёж", None, None, 0, 0, None, T0, T0), (2, "еж", None, None, 0, 0, None, T0, T0), (3, "Лес", None, None, 0, 0, None, T0, T0)]
    named = dict(db, books=spark.createDataFrame(rows, SCHEMAS["books"]))
    assert reports.duplicate_titles(named).count() == 0
    assert sorted(r.id for r in reports.duplicate_titles(named, collation="UNICODE_CI_AI").collect()) == [1, 2]
    only = views.user_comment_report(db, ids(spark, 1)).collect()
    assert {r.user_id for r in only} == {1}


def test_every_table_has_its_declared_defaults(spark):
    at = dt.datetime(2021, 3, 1)
    ids = spark.range(1)
    filled = lambda table, column: convert.apply_defaults(ids, table, at).first()[column]
    assert [filled("users", c) for c in ("last_name", "first_name", "books_count", "updated_at")] == ["Неизвестно", "Неизвестно", 0, at]
    assert (filled("users_wishlists", "wish_count"), filled("books_rating", "rating")) == (1, "Normal")
    assert (filled("categories", "name_category"), filled("publishers", "name_publisher"), filled("authors", "first_name")) == ("Прочее", "Неизвестно", "")


def test_a_refused_request_can_fail_the_job(spark):
    from shelfshare.plans.admission import refusing

    rows = "request_id long, accepted boolean, reason string"
    assert refusing(spark.createDataFrame([(1, True, None)], rows)).count() == 1
    with pytest.raises(Exception, match="request 2: no points"):
        refusing(spark.createDataFrame([(1, True, None), (2, False, "no points")], rows)).collect()

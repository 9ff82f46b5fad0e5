"""Partial loads, wish alerts and monthly trends."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shelfshare import jobs
from shelfshare.functions.columns import AS_OF
from shelfshare.plans import reports
from shelfshare.sources import convert
from shelfshare.sources.tables import rows_table, with_tables

from .compare import assert_same, duck_rows
from .conftest import data_dir
from .test_maintenance import T0, small_db


def test_absent_fields_and_given_nulls(spark):
    # Made-up members; some records are broken on purpose.
    lines = [
        '{"id": 1, "e_mail": "a@x", "user_password_hash": "h"}',
        '{"id": 2, "e_mail": "b@x", "user_password_hash": "h", "last_name": null, "books_count": 7, "registred_at": "2020-01-02 03:04:05.678901"}',
        '{"id": 3, "user_password_hash": "h"}',
        '{"id": 4, "e_mail": null, "user_password_hash": "h", "books_count": null}',
        '{"id": 5, "e_mail": "c@x", "user_password_hash": "h", "books_count": "many"}',
        None,
    ]
    records = convert.json_records(spark.createDataFrame([(x,) for x in lines], "value string"))
    rows, rejects = convert.complete_records(records, "users")
    name = "Неизвестно"
    got = {r.id: (r.last_name, r.first_name, r.male, r.books_count, r.e_mail, r.registred_at, r.updated_at) for r in rows.collect()}
    assert got == {
        1: (name, name, None, 0, "a@x", AS_OF, AS_OF),
        2: (None, name, None, 7, "b@x", dt.datetime(2020, 1, 2, 3, 4, 5, 678901), AS_OF),
        4: (name, name, None, None, None, AS_OF, AS_OF),
    }
    assert sorted((r.fields["id"] if r.fields else "", r.reason) for r in rejects.collect()) == [("", "no record"), ("3", "e_mail is missing"), ("5", "books_count does not convert")]
    counts = {r.column_name: tuple(r)[2:] for r in convert.default_counts(rows, "users").collect()}
    assert counts == {"last_name": (2, 2, 1), "first_name": (3, 3, 0), "books_count": (1, 1, 1), "registred_at": (2, 2, 0), "updated_at": (3, 3, 0)}
    result = jobs.load_partial_records(spark, {"users": records}, "test-partial")
    assert {r.column_name: tuple(r)[2:] for r in result.collect()} == counts


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_monthly_trend(spark, duck_small, duck_odd, where):
    con = duck_odd if where == "odd" else duck_small
    columns = ["month", "id_categories", "donated", "taken", "on_shelf", "wishes", "comments", "ratings"]
    assert_same(jobs.monthly_category_report(spark, data_dir(where)), duck_rows(con, reports.MONTHLY_CATEGORY_REPORT_SQL), columns)


def test_shelf_carries_over_months(spark):
    later = dt.datetime(2020, 4, 9)
    stock = [(1, 10, 1, T0, T0, None, None), (2, 10, 1, T0, later, None, 2), (2, 10, 1, T0, later, None, 2), (3, None, 1, later, later, None, None)]
    db = with_tables(small_db(spark), books_on_stock=rows_table(spark, "books_on_stock", stock), **{t: small_db(spark)[t].limit(0) for t in ("users_wishlists", "users_comments", "books_rating")})
    got = {(str(r.month), r.id_categories): (r.donated, r.taken, r.on_shelf) for r in reports.monthly_category_report(db).collect()}
    assert got == {("2020-01-01", 1): (2, 0, 2), ("2020-04-01", 1): (0, 1, 1), ("2020-04-01", None): (1, 0, 1)}

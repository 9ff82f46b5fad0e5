"""Approximate summaries within their error bounds of exact SQL, and the SQL function surface."""

from __future__ import annotations

import os

import pytest

from shelfshare import jobs
from shelfshare.plans import metrics

from .conftest import data_dir


def _path(where):
    return data_dir(where) if where != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_distinct_members(spark, duck_small, duck_odd, where):
    con = duck_small if where == "sf0.01" else duck_odd
    exact = dict(con.sql("""
        SELECT id_books, COUNT(DISTINCT id_users) FROM (
          SELECT id_books, id_users FROM users_wishlists UNION ALL SELECT id_books, id_users FROM books_rating
          UNION ALL SELECT id_books, id_users FROM users_comments) WHERE id_books IS NOT NULL GROUP BY 1""").fetchall())
    got = dict(jobs.approx_distinct_members_per_title(spark, _path(where)).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_top_requested(spark, duck_small, duck_odd, where):
    con = duck_small if where == "sf0.01" else duck_odd
    exact = dict(con.sql("""
        SELECT copy_id, COUNT(*) FROM (SELECT DISTINCT * FROM exchange_requests)
        WHERE kind IN ('reserve', 'unreserve', 'take') AND copy_id IS NOT NULL GROUP BY 1""").fetchall())
    kth = sorted(exact.values(), reverse=True)[99]
    got = dict(jobs.approx_top_requested_copies(spark, _path(where)).collect())
    assert len(got) == 100
    for c, v in got.items():
        assert abs(v - exact[c]) <= 0.01 * exact[c] and exact[c] >= 0.99 * kth
    for c, v in exact.items():
        if v > 1.01 * kth:
            assert c in got


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_delay_quantiles(spark, duck_small, duck_odd, where):
    con = duck_small if where == "sf0.01" else duck_odd
    rows = con.sql("""
        SELECT bc.id_categories, date_diff('microsecond', l.registred_at, l.updated_at) / 86400e6 AS d
        FROM (SELECT DISTINCT * FROM books_on_stock) l JOIN (SELECT DISTINCT * FROM books_categories) bc ON bc.id_books = l.id_books
        WHERE l.received_by IS NOT NULL""").fetchall()
    by = {}
    for c, d in rows:
        by.setdefault(c, []).append(d)
    got = {r.id_categories: r for r in jobs.approx_pickup_delay_quantiles(spark, _path(where)).collect()}
    assert set(got) == set(by)
    for c, ds in by.items():
        ds.sort()
        n = len(ds)
        assert got[c].n_copies == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90)):
            lo = sum(1 for x in ds if x < v)
            hi = sum(1 for x in ds if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_sql_functions(spark):
    path = data_dir("sf0.01")
    out = jobs.sql_function_surface(spark, path)
    direct = {r.id_books: r.rating for r in metrics.book_ratings(jobs._db(spark, path)).collect()}
    got = out.collect()
    assert len(got) == len(direct)
    assert all(r.rating == direct[r.id] for r in got)
    pts = spark.sql("SELECT user_id, user_points(user_id) AS p FROM vw_users_information").collect()
    direct_pts = {r.user_id: r.points for r in metrics.user_points(jobs._db(spark, path)).collect()}
    assert all(r.p == direct_pts[r.user_id] for r in pts)

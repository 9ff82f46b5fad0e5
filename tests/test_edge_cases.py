"""Edge cases built here: empty tables for every job, birthdays, exact rounding, ties."""

from __future__ import annotations

import datetime as dt
import inspect
import tempfile

import pytest

from shelfshare import jobs
from shelfshare.plans import metrics, reports, views
from shelfshare.sources.schemas import SCHEMAS, TABLES

from .test_maintenance import T0, small_db

SIMPLE_JOBS = [
    f for name, f in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and list(inspect.signature(f).parameters) == ["spark", "path"]
]


@pytest.fixture(scope="module")
def empty_dir(spark):
    root = tempfile.mkdtemp(prefix="empty-tables-")
    for t in TABLES:
        spark.createDataFrame([], SCHEMAS[t]).write.parquet(f"{root}/{t}.parquet")
    return root


@pytest.mark.parametrize("job", SIMPLE_JOBS, ids=[f.__name__ for f in SIMPLE_JOBS])
def test_every_job_runs_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job.__name__ == "copies_per_publisher":
        assert [tuple(r) for r in rows] == [(None, 0)]
    elif job.__name__ == "load_snapshot":
        assert all(r.rows_read == 0 for r in rows)
    elif job.__name__ not in ("current_catalog_export",):
        assert rows == []


def test_ages_on_the_reference_day(spark):
    # Made-up members: a 29 February birthday and one turning 40 on 2021-03-01.
    users = [
        (1, "A", "a", "м", dt.date(2000, 2, 29), 0, "a", "h", T0, T0),
        (2, "B", "b", "x", dt.date(1981, 3, 1), 0, "b", "h", T0, T0),
        (3, "C", "c", None, dt.date(1981, 3, 2), 0, "c", "h", T0, T0),
        (4, None, "d", "ж", None, 0, "d", "h", T0, T0),
    ]
    db = dict(small_db(spark), users=spark.createDataFrame(users, SCHEMAS["users"]))
    got = {r.user_id: (r.user_name, r.gender, r.age) for r in views.user_profiles(db).collect()}
    assert got == {1: ("A a", "мужской", 21), 2: ("B b", "женский", 40), 3: ("C c", "женский", 39), 4: (None, "женский", None)}
    wishes = [(1, 10, 2, T0, T0), (2, 10, 5, T0, T0), (3, 50, 1, T0, T0), (3, 50, None, T0, T1 := dt.datetime(2020, 2, 1))]
    db = dict(db, users_wishlists=spark.createDataFrame(wishes, SCHEMAS["users_wishlists"]))
    young = {r.id: r.total for r in reports.wished_by_age(db).collect()}
    assert young == {10: 2}
    assert T1 > T0


def test_half_even_rounding_of_a_mean(spark):
    # Made-up ratings of one title: scores 3, 2, 2, 1, 4, 2, 2, 1 have mean 2.125 exactly.
    labels = ["Good", "Normal", "Normal", "Bad", "Perfect", "Normal", "Normal", "Bad"]
    rows = [(u, 10, T0, T0, lab) for u, lab in enumerate(labels, start=1)]
    db = dict(small_db(spark), books_rating=spark.createDataFrame(rows, SCHEMAS["books_rating"]))
    corrected = {r.id_books: r.rating for r in metrics.book_ratings_corrected(db).collect()}
    assert corrected[10] == 2.12 and corrected[50] is None
    as_written = {r.id_books: r.rating for r in metrics.book_ratings(db).collect()}
    assert as_written[10] == 2.12


def test_awfull_scores_best_as_written(spark):
    rows = [(1, 10, T0, T0, "Awfull"), (2, 50, T0, T0, None), (3, 50, T0, T0, "Awful")]
    db = dict(small_db(spark), books_rating=spark.createDataFrame(rows, SCHEMAS["books_rating"]))
    as_written = {r.id_books: r.rating for r in metrics.book_ratings(db).collect()}
    corrected = {r.id_books: r.rating for r in metrics.book_ratings_corrected(db).collect()}
    assert as_written == {10: 4.0, 50: 2.0}
    assert corrected == {10: 0.0, 50: None}


def test_top_k_ties_break_by_id(spark):
    ledger = [(i, 10, donor, T0, T0, None, None) for i, donor in enumerate([5, 5, 3, 3, 9], start=1)]
    db = dict(small_db(spark), books_on_stock=spark.createDataFrame(ledger, SCHEMAS["books_on_stock"]))
    got = [tuple(r) for r in reports.top_donors(db, k=2).collect()]
    assert got == [(1, 3, 2), (2, 5, 2)]


def test_json_validity(spark):
    from shelfshare.plans import catalog

    # Made-up publisher documents: valid, unterminated, trailing text, two documents, wrong field types.
    docs = ['{"city": "X", "founded": 1990}', '{"city": "unclosed', '{"city": "Y"}x', '{"a": 1}{"b": 2}', '{"city": 5, "founded": "1990"}', None]
    rows = [(i, "P", d) for i, d in enumerate(docs, start=1)]
    db = dict(small_db(spark), publishers=spark.createDataFrame(rows, SCHEMAS["publishers"]))
    got = {r.id: (r.valid_json, r.city, r.founded) for r in catalog.publisher_attributes(db).collect()}
    assert got == {1: (True, "X", 1990), 2: (False, None, None), 3: (False, None, None), 4: (False, None, None), 5: (True, None, None), 6: (None, None, None)}


def test_publisher_json_with_repeated_keys(spark):
    from shelfshare.plans import catalog

    docs = ['{"a": 1, "a": 2, "city": "Z"}', '{"city": {"x": 1, "x": 2}, "founded": 1990}', '{"founded": 99999999999}', "[1]"]
    rows = [(i, "P", d) for i, d in enumerate(docs, start=1)]
    db = dict(small_db(spark), publishers=spark.createDataFrame(rows, SCHEMAS["publishers"]))
    got = {r.id: (r.valid_json, r.city, r.founded) for r in catalog.publisher_attributes(db).collect()}
    assert got == {1: (True, "Z", None), 2: (True, None, 1990), 3: (True, None, None), 4: (True, None, None)}

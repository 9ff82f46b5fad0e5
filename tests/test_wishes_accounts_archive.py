"""Reserving wishes, merging accounts and archiving copies against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.operators.allocate import allocate
from shelfshare.plans import accounts, archive, metrics, sql_surface, wishes
from shelfshare.sources.tables import Tables, rows_table, with_tables

from .compare import assert_same, duck_rows
from .conftest import data_dir
from .test_maintenance import T0, small_db


def served(requests, stocks):
    """One request after another: (order, title, member, wanted)."""
    left, out = dict(stocks), {}
    for at, a, b, wanted in sorted(requests):
        got = max(0, min(wanted, left["a", a], left["b", b]))
        left["a", a] -= got
        left["b", b] -= got
        if got:
            out[at] = got
    return out


@pytest.mark.parametrize("seed", range(3))
def test_allocation_is_that_of_a_walk(spark, seed):
    rng = random.Random(seed)
    stocks = {(k, i): rng.choice([-1, 0, 1, 2, 3, 30]) for k in "ab" for i in range(12)}
    # Half of the requests want the same stock.
    requests = [(i, 0 if rng.random() < 0.5 else rng.randrange(12), rng.randrange(12), rng.randint(0, 4)) for i in range(250)]
    rows = [(i, a, b, w, stocks["a", a], stocks["b", b], i // 40) for i, a, b, w in requests]
    table = spark.createDataFrame(rows, "at int, a int, b int, wanted int, a_stock int, b_stock int, piece int")
    got = allocate(table, "a", "b", "piece", [F.col("at")])
    assert {r["at"]: r.granted for r in got.collect()} == served(requests, stocks)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_oldest_wishes_get_the_free_copies(spark, where):
    db = Tables(spark, data_dir(where))
    ledger = {tuple(r) for r in db["books_on_stock"].collect()}
    points, copies, reserved = Counter(), defaultdict(list), Counter()
    for copy, title, giver, _, _, waits, holder in ledger:
        points[giver] += 1
        points[holder] -= 1
        reserved[waits] += waits is not None and waits != holder
        if waits is None and holder is None and title is not None:
            copies[title].append(copy)
    members = {r.id for r in db["users"].collect()}
    current, since = {}, {}
    for member, title, count, created, updated in {tuple(r) for r in db["users_wishlists"].collect()}:
        since[member, title] = min(created, since.get((member, title), created))
        now = (updated, -(2**40) if count is None else count, created)
        current[member, title] = max(now, current.get((member, title), now))
    left = {m: max(0, points[m]) - reserved[m] for m in members}
    want = []
    for copy_list in copies.values():
        copy_list.sort(reverse=True)
    for member, title in sorted(current, key=lambda k: (since[k], k)):
        for _ in range(max(0, min(current[member, title][1], len(copies[title]), left.get(member, 0)))):
            want.append((copies[title].pop(), title, member))
            left[member] -= 1
    assert want
    got = jobs.reserve_wished_copies(spark, data_dir(where))
    assert_same(got, Counter(want), ["copy_id", "id_books", "user_id"])
    after = wishes.with_reservations(db, got)
    over = metrics.open_reservations(after).join(metrics.user_points(after), "user_id").where("reserved > points")
    before = metrics.open_reservations(db).join(metrics.user_points(db), "user_id").where("reserved > points")
    assert over.count() == before.count()
    assert after["books_on_stock"].count() == len(ledger)


def test_comment_report_in_sql(spark, duck_small, duck_odd):
    for con, where in ((duck_odd, "odd"), (duck_small, "sf0.01")):
        assert_same(jobs.sql_comment_report(spark, data_dir(where)), duck_rows(con, sql_surface.SQL_COMMENT_REPORT_SQL), ["user_id", "book_author", "lines"])
    sql_surface.register_comment_report(spark, small_db(spark))
    rows = lambda call: sorted(map(tuple, spark.sql(f"SELECT * FROM {call}").collect()), key=str)
    assert rows("member_comment_report(50)") == [("hi", "T", "X "), ("Пользователь: C c", "ID: 50", None)]
    assert rows("member_comment_report(NULL)") == rows("member_comment_report(999)") == []


def account_db(spark):
    # Made-up members; two pairs of e-mails differ only in case or accents.
    mails = {1: "Ann@x.org", 2: "bob@x.org", 3: "ann@X.org", 4: "ánn@x.org", 5: "an n@x.org", 6: "BOB@x.org", 7: "a.nn@x.org"}
    later = T0 + dt.timedelta(days=1)
    return with_tables(
        small_db(spark),
        users=rows_table(spark, "users", [(i, "L", "F", None, None, 9, m, "h", T0, T0) for i, m in mails.items()]),
        books_on_stock=rows_table(spark, "books_on_stock", [(1, 10, 3, T0, T0, None, None), (1, 10, 3, T0, T0, None, None), (2, 10, 4, T0, T0, 6, 1), (3, 10, 5, T0, T0, 3, 6), (4, 10, 2, T0, T0, None, 6)]),
        users_wishlists=rows_table(spark, "users_wishlists", [(1, 10, 1, T0, T0), (3, 10, 4, T0, later), (4, 50, None, T0, T0), (5, 10, 1, T0, T0), (5, 10, 2, T0, later)]),
        users_comments=rows_table(spark, "users_comments", [(1, "hi", T0, T0, 4, 10), (2, "yo", T0, T0, None, 50)]),
        books_rating=rows_table(spark, "books_rating", [(2, 10, T0, T0, None), (6, 10, T0, later, "Bad"), (6, 50, T0, T0, "Good"), (6, 50, T0, T0, None)]),
        exchange_requests=rows_table(spark, "exchange_requests", [(1, 1, T0, "take", 6, 1, None)]),
    )


def test_accounts_with_equal_emails_become_one(spark):
    db = account_db(spark)
    merged = accounts.merged_accounts(db["users"])
    assert dict(merged.collect()) == {3: 1, 4: 1, 6: 2}
    assert accounts.merged_accounts(db["users"], None).count() == 0
    after = accounts.merge_accounts(db, merged)
    # Member 1 gave copies 1 and 2 and took 2; member 2 gave one and took two.
    want = {1: (1, 1, 2, 0), 3: (1, 1, 2, 0), 4: (1, 1, 2, 0), 2: (2, 0, 0, 2), 6: (2, 0, 0, 2), 5: (5, 1, 1, 0), 7: (7, 0, 0, 0)}
    assert {r[0]: tuple(r)[1:] for r in accounts.merge_report(db, after, merged).collect()} == want
    assert {r.id: r.books_count for r in after["users"].collect()} == {1: 1, 2: 0, 5: 9, 7: 9}
    assert sorted(tuple(r)[:3] for r in after["users_wishlists"].collect()) == [(1, 10, 4), (1, 50, None), (5, 10, 1), (5, 10, 2)]
    assert sorted((r.id_books, r.rating) for r in after["books_rating"].collect()) == [(10, "Bad"), (50, "Good")]
    assert [r.user_id for r in after["exchange_requests"].collect()] == [2]
    assert {r.id: r.id_users for r in after["users_comments"].collect()} == {1: 1, 2: None}
    assert accounts.merged_accounts(after["users"]).count() == 0


def test_merging_a_whole_snapshot(spark):
    path = data_dir("odd")
    fold = lambda mail: "".join(c for c in unicodedata.normalize("NFD", mail.casefold()) if not unicodedata.combining(c))
    first = {}
    users = Tables(spark, path)["users"].select("id", "e_mail").collect()
    for r in sorted(users):
        first.setdefault(fold(r.e_mail), r.id)
    got = jobs.merge_duplicate_members(spark, path).collect()
    assert {r.user_id: r.kept_id for r in got} == {r.id: first[fold(r.e_mail)] for r in users}
    assert len(got) == len(users)


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_archiving_keeps_all_balances(spark, duck_small, duck_odd, where):
    con = duck_odd if where == "odd" else duck_small
    path = data_dir(where)
    assert_same(jobs.archive_ledger(spark, path), duck_rows(con, archive.ARCHIVE_LEDGER_SQL), ["user_id", "donated", "taken"])
    db = Tables(spark, path)
    parts = archive.archive_ledger(db, jobs.ARCHIVE_BEFORE)
    rest = with_tables(db, books_on_stock=parts[archive.REMAINING])
    assert parts[archive.ARCHIVED].count() > 0
    for metric in (metrics.copies_available, metrics.open_reservations):
        assert metric(rest).exceptAll(metric(db)).isEmpty()
    assert archive.user_points(rest, parts[archive.CARRIED]).exceptAll(metrics.user_points(db)).isEmpty()
    again = archive.archive_ledger(rest, jobs.ARCHIVE_BEFORE, parts[archive.CARRIED])
    assert again[archive.ARCHIVED].isEmpty()
    assert again[archive.CARRIED].exceptAll(parts[archive.CARRIED]).isEmpty()


def test_an_archived_ledger_can_be_archived_again(spark):
    out = os.path.join(spark.conf.get("spark.shelfshare.outputDir"), "ledger-twice")
    rows = [(1, 10, 1, T0, T0, None, 2), (2, 10, 1, T0, T0 + dt.timedelta(days=30), 2, 2), (3, 10, None, T0, T0, 1, 2), (4, 10, 1, T0, T0, None, None)]
    rows_table(spark, "books_on_stock", rows).write.parquet(f"{out}/books_on_stock.parquet")
    first = jobs.archive_ledger(spark, out, T0 + dt.timedelta(days=1))
    assert sorted(map(tuple, first.collect())) == [(1, 1, 0), (2, 0, 1)]
    snapshot = first.inputFiles()[0].rpartition("/carried_balances")[0]
    second = jobs.archive_ledger(spark, snapshot, T0 + dt.timedelta(days=60))
    assert sorted(map(tuple, second.collect())) == [(1, 2, 0), (2, 0, 2)]

"""Rating prediction by held-out accuracy, and suggestions on made-up rows with two taste groups."""

from __future__ import annotations

import datetime as dt
import math
import random

from shelfshare.plans import learning
from shelfshare.sources.schemas import SCHEMAS, TABLES

T0 = dt.datetime(2020, 1, 1)
LABELS = ["Awfull", "Bad", "Normal", "Good", "Perfect"]


def _db(spark, rows):
    return {t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in TABLES}


def test_prediction_beats_the_mean_on_held_out_ratings(spark):
    # Made-up ratings: members and titles fall into two groups; a member rates
    # titles of their own group Perfect and the others Awfull, with some noise.
    rnd = random.Random(3)
    users, titles = range(1, 61), range(1, 41)
    seen, held = [], []
    for u in users:
        for b in titles:
            if rnd.random() < 0.6:
                score = 4 if (u % 2) == (b % 2) else 0
                if rnd.random() < 0.1:
                    score = rnd.randint(0, 4)
                (held if rnd.random() < 0.2 else seen).append((u, b, score))
    rows = {
        "books_rating": [(u, b, T0, T0, LABELS[s]) for u, b, s in seen],
        "books_authors": [(b, 1) for b in titles],
        "books_categories": [(b, b % 3) for b in titles],
    }
    db = _db(spark, rows)
    pairs = learning.rating_pairs(db)
    targets = spark.createDataFrame([(u, b) for u, b, _ in held], "id_users long, id_books long")
    pred = {(r.id_users, r.id_books): r.predicted_score for r in learning.predict_pairs(db, pairs, targets).collect()}
    mean = sum(s for *_, s in seen) / len(seen)
    rmse_model = math.sqrt(sum((pred[(u, b)] - s) ** 2 for u, b, s in held) / len(held))
    rmse_mean = math.sqrt(sum((mean - s) ** 2 for *_, s in held) / len(held))
    assert rmse_model < 0.6 * rmse_mean, (rmse_model, rmse_mean)


def test_predict_title_ratings_covers_wished_unrated(spark):
    rows = {
        "books_rating": [(1, 10, T0, T0, "Good"), (2, 10, T0, T0, "Bad"), (2, 11, T0, T0, None)],
        "users_wishlists": [(1, 11, 1, T0, T0), (1, 10, 2, T0, T0), (3, 12, None, T0, T0), (3, 12, 1, T0, T0)],
        "books_authors": [(12, 5), (10, 5)],
    }
    out = {(r.id_users, r.id_books): r for r in learning.predict_title_ratings(_db(spark, rows)).collect()}
    assert set(out) == {(1, 11), (3, 12)}
    assert all(0.0 <= r.predicted_score <= 4.0 for r in out.values())


def test_suggestions_follow_taste_groups(spark):
    # Made-up wishes: even members want even titles, odd members odd titles.
    rnd = random.Random(5)
    users, titles = range(1, 41), range(1, 31)
    wishes = [(u, b, 1, T0, T0) for u in users for b in titles if (u % 2) == (b % 2) and rnd.random() < 0.5]
    rows = {
        "users": [(u, "L", "F", None, None, 0, f"u{u}@x", "h", T0, T0) for u in users],
        "books": [(b, f"T{b}", None, None, 2000, 1, None, T0, T0) for b in titles],
        "books_on_stock": [(b, b, 1, T0, T0, None, None) for b in titles],
        "users_wishlists": wishes,
    }
    k = 3
    recs = learning.recommend_titles(_db(spark, rows), k=k, groups=2).collect()
    own = {(u, b) for u, b, *_ in wishes}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.id_users, []).append(r)
    assert set(by_user) == set(users)
    same = total = 0
    for u, rs in by_user.items():
        assert 1 <= len(rs) <= k and sorted(r.rank for r in rs) == list(range(1, len(rs) + 1))
        for r in rs:
            assert (u, r.id_books) not in own
            same += (r.id_books % 2) == (u % 2)
            total += 1
    assert same >= 0.9 * total
    assert total >= 0.8 * k * len(users)


def test_lists_are_ranked_across_partitions(spark):
    rnd = random.Random(8)
    rows = [(g, b, float(rnd.randint(0, 5))) for g, n in ((-1, 300), (0, 1), (3, 40)) for b in range(n)]
    want = {}
    for g, b, score in sorted(rows, key=lambda r: (r[0], -r[2], r[1])):
        want[g, b] = sum(1 for key in want if key[0] == g) + 1
    lists = spark.createDataFrame(rows, "group int, id_books long, score double")
    assert {(r.group, r.id_books): r["rank"] for r in learning.ranked_lists(lists).collect()} == want
    assert learning.ranked_lists(lists.limit(0)).count() == 0

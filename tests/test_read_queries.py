"""Read-only queries against SQL statements of what they return, on two data sets.

The second data set holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from shelfshare import jobs
from shelfshare.operators import integrity
from shelfshare.plans import merges, metrics, reports, views

from .compare import assert_same, duck_rows
from .conftest import data_dir

CASES = [
    (jobs.user_profiles, views.USER_PROFILES_SQL),
    (jobs.book_catalog, views.BOOK_CATALOG_SQL),
    (jobs.wishlist_digest, views.WISHLIST_DIGEST_SQL),
    (jobs.user_comment_report, views.USER_COMMENT_REPORT_SQL),
    (jobs.book_ratings, metrics.BOOK_RATINGS_SQL),
    (jobs.book_ratings_corrected, metrics.BOOK_RATINGS_CORRECTED_SQL),
    (jobs.user_points, metrics.USER_POINTS_SQL),
    (jobs.copies_available, metrics.COPIES_AVAILABLE_SQL),
    (jobs.open_reservations, metrics.OPEN_RESERVATIONS_SQL),
    (jobs.titles_per_publisher, reports.TITLES_PER_PUBLISHER_SQL),
    (jobs.copies_per_publisher, reports.COPIES_PER_PUBLISHER_SQL),
    (jobs.users_without_wishes, reports.USERS_WITHOUT_WISHES_SQL),
    (jobs.empty_categories, reports.EMPTY_CATEGORIES_SQL),
    (jobs.duplicate_titles, reports.DUPLICATE_TITLES_SQL),
    (jobs.duplicate_titles_folded, reports.DUPLICATE_TITLES_FOLDED_SQL),
    (jobs.top_wished_categories, reports.TOP_WISHED_CATEGORIES_SQL),
    (jobs.wished_by_age, reports.WISHED_BY_AGE_SQL),
    (jobs.most_commented_category, reports.MOST_COMMENTED_CATEGORY_SQL),
    (jobs.top_rated_author, reports.TOP_RATED_AUTHOR_SQL),
    (jobs.titles_without_copies, reports.TITLES_WITHOUT_COPIES_SQL),
    (jobs.titles_without_authors, reports.TITLES_WITHOUT_AUTHORS_SQL),
    (jobs.inactive_members, reports.INACTIVE_MEMBERS_SQL),
    (jobs.demand_vs_supply, reports.DEMAND_VS_SUPPLY_SQL),
    (jobs.member_activity_summary, reports.MEMBER_ACTIVITY_SUMMARY_SQL),
    (jobs.rating_distribution, reports.RATING_DISTRIBUTION_SQL),
    (jobs.top_donors, reports.TOP_DONORS_SQL),
    (jobs.points_leaderboard, reports.POINTS_LEADERBOARD_SQL),
    (jobs.lost_reservations, reports.LOST_RESERVATIONS_SQL),
    (jobs.title_waitlist, reports.TITLE_WAITLIST_SQL),
    (jobs.member_balance_history, reports.MEMBER_BALANCE_HISTORY_SQL),
    (jobs.domain_violations, integrity.DOMAIN_VIOLATIONS_SQL),
    (jobs.duplicate_keys, integrity.DUPLICATE_KEYS_SQL),
    (jobs.orphan_references, integrity.ORPHAN_REFERENCES_SQL),
    (jobs.email_collisions, integrity.EMAIL_COLLISIONS_SQL),
    (jobs.ledger_latest_state, merges.LEDGER_LATEST_STATE_SQL),
    (jobs.wishlist_upsert, merges.WISHLIST_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small(spark, duck_small, job, sql):
    assert_same(job(spark, data_dir("sf0.01")), duck_rows(duck_small, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd(spark, duck_odd, job, sql):
    assert_same(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")), duck_rows(duck_odd, sql))

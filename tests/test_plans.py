"""Physical plans of the read-only jobs: no cartesian products, nested-loop joins,
Python evaluation or windows without partitioning, and pruned ledger scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.sources.schemas import TABLES

from .conftest import data_dir

READ_ONLY = [
    jobs.user_profiles, jobs.wishlist_digest, jobs.user_comment_report, jobs.book_ratings, jobs.book_ratings_corrected,
    jobs.user_points, jobs.copies_available, jobs.open_reservations, jobs.titles_per_publisher, jobs.copies_per_publisher,
    jobs.users_without_wishes, jobs.empty_categories, jobs.duplicate_titles, jobs.duplicate_titles_folded,
    jobs.top_wished_categories, jobs.wished_by_age, jobs.most_commented_category, jobs.top_rated_author,
    jobs.titles_without_copies, jobs.titles_without_authors, jobs.inactive_members, jobs.demand_vs_supply,
    jobs.member_activity_summary, jobs.rating_distribution, jobs.lost_reservations, jobs.title_waitlist,
    jobs.member_balance_history, jobs.domain_violations, jobs.duplicate_keys, jobs.orphan_references,
    jobs.email_collisions, jobs.invalid_requests, jobs.contested_copies, jobs.audit_counters,
    jobs.approx_distinct_members_per_title, jobs.approx_top_requested_copies, jobs.approx_pickup_delay_quantiles,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


T0 = dt.datetime(2021, 3, 1)


def with_ids(table, ids):
    """Rows of ``table`` with these ids and nothing else."""
    return ids.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "id" else F.col("id") for f in table.schema])


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY, ids=[j.__name__ for j in READ_ONLY])
def test_plan_has_no_slow_paths(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert not [f for f in FORBIDDEN if f in plan]
    for spec in re.findall(r"Window \[[^\]]*\], \[([^\]]*)\]", plan):
        assert spec.strip(), "window without partitioning"


@pytest.mark.parametrize("job,columns", [
    (jobs.user_points, {"id", "received_from", "received_by"}),
    (jobs.copies_available, {"id", "id_books", "received_by"}),
    (jobs.top_donors, {"id", "received_from"}),
])
def test_ledger_scans_read_only_needed_columns(spark, job, columns):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    scans = re.findall(r"books_on_stock\.parquet\].*?ReadSchema: struct<([^>]*)>", plan)
    assert scans
    for schema in scans:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read <= columns

"""Runnable jobs: each takes a Spark session and the folder of the exchange's
tables, and returns the job's result as a DataFrame.

These are the entry points a scheduler calls. Each reads only the tables its
plan needs, with their declared schemas; jobs that change tables write their
output under the session's output folder (see ``shelfshare.sources.store``)
and return a reader of what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.operators import integrity
from shelfshare.functions.columns import AS_OF
from shelfshare.operators.update import update_rows
from shelfshare.plans import accounts, admission, approx, archive, batch, catalog, learning, counters, donations, maintenance, merges, metrics, reports, requests, sql_surface, views, walk, wishes
from shelfshare.sources import convert, ledger_table, snapshot
from shelfshare.streaming import requests as streams
from shelfshare.sources.schemas import SCHEMAS
from shelfshare.sources.store import MARKER, checkpointed, concurrently, run_dir, small_tasks, write_snapshot, write_table
from shelfshare.sources.tables import Tables


def _db(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def _in_small_tasks(spark: SparkSession, path: str, job: str, largest: tuple[str, ...], plan: Callable[[Mapping[str, DataFrame]], DataFrame]) -> DataFrame:
    """The result of ``plan``, written by tasks whose size does not grow with the ``largest`` tables."""
    db = _db(spark, path)
    with small_tasks(*[db[t] for t in largest]):
        return write_table(plan(db), run_dir(spark, job, path) + "/result.parquet")


# Tables that grow with each request.
GROWING = ("exchange_requests", "books_on_stock")


# Views


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return views.user_profiles(_db(spark, path))


def book_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The denormalised catalogue, written as a table for downstream readers."""
    return write_table(views.book_catalog(_db(spark, path)), run_dir(spark, "book_catalog", path) + "/book_catalog.parquet", ("id",))


def wishlist_digest(spark: SparkSession, path: str) -> DataFrame:
    return views.wishlist_digest(_db(spark, path))


def user_comment_report(spark: SparkSession, path: str) -> DataFrame:
    return views.user_comment_report(_db(spark, path))


# Metrics


def book_ratings(spark: SparkSession, path: str) -> DataFrame:
    return metrics.book_ratings(_db(spark, path))


def book_ratings_corrected(spark: SparkSession, path: str) -> DataFrame:
    return metrics.book_ratings_corrected(_db(spark, path))


def user_points(spark: SparkSession, path: str) -> DataFrame:
    return metrics.user_points(_db(spark, path))


def copies_available(spark: SparkSession, path: str) -> DataFrame:
    return metrics.copies_available(_db(spark, path))


def open_reservations(spark: SparkSession, path: str) -> DataFrame:
    return metrics.open_reservations(_db(spark, path))


# Reports


def titles_per_publisher(spark: SparkSession, path: str) -> DataFrame:
    return reports.titles_per_publisher(_db(spark, path))


def copies_per_publisher(spark: SparkSession, path: str) -> DataFrame:
    return reports.copies_per_publisher(_db(spark, path))


def users_without_wishes(spark: SparkSession, path: str) -> DataFrame:
    return reports.users_without_wishes(_db(spark, path))


def empty_categories(spark: SparkSession, path: str) -> DataFrame:
    return reports.empty_categories(_db(spark, path))


def duplicate_titles(spark: SparkSession, path: str) -> DataFrame:
    return reports.duplicate_titles(_db(spark, path))


def duplicate_titles_folded(spark: SparkSession, path: str) -> DataFrame:
    return reports.duplicate_titles_folded(_db(spark, path))


def top_wished_categories(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_wished_categories(_db(spark, path))


def wished_by_age(spark: SparkSession, path: str) -> DataFrame:
    return reports.wished_by_age(_db(spark, path))


def most_commented_category(spark: SparkSession, path: str) -> DataFrame:
    return reports.most_commented_category(_db(spark, path))


def top_rated_author(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_rated_author(_db(spark, path))


def titles_without_copies(spark: SparkSession, path: str) -> DataFrame:
    return reports.titles_without_copies(_db(spark, path))


def titles_without_authors(spark: SparkSession, path: str) -> DataFrame:
    return reports.titles_without_authors(_db(spark, path))


def inactive_members(spark: SparkSession, path: str) -> DataFrame:
    return reports.inactive_members(_db(spark, path))


def demand_vs_supply(spark: SparkSession, path: str) -> DataFrame:
    return reports.demand_vs_supply(_db(spark, path))


def member_activity_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.member_activity_summary(_db(spark, path))


def monthly_category_report(spark: SparkSession, path: str) -> DataFrame:
    largest = ("books_on_stock", "users_wishlists", "users_comments", "books_rating")
    return _in_small_tasks(spark, path, "monthly_category_report", largest, reports.monthly_category_report)


def rating_distribution(spark: SparkSession, path: str) -> DataFrame:
    return reports.rating_distribution(_db(spark, path))


def top_donors(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_donors(_db(spark, path))


def points_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    return reports.points_leaderboard(_db(spark, path))


def title_waitlist(spark: SparkSession, path: str) -> DataFrame:
    return reports.title_waitlist(_db(spark, path))


def member_balance_history(spark: SparkSession, path: str) -> DataFrame:
    return reports.member_balance_history(_db(spark, path))


def lost_reservations(spark: SparkSession, path: str) -> DataFrame:
    return reports.lost_reservations(_db(spark, path))


# Integrity checks


def domain_violations(spark: SparkSession, path: str) -> DataFrame:
    return integrity.domain_violations(_db(spark, path))


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.duplicate_keys(_db(spark, path))


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return integrity.orphan_references(_db(spark, path))


def email_collisions(spark: SparkSession, path: str) -> DataFrame:
    return integrity.email_collisions(_db(spark, path))


# Merges that write a table


def ledger_latest_state(spark: SparkSession, path: str) -> DataFrame:
    merged = merges.ledger_latest_state(_db(spark, path))
    return write_table(merged, run_dir(spark, "ledger_latest_state", path) + "/books_on_stock.parquet", ("id",))


def wishlist_upsert(spark: SparkSession, path: str) -> DataFrame:
    merged = merges.wishlist_upsert(_db(spark, path))
    return write_table(merged, run_dir(spark, "wishlist_upsert", path) + "/users_wishlists.parquet", ("id_users", "id_books"))


# Requests and admission


def invalid_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requests that cannot be applied, written to a quarantine table."""
    db = _db(spark, path)
    bad = requests.checked_requests(db).where("reason IS NOT NULL")
    with small_tasks(*[db[t] for t in GROWING]):
        kept = write_table(bad, run_dir(spark, "invalid_requests", path) + "/quarantine.parquet", ("request_id",))
    return kept.select("request_id", "reason")


def contested_copies(spark: SparkSession, path: str) -> DataFrame:
    return _in_small_tasks(spark, path, "contested_copies", GROWING, requests.contested_copies)


def admit_reservations(spark: SparkSession, path: str) -> DataFrame:
    return _in_small_tasks(spark, path, "admit_reservations", GROWING, admission.admit_reservations)


def admit_pickups(spark: SparkSession, path: str) -> DataFrame:
    return _in_small_tasks(spark, path, "admit_pickups", GROWING, admission.admit_pickups)


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    return donations.assign_ids(_db(spark, path))


def apply_donations(spark: SparkSession, path: str) -> DataFrame:
    """Append valid donations to the ledger, refresh counters, write the new snapshot."""
    copies, after = donations.apply_donations(_db(spark, path))
    out = run_dir(spark, "apply_donations", path)
    changed = {n: after[n] for n in ("books_on_stock", "books", "users")}
    changed["donated_copies"] = copies
    written = write_snapshot(changed, out, {"books_on_stock": ("id",), "books": ("id",), "users": ("id",), "donated_copies": ("copy_id",)})
    return written["donated_copies"]


# Cached counters


def audit_counters(spark: SparkSession, path: str) -> DataFrame:
    return counters.audit_counters(_db(spark, path))


def _write_books(spark: SparkSession, job: str, path: str, books: DataFrame) -> DataFrame:
    return write_table(books, run_dir(spark, job, path) + "/books.parquet", ("id",)).select("id", "book_count", "updated_at")


def _write_users(spark: SparkSession, job: str, path: str, users: DataFrame) -> DataFrame:
    return write_table(users, run_dir(spark, job, path) + "/users.parquet", ("id",)).select("id", "books_count", "updated_at")


def refresh_book_counts(spark: SparkSession, path: str) -> DataFrame:
    return _write_books(spark, "refresh_book_counts", path, counters.refresh_book_counts(_db(spark, path)))


def refresh_user_points(spark: SparkSession, path: str) -> DataFrame:
    return _write_users(spark, "refresh_user_points", path, counters.refresh_user_points(_db(spark, path)))


def backfill_book_counts(spark: SparkSession, path: str) -> DataFrame:
    return _write_books(spark, "backfill_book_counts", path, counters.backfill_book_counts(_db(spark, path)))


def backfill_user_points(spark: SparkSession, path: str) -> DataFrame:
    return _write_users(spark, "backfill_user_points", path, counters.backfill_user_points(_db(spark, path)))


# Loading and conversion


def load_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Validate every table and publish a clean snapshot; counts per table."""
    with small_tasks(*_db(spark, path).values()):
        return snapshot.load_snapshot(spark, path, run_dir(spark, "load_snapshot", path))


def coerce_table(spark: SparkSession, raw: DataFrame, table: str, source: str) -> DataFrame:
    """Convert a text export of ``table`` to its declared types.

    Values that do not convert go to a rejects table; the typed rows are
    written and returned.
    """
    typed, rejects = convert.coerce_types(raw, table)
    out = run_dir(spark, "coerce_types", source, table)
    write_table(rejects, out + "/rejects.parquet")
    return write_table(typed, out + f"/{table}.parquet")


def load_with_defaults(spark: SparkSession, partial: DataFrame, table: str) -> DataFrame:
    """Fill the columns a load omits with their declared defaults."""
    return convert.apply_defaults(partial, table, AS_OF)


def load_partial_records(spark: SparkSession, records: Mapping[str, DataFrame], source: str) -> DataFrame:
    """Complete and load records of several tables that leave out columns.

    ``records`` has a table of ``fields`` maps for each table name, and
    ``source`` names the load. Writes each table's rows and its rejected
    records; returns how often each default was needed.
    """
    out = run_dir(spark, "load_partial_records", source)

    def load(table: str) -> DataFrame:
        rows, rejects = convert.complete_records(records[table], table)
        write_table(rejects, f"{out}/rejects/{table}.parquet")
        return convert.default_counts(write_table(rows, f"{out}/loaded/{table}.parquet"), table)

    counts = concurrently([lambda t=t: load(t) for t in records])
    return write_table(reduce(DataFrame.unionByName, counts).coalesce(1), f"{out}/counts.parquet")


# Catalogue maintenance


def add_books_status(spark: SparkSession, path: str, add_requests: DataFrame) -> DataFrame:
    status = catalog.add_books_status(_db(spark, path), add_requests)
    return status.select("request_id", "ok", "failed_on", "sqlstate", "message")


def add_books(spark: SparkSession, path: str, add_requests: DataFrame) -> DataFrame:
    """Add valid titles with their links and write the new snapshot; ``request_id, new_id``."""
    status, added, after = catalog.add_books(_db(spark, path), add_requests)
    out = run_dir(spark, "add_books", path)
    tables = {n: after[n] for n in ("books", "books_authors", "books_categories")}
    tables["added_titles"] = added
    written = write_snapshot(tables, out, {"books": ("id",), "added_titles": ("request_id",)})
    return written["added_titles"]


def export_catalog_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Write the catalogue with one folder per category (titles without one in the NULL folder).

    Each export goes to a new version folder and is published by a marker
    written after the last file, so readers never see a partial export.
    """
    db = _db(spark, path)
    out = run_dir(spark, "export_catalog_by_category", path)
    version = uuid.uuid4().hex
    target = f"{out}/versions/{version}"
    rows = catalog.catalog_by_category(db)
    # A rebalance gathers each category's rows and splits the large categories.
    rows.hint("rebalance", "id_categories").write.partitionBy("id_categories").parquet(target)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").json(f"{out}/{MARKER}")
    layout = T.StructType([f for f in rows.schema.fields if f.name != "id_categories"] + [rows.schema["id_categories"]])
    written = spark.read.schema(layout).parquet(target)
    return written.select(F.col("id_categories").cast("long"), F.col("id").alias("id_books"))


def current_catalog_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """The last complete category export under ``export_dir``."""
    version = spark.read.json(f"{export_dir}/{MARKER}").first()["version"]
    return spark.read.parquet(f"{export_dir}/versions/{version}")


def publisher_attributes(spark: SparkSession, path: str) -> DataFrame:
    return catalog.publisher_attributes(_db(spark, path))


def delete_members(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """Delete members with their consequences; write the changed tables as one snapshot."""
    after, stats = maintenance.delete_members(_db(spark, path), ids)
    return _write_changed(spark, "delete_members", path, after, stats, ("users", "books_on_stock", "users_wishlists", "users_comments", "books_rating"))


def delete_titles(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """Delete titles with their consequences; write the changed tables as one snapshot."""
    after, stats = maintenance.delete_titles(_db(spark, path), ids)
    names = ("books", "books_authors", "books_categories", "books_on_stock", "users_wishlists", "users_comments", "books_rating")
    return _write_changed(spark, "delete_titles", path, after, stats, names)


def rekey_titles(spark: SparkSession, path: str, mapping: DataFrame) -> DataFrame:
    """Re-key titles everywhere, or refuse the whole mapping; counts of changed values."""
    after, stats, applied = maintenance.rekey_titles(_db(spark, path), mapping)
    names = tuple(t for t, _ in maintenance.TITLE_REFERENCES) if applied else ()
    return _write_changed(spark, "rekey_titles", path, after, stats, names)


def _write_changed(spark, job, path, after, stats, names) -> DataFrame:
    out = run_dir(spark, job, path)
    tables = {n: after[n] for n in names}
    tables["changes"] = stats.coalesce(1)
    return write_snapshot(tables, out)["changes"]


def update_members(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Apply keyed member changes, bumping ``updated_at`` only where values change."""
    users = update_rows(_db(spark, path)["users"], changes, ["id"], AS_OF)
    written = write_table(users, run_dir(spark, "update_members", path) + "/users.parquet", ("id",))
    return written.select("id", *[c for c in changes.columns if c != "id"], "updated_at")


def merge_duplicate_members(spark: SparkSession, path: str, collation: str | None = accounts.SAME_LETTERS) -> DataFrame:
    """Merge accounts with equal e-mails and write all changed tables as one snapshot.

    ``collation=None`` compares e-mails exactly. Returns, for every account, the
    one kept and what it owns now.
    """
    db = _db(spark, path)
    merged = checkpointed(accounts.merged_accounts(db["users"], collation))
    after = accounts.merge_accounts(db, merged)
    tables = {n: after[n] for n in dict.fromkeys(["users", *(t for t, _ in accounts.MEMBER_REFERENCES)])}
    tables["merged_accounts"] = accounts.merge_report(db, after, merged)
    return write_snapshot(tables, run_dir(spark, "merge_duplicate_members", path, collation))["merged_accounts"]


def reserve_wished_copies(spark: SparkSession, path: str) -> DataFrame:
    """Reserve free copies for those who wish them and write the new ledger; the copies reserved."""
    db, out = _db(spark, path), run_dir(spark, "reserve_wished_copies", path)
    reserved = write_table(wishes.reserve_wished_copies(db), out + "/reserved.parquet", ("copy_id",))
    write_snapshot({"books_on_stock": wishes.with_reservations(db, reserved)["books_on_stock"]}, out + "/snapshot", {"books_on_stock": ("id",)})
    return reserved


# Copies taken and unchanged since before this day are archived.
ARCHIVE_BEFORE = dt.datetime(2020, 3, 1)


def archive_ledger(spark: SparkSession, path: str, before: dt.datetime = ARCHIVE_BEFORE) -> DataFrame:
    """Archive copies done with; write them, the remaining ledger and the members' carried sums.

    The three tables are published together as one snapshot, so a run that
    stops halfway changes nothing and can be run again. When ``path`` is itself
    such a snapshot, its carried sums are added to the new ones. Returns them.
    """
    tables = archive.archive_ledger(_db(spark, path), before, archive.earlier_sums(spark, path))
    return write_snapshot(tables, run_dir(spark, "archive_ledger", path, before), {archive.REMAINING: ("id",)})[archive.CARRIED]


def merge_into_ledger_table(spark: SparkSession, name: str, changes: DataFrame, source: str) -> DataFrame:
    """Merge a change file into the ledger table ``name``; ``copy_id, change`` for every copy in it.

    ``source`` names the file.
    """
    kinds = ledger_table.change_kinds(spark, name, changes).withColumnRenamed("id", "copy_id")
    done = write_table(kinds, run_dir(spark, "merge_into_ledger_table", name, source) + "/changes.parquet")
    ledger_table.merge(spark, name, changes)
    return done


# Streams over the request feed: each runs until the available input is consumed.


# Session setting: request files per micro-batch, so a large backlog is read in bounded batches.
STREAM_FILES_CONF = "spark.shelfshare.stream.maxFilesPerTrigger"


def _stream_dirs(spark: SparkSession, job: str, path: str) -> tuple[str, str]:
    base = run_dir(spark, job, path)
    return base + "/out", base + "/checkpoint"


def _files_per_batch(spark: SparkSession) -> int | None:
    value = spark.conf.get(STREAM_FILES_CONF, None)
    return int(value) if value else None


def stream_request_dedup(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_request_dedup", path)
    return streams.stream_request_dedup(spark, path, out, ck, _files_per_batch(spark))


def stream_daily_request_counts(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_daily_request_counts", path)
    return streams.stream_daily_request_counts(spark, path, out, ck, _files_per_batch(spark))


def stream_user_points(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_user_points", path)
    return _in_small_tasks(spark, path, "stream_user_points", GROWING, lambda db: streams.stream_user_points(db, path, out, ck, _files_per_batch(spark)))


def stream_book_counts(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_book_counts", path)
    return _in_small_tasks(spark, path, "stream_book_counts", GROWING, lambda db: streams.stream_book_counts(db, path, out, ck, _files_per_batch(spark)))


def stream_wish_alerts(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_wish_alerts", path)
    return streams.stream_wish_alerts(_db(spark, path), path, out, ck, _files_per_batch(spark))


def stream_admission(spark: SparkSession, path: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_admission", path)
    return streams.stream_admission(_db(spark, path), path, out, ck, _files_per_batch(spark))


# Approximate summaries and the SQL surface


def approx_distinct_members_per_title(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_members_per_title(_db(spark, path))


def approx_top_requested_copies(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_top_requested_copies(_db(spark, path))


def approx_pickup_delay_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_pickup_delay_quantiles(_db(spark, path))


def sql_function_surface(spark: SparkSession, path: str) -> DataFrame:
    return sql_surface.sql_function_surface(spark, _db(spark, path))


def sql_comment_report(spark: SparkSession, path: str) -> DataFrame:
    return sql_surface.sql_comment_report(spark, _db(spark, path))


# Whole request batches


def _apply(spark: SparkSession, db: Mapping[str, DataFrame], valid: DataFrame, out: str) -> DataFrame:
    """Decide ``valid`` requests, write the snapshot after them, and return their outcomes."""
    with small_tasks(*[db[t] for t in GROWING]):
        decided = write_table(walk.decide(db, valid), out + "/outcomes.parquet", ("request_id",))
        after = batch.apply_outcomes(db, decided, AS_OF)
        write_snapshot({n: after[n] for n in ("books_on_stock", "books", "users")}, out + "/snapshot", {"books_on_stock": ("id",)})
    return decided


def apply_ledger_updates(spark: SparkSession, path: str) -> DataFrame:
    """Decide and apply the log's reservations, cancellations and pickups; write the new snapshot.

    Donations are left to ``apply_donations``: members spend the points that
    the ledger shows.
    """
    db = _db(spark, path)
    valid = requests.valid_requests(db, requests.COPY_KINDS)
    return _apply(spark, db, valid, run_dir(spark, "apply_ledger_updates", path)).select(batch.OUTCOME_COLUMNS)


def apply_request_batch(spark: SparkSession, path: str, request_path: str | None = None, strict: bool = False) -> DataFrame:
    """Whole batch: read a request file, drop redeliveries, quarantine invalid requests,
    decide and apply every kind in order, refresh counters and write the new snapshot.

    ``request_path`` is a Parquet file or folder of requests; by default the
    snapshot's own request table. Returns every request's outcome, quarantined
    ones included. With ``strict`` the job fails and writes nothing if any
    statement would be refused on the ledger as it stands.
    """
    db = _db(spark, path)
    if request_path is not None:
        db = dict(db, exchange_requests=spark.read.schema(SCHEMAS["exchange_requests"]).parquet(request_path))
    if strict:
        walk.check_statements(db, requests.valid_requests(db), strict=True)
    out = run_dir(spark, "apply_request_batch", path, request_path)
    checked = requests.checked_requests(db)
    quarantine = write_table(checked.where(F.col("reason").isNotNull()), out + "/quarantine.parquet", ("request_id",))
    decided = _apply(spark, db, checked.where(F.col("reason").isNull()).drop("reason"), out)
    rejected = quarantine.withColumn("outcome", F.lit("quarantined"))
    return decided.select(batch.OUTCOME_COLUMNS).unionByName(rejected.select(batch.OUTCOME_COLUMNS))


def settle_requests_in_rounds(spark: SparkSession, path: str) -> DataFrame:
    """Decide the log in passes until no request waits for an earlier one; each request's final outcome and pass.

    A pass decides all chunks of the log side by side. Chunks that an earlier
    chunk's outcome changes are decided again in the next one.
    """
    db = _db(spark, path)
    decided = _apply(spark, db, requests.valid_requests(db), run_dir(spark, "settle_requests_in_rounds", path))
    return decided.select(*batch.OUTCOME_COLUMNS, "round")


def check_statements(spark: SparkSession, path: str) -> DataFrame:
    """Whether each statement of the request log would pass alone on the current ledger."""
    return _in_small_tasks(spark, path, "check_statements", GROWING, lambda db: walk.check_statements(db, requests.valid_requests(db)))


# Learning from wishes and ratings


def predict_title_ratings(spark: SparkSession, path: str) -> DataFrame:
    return learning.predict_title_ratings(_db(spark, path))


def recommend_titles(spark: SparkSession, path: str) -> DataFrame:
    return learning.recommend_titles(_db(spark, path))

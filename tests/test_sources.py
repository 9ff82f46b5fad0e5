"""Reading tables in several formats, strict schema checks and literal rows."""

from __future__ import annotations

import tempfile

import pytest

from shelfshare.plans import metrics
from shelfshare.sources.tables import SchemaMismatch, Tables, read_table, rows_table

from .compare import rows_of
from .conftest import data_dir


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_formats_round_trip(spark, fmt):
    src = Tables(spark, data_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix=f"fmt-{fmt}-")
    for t in ("users", "books_on_stock"):
        writer = src[t].write.format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        if fmt in ("csv", "json"):
            writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        writer.save(f"{root}/{t}.{fmt}")
    other = Tables(spark, root, fmt=fmt)
    assert rows_of(metrics.user_points(other)) == rows_of(metrics.user_points(src))
    assert rows_of(other["users"]) == rows_of(src["users"])


def test_strict_read_refuses_other_schema(spark):
    root = tempfile.mkdtemp(prefix="strict-")
    # A made-up categories file whose id column has the wrong type.
    spark.createDataFrame([("1", "x")], "id string, name_category string").write.parquet(f"{root}/categories.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "categories", strict=True)


def test_literal_rows(spark):
    df = rows_table(spark, "categories", [(1, "Проза"), (2, "Прочее")])
    assert df.columns == ["id", "name_category"] and df.count() == 2


def test_partitioned_snapshot_prunes(spark):
    from pyspark.sql import functions as F

    from shelfshare.sources.store import is_published, write_snapshot

    src = Tables(spark, data_dir("sf0.01"))
    req = src["exchange_requests"].withColumn("day", F.to_date("ts"))
    root = tempfile.mkdtemp(prefix="snap-")
    written = write_snapshot({"exchange_requests": req}, root, partition_by={"exchange_requests": ("day",)})
    assert is_published(spark, root)
    one_day = written["exchange_requests"].where(F.col("day") == F.lit("2021-03-02").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert one_day.count() == req.where(F.col("day") == F.lit("2021-03-02").cast("date")).count()


def test_a_loaded_snapshot_holds_the_clean_rows_only(spark, tmp_path):
    from shelfshare.sources.snapshot import load_snapshot
    from shelfshare.sources.store import new_version, published_version

    target = str(tmp_path / "snapshot")
    summary = {r.table_name: r for r in load_snapshot(spark, data_dir("sf0.001"), target).collect()}
    version = published_version(spark, target)
    tables = Tables(spark, version)
    assert {t: tables[t].count() for t in summary} == {t: r.rows_written for t, r in summary.items()}
    assert any(r.rows_rejected for r in summary.values())
    # A later write that stops before it is published leaves this version in place.
    tables["books"].limit(1).write.parquet(new_version(target) + "/books.parquet")
    assert published_version(spark, target) == version


def test_json_and_letter_case(spark):
    from pyspark.sql import functions as F

    from shelfshare.functions.columns import fold_email, is_json

    good = ['{"a":1,"a":2}', ' {"city": "Y"} ', "null", '"it\'s"', '{"q":"a\\"b"}', "[1,\n2]"]
    bad = ['{"city":"Y"}] junk', '{"a":1} junk', "", "{'a':1}", '"a\tb"', "1,2", '{"a":1', "[1,]"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r.ok for r in rows.select(is_json("t").alias("ok")).collect()] == [True] * len(good) + [False] * len(bad)
    names = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), ("İ",)], "t string")
    assert [r.t for r in names.select(fold_email(F.col("t")).alias("t")).collect()] == ["οδοσ", "οδοσ", "i"]


def test_a_missing_wish_count_is_the_lowest(spark):
    from datetime import datetime

    from shelfshare.plans.merges import wishlist_upsert

    at = datetime(2021, 1, 1)
    wishes = spark.createDataFrame([(1, 2, None, at, at), (1, 2, -5, at, at)], "id_users long, id_books long, wish_count int, created_at timestamp, updated_at timestamp")
    assert wishlist_upsert({"users_wishlists": wishes}).first().wish_count == -5


def test_report_rows_of_a_member_stay_together(spark):
    from shelfshare.plans.views import user_comment_report

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        rows = user_comment_report(Tables(spark, data_dir("sf0.001"))).collect()
    finally:
        spark.conf.unset(coalesce)
    starts = [i for i, r in enumerate(rows) if i == 0 or r.user_id != rows[i - 1].user_id]
    assert len(starts) == len({r.user_id for r in rows})
    assert all(rows[i].comments.startswith("Пользователь: ") and rows[i].book.startswith("ID: ") for i in starts)

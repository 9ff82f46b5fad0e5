"""The ledger as a named table: merges, versions and plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.sources import ledger_table
from shelfshare.sources.tables import rows_table

from .test_maintenance import T0

NAME = "test_ledger"


def ledger(spark, *rows):
    return rows_table(spark, "books_on_stock", [(i, 10, 1, T0, T0, None, holder) for i, holder in rows])


def contents(spark):
    return dict(spark.sql(f"SELECT id, received_by FROM {NAME}").collect())


def test_merge_replaces_adds_and_keeps(spark):
    ledger_table.store(ledger(spark, (1, None), (2, None), (3, 5)), NAME, buckets=4)
    changes = ledger(spark, (2, 7), (2, 7), (3, 5), (4, None))
    kinds = dict(jobs.merge_into_ledger_table(spark, NAME, changes, "test").collect())
    assert kinds == {2: "updated", 3: "unchanged", 4: "inserted"}
    assert contents(spark) == {1: None, 2: 7, 3: 5, 4: None}
    assert set(dict(jobs.merge_into_ledger_table(spark, NAME, changes, "test").collect()).values()) == {"unchanged"}


def test_a_failed_merge_leaves_the_table(spark):
    ledger_table.store(ledger(spark, (1, None)), NAME, buckets=4)
    broken = ledger(spark, (1, 9)).withColumn("id_books", F.raise_error(F.lit("made to fail")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        ledger_table.merge(spark, NAME, broken)
    assert contents(spark) == {1: None}


def test_stored_rows_are_not_moved(spark, capsys):
    late = dt.datetime(2021, 1, 1)
    ledger_table.store(ledger(spark, *[(i, None) for i in range(300)]), NAME, buckets=4)
    changes = ledger(spark, (2, 7), (400, 1)).withColumn("updated_at", F.lit(late).cast("timestamp_ntz"))
    ledger_table.compared(spark, NAME, changes).explain("simple")
    plan = capsys.readouterr().out.partition("== Physical Plan ==")[2].splitlines()
    stored = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above = [line for i, line in enumerate(plan[:stored]) if all(depth(line) < depth(later) for later in plan[i + 1 : stored + 1])]
    assert any("SortMergeJoin" in line for line in above)
    assert not any("Exchange" in line for line in above)

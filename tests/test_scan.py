"""Chunked running sums and minima against a sequential computation, on random rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shelfshare.operators.scan import running_min_before, running_sums

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 300), st.integers(-3, 3)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_running_scans_match_sequential(spark, rows):
    t0 = dt.datetime(2021, 3, 1)
    data = [(i, k, t0 + dt.timedelta(minutes=m), v) for i, (k, m, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "rid long, k long, ts timestamp_ntz, v long").withColumn("chunk", F.date_trunc("hour", "ts"))
    order = [F.col("ts").asc(), F.col("rid").asc()]
    out = running_sums(df, ["k"], "chunk", order, {"s": F.col("v")})
    out = running_min_before(out, ["k"], "chunk", order, "s", "m")
    got = {r.rid: (r.s, r.m) for r in out.collect()}
    expected = {}
    for key in {k for _, k, _, _ in data}:
        total, low = 0, None
        for rid, _, _, v in sorted((r for r in data if r[1] == key), key=lambda r: (r[2], r[0])):
            total += v
            expected[rid] = (total, low)
            low = total if low is None else min(low, total)
    assert got == expected

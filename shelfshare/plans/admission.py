"""Order-dependent admission of reservations and pickups.

Each accepted request changes what the member's next request may do, so a
member's requests are decided in ``(ts, request_id)`` order. The walk is
written as running sums and a running minimum over the member's requests
(see ``shelfshare.operators.scan``), which Spark computes in parallel even
for a member who makes a large share of all requests.

Requests of different members never affect each other here: a reservation or
pickup does not check whether another member holds the copy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.operators.scan import running_min_before, running_sums
from shelfshare.plans import metrics
from shelfshare.plans.requests import valid_requests
from shelfshare.sources.store import checkpointed

NO_POINTS = "no_points"


def request_order() -> list[Column]:
    return [F.col("ts").asc(), F.col("request_id").asc()]


def opening_holds(db: Mapping[str, DataFrame]) -> DataFrame:
    """``copy_id, user_id`` of every copy reserved in the opening ledger."""
    led = metrics.ledger(db, "reserved_by", where=F.col("reserved_by").isNotNull())
    return led.where(F.col("reserved_by").isNotNull()).select(F.col("id").alias("copy_id"), F.col("reserved_by").alias("user_id")).distinct()


def opening_allowance(db: Mapping[str, DataFrame]) -> DataFrame:
    """``user_id, allowance``: points minus open reservations in the opening ledger."""
    return metrics.user_points(db).join(metrics.open_reservation_counts(db), "user_id", "left").select(
        "user_id", (F.col("points") - F.coalesce("reserved", F.lit(0))).alias("allowance")
    )


def reservation_walk(
    reserves: DataFrame, holds: DataFrame, allowance: DataFrame, chunk_unit: str = "hour"
) -> DataFrame:
    """Decide ``reserves`` (request_id, ts, user_id, copy_id) in order per member.

    A request is a repeat, accepted without counting, when ``holds`` already
    pairs the copy with the member or the member named it in an earlier
    reserve request. The member's k-th counting request is accepted when k is
    at most their ``allowance``. Returns the requests with ``counts``, ``accepted``
    and ``reason``.
    """
    order = request_order()
    r = reserves.join(holds.select("copy_id", "user_id").distinct().withColumn("_held", F.lit(True)), ["copy_id", "user_id"], "left")
    at = F.struct("ts", "request_id")
    firsts = reserves.groupBy("user_id", "copy_id").agg(F.min(at).alias("_first"))
    r = r.join(firsts, ["user_id", "copy_id"]).withColumn("_is_first", at == F.col("_first"))
    r = r.withColumn("counts", F.col("_is_first") & F.col("_held").isNull()).withColumn("_chunk", F.date_trunc(chunk_unit, "ts"))
    r = running_sums(r, ["user_id"], "_chunk", order, {"_k": F.col("counts").cast("long")})
    r = r.join(allowance.select("user_id", F.col("allowance").alias("_allow")), "user_id", "left")
    ok = ~F.col("counts") | (F.col("_k") <= F.coalesce("_allow", F.lit(0)))
    return r.withColumn("accepted", ok).withColumn("reason", F.when(~ok, F.lit(NO_POINTS))).drop("_held", "_first", "_is_first", "_chunk", "_k", "_allow")


def reservation_decisions(db: Mapping[str, DataFrame], reserves: DataFrame, chunk_unit: str = "hour") -> DataFrame:
    """Decide ``reserves`` against the opening ledger: ``request_id, accepted, reason``."""
    w = reservation_walk(reserves, opening_holds(db), opening_allowance(db), chunk_unit)
    return w.select("request_id", "accepted", "reason")


def refusing(decisions: DataFrame) -> DataFrame:
    """``decisions`` that fail the job which reads them if any request is refused."""
    error = F.raise_error(F.concat(F.lit("request "), F.col("request_id").cast("string"), F.lit(": "), F.col("reason")))
    return decisions.withColumn("accepted", F.when(F.col("accepted"), F.lit(True)).otherwise(error.cast("boolean")))


def admit_reservations(db: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """``request_id, accepted, reason`` for every valid reserve request.

    With ``strict`` a refused request fails the job.
    """
    reserves = checkpointed(valid_requests(db, ["reserve"]).select("request_id", "ts", "user_id", "copy_id"))
    decided = reservation_decisions(db, reserves)
    return refusing(decided) if strict else decided


def pickup_walk(moves: DataFrame, start: DataFrame, chunk_unit: str = "hour") -> DataFrame:
    """Decide the takes among ``moves`` (request_id, ts, user_id, kind in take/donate).

    ``start`` holds ``user_id, balance``: the opening balance, not floored
    (0 when missing). Walking a member's requests in order, a donation adds
    one and a take is accepted when the balance is above 0, then spends one.

    With ``S`` = max(0, opening + donations so far) - takes so far, a take is
    accepted exactly when ``S`` does not fall below min(0, every earlier
    ``S``): the refused takes are the steps where the walk would go below zero.
    Returns every move with ``accepted`` (donations are always accepted) and
    ``reason``.
    """
    order = request_order()
    m = moves.join(start.select("user_id", F.col("balance").alias("_r0")), "user_id", "left")
    m = m.withColumn("_chunk", F.date_trunc(chunk_unit, "ts"))
    m = running_sums(
        m,
        ["user_id"],
        "_chunk",
        order,
        {"_d": (F.col("kind") == "donate").cast("long"), "_p": (F.col("kind") == "take").cast("long")},
    )
    m = m.withColumn("_s", F.greatest(F.coalesce("_r0", F.lit(0)) + F.col("_d"), F.lit(0)) - F.col("_p"))
    m = running_min_before(m, ["user_id"], "_chunk", order, "_s", "_smin")
    ok = (F.col("kind") != "take") | (F.col("_s") >= F.least(F.lit(0), F.coalesce("_smin", F.lit(0))))
    return m.withColumn("accepted", ok).withColumn("reason", F.when(~ok, F.lit(NO_POINTS))).drop("_r0", "_chunk", "_d", "_p", "_s", "_smin")


def pickup_decisions(db: Mapping[str, DataFrame], moves: DataFrame, chunk_unit: str = "hour") -> DataFrame:
    """Decide the takes among ``moves`` against the ledger's opening balances."""
    w = pickup_walk(moves, metrics.user_balances(db), chunk_unit)
    return w.where(F.col("kind") == "take").select("request_id", "user_id", "ts", "accepted", "reason")


def admit_pickups(db: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """``request_id, accepted, reason`` for every valid take request.

    With ``strict`` a refused request fails the job.
    """
    moves = checkpointed(valid_requests(db, ["take", "donate"]).select("request_id", "ts", "user_id", "kind"))
    decided = pickup_decisions(db, moves).select("request_id", "accepted", "reason")
    return refusing(decided) if strict else decided

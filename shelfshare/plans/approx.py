"""Approximate summaries that stay cheap on very large tables.

Quantiles use Spark's approximate percentile sketches, which merge partial
sketches on the map side, so a hot category costs no more than others.
Counts that a map-side combined aggregation already computes exactly and
cheaply are exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.operators.topk import top_k
from shelfshare.plans import metrics

# Accuracy of the percentile sketch: rank error is at most 1 / accuracy of the count.
PERCENTILE_ACCURACY = 10000


def approx_distinct_members_per_title(db: Mapping[str, DataFrame], rsd: float | None = None) -> DataFrame:
    """Distinct members engaged with each title by wishes, ratings or comments.

    By default the count is exact: (title, member) pairs are deduplicated on
    the map side and shuffled by the pair, so a hot title is spread over many
    tasks, then counted per title with partial aggregation. A sketch cannot
    keep small titles within a few percent, since one hash collision among
    eight members is already 12%. With ``rsd`` a HyperLogLog++ sketch of that
    relative error is used instead, which saves the pair shuffle.
    """
    engaged = (
        db["users_wishlists"].select("id_books", "id_users")
        .unionByName(db["books_rating"].select("id_books", "id_users"))
        .unionByName(db["users_comments"].select("id_books", "id_users"))
        .where(F.col("id_books").isNotNull())
    )
    if rsd is not None:
        members = F.approx_count_distinct("id_users", rsd)
        return engaged.groupBy("id_books").agg(members.cast("double").alias("members_approx"))
    pairs = engaged.where(F.col("id_users").isNotNull()).distinct()
    counted = pairs.groupBy("id_books").agg(F.count(F.lit(1)).cast("double").alias("members_approx"))
    titles = engaged.select("id_books").distinct()
    return titles.join(counted, "id_books", "left").select("id_books", F.coalesce("members_approx", F.lit(0.0)).alias("members_approx"))


def approx_top_requested_copies(db: Mapping[str, DataFrame], k: int = 100) -> DataFrame:
    """The ``k`` copies most often named by reserve, unreserve or take requests.

    Counting per copy is a map-side combined aggregation, so the counts are
    exact at the cost of one shuffle of (copy, partial count) pairs; only the
    best ``k`` per partition reach the final merge. Requests sharing an id are
    copies of one request, so they are deduplicated on the id over the three
    columns the count needs, with the filter applied at the scan.
    """
    wanted = F.col("kind").isin("reserve", "unreserve", "take") & F.col("copy_id").isNotNull()
    r = db["exchange_requests"].select("request_id", "kind", "copy_id").where(wanted).dropDuplicates(["request_id"])
    counts = r.groupBy("copy_id").agg(F.count(F.lit(1)).cast("double").alias("requests_approx"))
    return top_k(counts, [F.col("requests_approx").desc(), F.col("copy_id").asc()], k)


def pickup_delays(db: Mapping[str, DataFrame]) -> DataFrame:
    """``id_categories, delay_days`` for every taken copy under each category of its title."""
    copies = metrics.ledger(
        db, "id_books", "received_by", "registred_at", "updated_at", where=F.col("received_by").isNotNull() & F.col("id_books").isNotNull()
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("registred_at"), F.col("updated_at")) / F.lit(86400e6)
    copies = copies.select("id_books", delay.alias("delay_days"))
    links = db["books_categories"].distinct()
    return copies.join(links, "id_books").select("id_categories", "delay_days")


def approx_pickup_delay_quantiles(db: Mapping[str, DataFrame], accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per category: exact count of taken copies and approximate median and 90th percentile of their days in the ledger."""
    d = pickup_delays(db)
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    agg = d.groupBy("id_categories").agg(F.count(F.lit(1)).cast("long").alias("n_copies"), q.alias("q"))
    return agg.select("id_categories", "n_copies", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))

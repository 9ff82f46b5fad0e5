"""Mixing sources by temperature, as permutations of blocks within a budget.

A source's natural weight is its share of all tokens. Raising the shares to an
exponent below 1 and normalising lifts small sources. The exponent is found by
narrowing an interval until the mixture has the wanted entropy, or is as even
as a limit on repetition allows. Unless a budget is set, the mixture is as large
as it must be to hold every source in full. Each source is cut into blocks by a hash; the
mixture takes whole passes over a source's blocks and then, in the order of a
keyed permutation, as many more as its budget holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.llm.storage import materialised

BLOCKS = 1024  # per source: a source's weight is met to a thousandth of its size
MAX_BROADCAST_ROWS = 1 << 20
TRIALS, NARROWINGS = 65, 4


def tokens(text: Column) -> Column:
    """Words of a text, as its length for the mixture; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def exponent(sources: DataFrame, budget: float | None = None, max_repeats: float | None = None, entropy: float | None = None) -> tuple[float, float]:
    """The exponent that meets the target, and the budget over the sum that normalises its weights.

    ``sources`` has a column ``share`` that sums to 1 and ``budget`` is the
    mixture's size as a multiple of all tokens; None gives the largest source,
    which is repeated least, exactly one pass. ``entropy`` asks for that share
    of the entropy of an even mixture (0 to 1); ``max_repeats`` for the most
    even mixture that repeats no source more often. A target out of reach
    gives the nearest exponent between 0 (even) and 1 (natural).
    """
    low, high = 0.0, 1.0
    n, least, most = sources.agg(F.count("*"), F.min("share"), F.max("share")).first()
    scale = lambda a, norm: most ** (1 - a) if budget is None else budget / norm
    for _ in range(NARROWINGS):
        trials = [low + (high - low) * i / (TRIALS - 1) for i in range(TRIALS)]
        sums = sources.agg(*[F.sum(F.pow("share", F.lit(a))) for a in trials], *[F.sum(F.pow("share", F.lit(a)) * F.log("share")) for a in trials]).first()
        for i, a in enumerate(trials):
            if entropy is not None:
                reached = math.log(sums[i]) - a * sums[TRIALS + i] / sums[i] <= entropy * math.log(n)
            else:
                reached = scale(a, sums[i]) * least ** (a - 1) <= max_repeats
            if reached:
                break
        low, high = trials[max(i - 1, 0)], trials[i]
    return high, scale(high, sums[i])


def mixture(docs: DataFrame, budget: float | None = None, max_repeats: float | None = 4.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that make up the mixture, each as often as it is used.

    ``budget`` is the mixture's size in tokens as a multiple of the corpus. By
    default every row is used at least once, and small sources are repeated up
    to ``max_repeats`` times; a budget that is set may leave out rows of large
    sources. Adds ``epoch`` (pass over the source, from 0) and ``position`` (0 to 1);
    sorting by ``position`` gives an order in which every stretch holds the
    sources at their weights. Equal columns of the input are replaced. Rows
    without a source form a source of their own; sources without any token
    are left out. Only the table of blocks, BLOCKS rows per source, is
    broadcast, and only up to MAX_BROADCAST_ROWS rows.
    """
    docs = docs.drop("epoch", "position")
    block, name = "__block", "__source"
    keyed = docs.withColumn(block, F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BLOCKS))).withColumn(name, F.concat(F.lit("="), "source"))
    keyed = keyed.withColumn(name, F.coalesce(name, F.lit("")))
    blocks = materialised(keyed.groupBy(name, block).agg(F.sum(tokens(F.col("text"))).alias("tokens")), "source-blocks")
    sizes = blocks.groupBy(name).agg(F.sum("tokens").alias("size")).where("size > 0")
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return docs.withColumns({"epoch": F.lit(0), "position": F.lit(0.0)}).limit(0)
    shares = sizes.withColumn("share", F.col("size") / F.lit(float(total)))
    power, scale = exponent(shares, budget, max_repeats, entropy)
    quota = F.lit(scale * total) * F.pow("share", F.lit(power))
    # Rounding must not cost the largest source its last block.
    quotas = shares.withColumn("quota", F.greatest(quota, F.col("size").cast("double")) if budget is None else quota)

    passes = blocks.join(quotas, name).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor(F.col("quota") / F.col("size")).cast("int"))))
    order = Window.partitionBy(name, "epoch").orderBy(F.xxhash64(F.lit(seed), name, "epoch", block), block)
    placed = passes.withColumn("before", F.col("epoch") * F.col("size") + F.sum("tokens").over(order) - F.col("tokens"))
    # A block belongs to the mixture if its middle lies within the quota.
    taken = placed.where(F.col("before") + F.col("tokens") / 2 <= F.col("quota")).select(name, block, "epoch", (F.col("before") / F.greatest("quota", F.col("before") + 1)).alias("position"))
    taken = materialised(taken, "mixture-blocks")
    if taken.count() <= MAX_BROADCAST_ROWS:
        taken = F.broadcast(taken)
    return keyed.join(taken, [name, block]).drop(name, block)

"""Learning from wishes and ratings: rating prediction and title suggestions.

Both train Spark ML's alternating least squares, which splits members and
titles into blocks and exchanges factor blocks between executors, so the
training data is never gathered in one place. Ids are 64-bit and sparse, and
the model wants dense integer indexes, so every id is first given a dense
index with a distributed numbering.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.functions.columns import score_corrected
from shelfshare.operators.ids import consecutive_ids
from shelfshare.plans import metrics
from shelfshare.sources.store import checkpointed

SCORE_MIN, SCORE_MAX = 0.0, 4.0


def dense_index(ids: DataFrame, name: str) -> DataFrame:
    """``id, <name>``: distinct ids numbered 0, 1, 2, ... in id order."""
    distinct = ids.select("id").where(F.col("id").isNotNull()).distinct()
    return consecutive_ids(distinct, -1, [F.col("id").asc()], name=name).withColumn(name, F.col(name).cast("int"))


def rating_pairs(db: Mapping[str, DataFrame]) -> DataFrame:
    """``id_users, id_books, score``: mean corrected label score per member and title."""
    r = db["books_rating"].distinct().select("id_users", "id_books", score_corrected().alias("score"))
    r = r.where(F.col("score").isNotNull() & F.col("id_users").isNotNull() & F.col("id_books").isNotNull())
    return r.groupBy("id_users", "id_books").agg(F.avg("score").alias("score"))


def _indexes(users: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    return checkpointed(dense_index(users, "u")), checkpointed(dense_index(titles, "i"))


def fit_ratings(train: DataFrame, rank: int = 8, reg: float = 0.3, iters: int = 12, seed: int = 7):
    """Explicit-feedback ALS on ``u, i, score``."""
    als = ALS(userCol="u", itemCol="i", ratingCol="score", rank=rank, regParam=reg, maxIter=iters, seed=seed, coldStartStrategy="nan")
    return als.fit(train)


# Shrinkage of the bias terms towards zero, in pseudo-ratings.
BIAS_SHRINK = 5.0


def baseline(db: Mapping[str, DataFrame], pairs: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """Overall mean, and shrunk title and member biases around it.

    A title without ratings borrows the mean bias of its authors' titles, or
    else of its categories' titles.
    """
    overall = pairs.agg(F.avg("score")).first()[0]
    mu = float(overall if overall is not None else 2.0)
    title_bias = pairs.groupBy("id_books").agg((F.sum(F.col("score") - mu) / (F.count(F.lit(1)) + BIAS_SHRINK)).alias("b_i"))
    links_a = db["books_authors"].distinct()
    links_c = db["books_categories"].distinct()
    by_author = links_a.join(title_bias, "id_books").groupBy("id_authors").agg(F.avg("b_i").alias("m"))
    via_author = links_a.join(by_author, "id_authors").groupBy("id_books").agg(F.avg("m").alias("b_a"))
    by_cat = links_c.join(title_bias, "id_books").groupBy("id_categories").agg(F.avg("b_i").alias("m"))
    via_cat = links_c.join(by_cat, "id_categories").groupBy("id_books").agg(F.avg("m").alias("b_c"))
    titles = title_bias.select("id_books").unionByName(via_author.select("id_books")).unionByName(via_cat.select("id_books")).distinct()
    item = titles.join(title_bias, "id_books", "left").join(via_author, "id_books", "left").join(via_cat, "id_books", "left").select(
        "id_books", F.coalesce("b_i", "b_a", "b_c").alias("b_item"), F.col("b_i").isNotNull().alias("rated_title")
    )
    with_item = pairs.join(title_bias, "id_books")
    user_bias = with_item.groupBy("id_users").agg((F.sum(F.col("score") - mu - F.col("b_i")) / (F.count(F.lit(1)) + BIAS_SHRINK)).alias("b_user"))
    return mu, checkpointed(item), checkpointed(user_bias)


def predict_pairs(db: Mapping[str, DataFrame], pairs: DataFrame, targets: DataFrame, **als_args) -> DataFrame:
    """Predict the score of each ``targets`` (id_users, id_books) pair from the rated ``pairs``.

    The prediction is the overall mean plus the member's and the title's
    biases plus the model's residual, which ALS learns from what the biases
    leave unexplained. Parts that are unknown for a pair (a member or title
    never rated) count as zero; a title never rated borrows the bias of its
    authors' or categories' titles. Scores are clipped to the label range.
    ``source`` tells whether the model's residual was used.
    """
    mu, item, user = baseline(db, pairs)
    users, titles = _indexes(
        pairs.select(F.col("id_users").alias("id")).unionByName(targets.select(F.col("id_users").alias("id"))),
        pairs.select(F.col("id_books").alias("id")).unionByName(targets.select(F.col("id_books").alias("id"))),
    )
    ui = users.withColumnRenamed("id", "id_users")
    ti = titles.withColumnRenamed("id", "id_books")
    resid = pairs.join(item, "id_books").join(user, "id_users").select(
        "id_users", "id_books", (F.col("score") - mu - F.col("b_item") - F.col("b_user")).alias("score")
    )
    train = checkpointed(resid.join(ui, "id_users").join(ti, "id_books").select("u", "i", "score"))
    keyed = targets.join(ui, "id_users").join(ti, "id_books")
    if train.limit(1).count() == 0:
        scored = keyed.withColumn("prediction", F.lit(None).cast("float"))
    else:
        scored = fit_ratings(train, **als_args).transform(keyed).withColumn(
            "prediction", F.when(F.isnan("prediction"), None).otherwise(F.col("prediction"))
        )
    s = scored.join(item, "id_books", "left").join(user, "id_users", "left")
    value = F.lit(mu) + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_item", F.lit(0.0)) + F.coalesce("prediction", F.lit(0.0))
    clipped = F.least(F.greatest(value, F.lit(SCORE_MIN)), F.lit(SCORE_MAX)).cast("double")
    source = F.when(F.col("prediction").isNotNull(), F.lit("model")).otherwise(F.lit("baseline"))
    return s.select("id_users", "id_books", clipped.alias("predicted_score"), source.alias("source"))


def predict_title_ratings(db: Mapping[str, DataFrame], **als_args) -> DataFrame:
    """Predicted label score (0 to 4) for every title a member wished but never rated."""
    pairs = rating_pairs(db)
    wished = db["users_wishlists"].select("id_users", "id_books").where(F.col("id_users").isNotNull() & F.col("id_books").isNotNull()).distinct()
    rated = db["books_rating"].select("id_users", "id_books").distinct()
    targets = wished.join(rated, ["id_users", "id_books"], "left_anti")
    return predict_pairs(db, pairs, targets, **als_args)


def interactions(db: Mapping[str, DataFrame]) -> DataFrame:
    """``id_users, id_books, strength``: wanted copies plus well-rated labels (Good, Perfect)."""
    w = db["users_wishlists"].distinct().select("id_users", "id_books", F.coalesce(F.col("wish_count"), F.lit(1)).cast("double").alias("strength"))
    r = db["books_rating"].distinct().select("id_users", "id_books", score_corrected().alias("s"))
    r = r.where(F.col("s") >= 3).select("id_users", "id_books", (F.col("s") - 2).cast("double").alias("strength"))
    both = w.unionByName(r).where(F.col("id_users").isNotNull() & F.col("id_books").isNotNull())
    return both.groupBy("id_users", "id_books").agg(F.sum("strength").alias("strength"))


def member_groups(inter: DataFrame, groups: int = 20, rank: int = 8, seed: int = 7) -> DataFrame:
    """``id_users, group``: members clustered by their learned taste factors."""
    users, titles = _indexes(inter.select(F.col("id_users").alias("id")), inter.select(F.col("id_books").alias("id")))
    train = inter.join(users.withColumnRenamed("id", "id_users"), "id_users").join(titles.withColumnRenamed("id", "id_books"), "id_books")
    als = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=10, regParam=0.05, seed=seed)
    model = als.fit(checkpointed(train.select("u", "i", "strength")))
    factors = model.userFactors.select(F.col("id").alias("u"), array_to_vector("features").alias("features"))
    k = KMeans(k=groups, seed=seed, featuresCol="features", predictionCol="group").fit(factors)
    grouped = k.transform(factors).select("u", "group")
    return grouped.join(users.withColumnRenamed("u", "_u"), grouped["u"] == F.col("_u")).select(F.col("id").alias("id_users"), "group")


def ranked_lists(lists: DataFrame) -> DataFrame:
    """``group, id_books, score`` with the title's ``rank`` in its group, best score first.

    All lists are numbered in one distributed sort, so that a group's list,
    which may be the whole shelf, need not fit into one task.
    """
    placed = consecutive_ids(lists, 0, [F.col("group").asc(), F.col("score").desc(), F.col("id_books").asc()], name="place")
    first = placed.groupBy("group").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "group").select("group", "id_books", "score", (F.col("place") - F.col("first") + 1).alias("rank"))


def recommend_titles(db: Mapping[str, DataFrame], k: int = 10, groups: int = 20, seed: int = 7) -> DataFrame:
    """Up to ``k`` titles per member: on the shelf, favoured by similar members, new to the member.

    Members are grouped by taste learned from wishes and good ratings; each
    group ranks shelf titles by its members' summed interest. A member gets
    the best-ranked titles of their group that they have not wished or rated;
    members without history get the ranking over everyone. Each member is
    joined to exactly k plus (their own title count) ranks of the list, which
    is enough to fill k after removing their own titles, so the work is linear
    in members and interactions.
    """
    inter = checkpointed(interactions(db))
    if inter.limit(1).count() == 0:
        grouped = db["users"].sparkSession.createDataFrame([], "id_users long, group int")
    else:
        grouped = checkpointed(member_groups(inter, groups=groups, seed=seed))
    on_shelf = metrics.copies_available(db).where(F.col("available") > 0).select("id_books")
    members = db["users"].select(F.col("id").alias("id_users")).join(grouped, "id_users", "left").withColumn("group", F.coalesce("group", F.lit(-1)))
    interest = inter.join(grouped, "id_users").join(on_shelf, "id_books")
    per_group = interest.groupBy("group", "id_books").agg(F.sum("strength").alias("score"))
    overall = interest.groupBy("id_books").agg(F.sum("strength").alias("score")).withColumn("group", F.lit(-1))
    lists = per_group.unionByName(overall)
    ranked = ranked_lists(lists)
    own = inter.groupBy("id_users").agg(F.count(F.lit(1)).alias("own"))
    wanted = members.join(own, "id_users", "left").select(
        "id_users", "group", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("own", F.lit(0)))).alias("rank")
    )
    cands = wanted.join(ranked, ["group", "rank"]).join(inter.select("id_users", "id_books"), ["id_users", "id_books"], "left_anti")
    best = cands.withColumn("pos", F.row_number().over(Window.partitionBy("id_users").orderBy("rank"))).where(F.col("pos") <= k)
    return best.select("id_users", F.col("pos").cast("int").alias("rank"), "id_books", F.col("score").cast("double"))

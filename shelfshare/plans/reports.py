"""Reports over the catalogue, wishlists, comments, ratings and the ledger.

Facts are pre-aggregated to the grain of the join key before they meet a
dimension, so the joins never fan out and a hot key is summed on the map side
before any shuffle. Counts are 0, never NULL, where the report keeps a row
without activity.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.functions.columns import AS_OF, age_years, display_name, fold_name, half_even_ratio, sorted_join_distinct
from shelfshare.operators.scan import running_sums
from shelfshare.operators.topk import top_k
from shelfshare.plans import metrics
from shelfshare.plans.views import author_lists

# Titles per publisher name, zeros kept.
TITLES_PER_PUBLISHER_SQL = """
SELECT p.name_publisher, COUNT(b.id)::BIGINT AS total_books
FROM (SELECT DISTINCT * FROM publishers) p LEFT JOIN books b ON b.id_publishers = p.id
GROUP BY p.name_publisher
"""

# Ledger copies per publisher name, zeros kept, plus a grand total under a NULL name.
COPIES_PER_PUBLISHER_SQL = """
WITH per AS (
  SELECT p.name_publisher, COUNT(l.id)::BIGINT AS total_books
  FROM (SELECT DISTINCT * FROM publishers) p
  LEFT JOIN books b ON b.id_publishers = p.id
  LEFT JOIN (SELECT DISTINCT * FROM books_on_stock) l ON l.id_books = b.id
  GROUP BY p.name_publisher)
SELECT * FROM per
UNION ALL
SELECT NULL, COALESCE(SUM(total_books), 0)::BIGINT FROM per
"""

# Members without any wishlist row.
USERS_WITHOUT_WISHES_SQL = """
SELECT u.last_name || ' ' || u.first_name AS user_name, u.id AS user_id
FROM users u WHERE NOT EXISTS (SELECT 1 FROM users_wishlists w WHERE w.id_users = u.id)
"""

# Categories without any linked title.
EMPTY_CATEGORIES_SQL = """
SELECT c.name_category, c.id
FROM categories c WHERE NOT EXISTS (SELECT 1 FROM books_categories bc WHERE bc.id_categories = c.id)
"""

# Titles whose exact name is shared, with their distinct author names.
DUPLICATE_TITLES_SQL = """
WITH rep AS (SELECT name_book FROM books GROUP BY name_book HAVING COUNT(*) > 1),
an AS (
  SELECT ba.id_books, string_agg(DISTINCT a.last_name || ' ' || a.first_name, ', '
                                 ORDER BY a.last_name || ' ' || a.first_name) AS authors
  FROM books_authors ba JOIN authors a ON a.id = ba.id_authors GROUP BY ba.id_books)
SELECT b.id, b.name_book, an.authors
FROM books b JOIN rep ON rep.name_book = b.name_book LEFT JOIN an ON an.id_books = b.id
"""

# Titles whose names collide after trimming, lower-casing and reading ё as е.
DUPLICATE_TITLES_FOLDED_SQL = """
WITH f AS (SELECT id, name_book,
                  replace(lower(regexp_replace(name_book, '^\\s+|\\s+$', '', 'g')), 'ё', 'е') AS folded_name
           FROM books),
g AS (SELECT folded_name, COUNT(*)::BIGINT AS group_size FROM f GROUP BY folded_name HAVING COUNT(*) > 1)
SELECT f.id, f.name_book, f.folded_name, g.group_size FROM f JOIN g USING (folded_name)
"""

# The three categories whose titles are wanted in the most copies.
TOP_WISHED_CATEGORIES_SQL = """
WITH t AS (
  SELECT c.id, c.name_category, SUM(w.wish_count)::BIGINT AS total
  FROM categories c
  JOIN (SELECT DISTINCT * FROM books_categories) bc ON bc.id_categories = c.id
  JOIN books b ON b.id = bc.id_books
  JOIN (SELECT DISTINCT * FROM users_wishlists) w ON w.id_books = b.id
  GROUP BY c.id, c.name_category)
SELECT * FROM t ORDER BY total DESC NULLS LAST, id LIMIT 3
"""

# Titles wanted in more than one copy in total by members under 40.
WISHED_BY_AGE_SQL = """
WITH young AS (
  SELECT id FROM users
  WHERE 2021 - year(date_of_birth) - CASE WHEN 301 < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END < 40),
t AS (
  SELECT w.id_books, SUM(w.wish_count)::BIGINT AS total
  FROM (SELECT DISTINCT * FROM users_wishlists) w JOIN young ON young.id = w.id_users
  GROUP BY w.id_books),
auth AS (
  SELECT id_books, string_agg(name, ', ' ORDER BY name, id) AS author FROM (
    SELECT DISTINCT ba.id_books, a.id, a.last_name || ' ' || a.first_name AS name
    FROM books_authors ba JOIN authors a ON a.id = ba.id_authors) GROUP BY id_books)
SELECT b.id, b.name_book, auth.author, t.total
FROM t JOIN books b ON b.id = t.id_books LEFT JOIN auth ON auth.id_books = b.id
WHERE t.total > 1
"""

# The category whose titles received the most comments.
MOST_COMMENTED_CATEGORY_SQL = """
WITH t AS (
  SELECT c.id, c.name_category, COUNT(*)::BIGINT AS total_comments
  FROM categories c
  JOIN (SELECT DISTINCT * FROM books_categories) bc ON bc.id_categories = c.id
  JOIN users_comments uc ON uc.id_books = bc.id_books
  GROUP BY c.id, c.name_category)
SELECT * FROM t ORDER BY total_comments DESC, id LIMIT 1
"""

# The author whose rated titles have the highest mean of as-written title ratings.
TOP_RATED_AUTHOR_SQL = """
WITH r AS (SELECT DISTINCT * FROM books_rating),
s AS (
  SELECT id_books,
         SUM(CASE WHEN rating = 'Awful' THEN 0 WHEN rating = 'Bad' THEN 1 WHEN rating = 'Normal' THEN 2
                  WHEN rating = 'Good' THEN 3 ELSE 4 END) * 100 AS t, COUNT(*) AS n
  FROM r GROUP BY id_books),
h AS (SELECT id_books, t // n + CASE WHEN 2 * (t % n) > n OR (2 * (t % n) = n AND (t // n) % 2 = 1) THEN 1 ELSE 0 END AS h FROM s),
a AS (
  SELECT ba.id_authors, SUM(h.h) AS t, COUNT(h.h) AS n
  FROM (SELECT DISTINCT * FROM books_authors) ba LEFT JOIN h ON h.id_books = ba.id_books
  GROUP BY ba.id_authors),
m AS (
  SELECT id_authors,
         CASE WHEN n > 0 THEN CAST(t // n + CASE WHEN 2 * (t % n) > n OR (2 * (t % n) = n AND (t // n) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS total_rating
  FROM a)
SELECT au.id AS author_id, au.last_name || ' ' || au.first_name AS author_name, m.total_rating
FROM m JOIN authors au ON au.id = m.id_authors
ORDER BY m.total_rating DESC NULLS LAST, au.id LIMIT 1
"""

# Titles that never had a copy in the ledger.
TITLES_WITHOUT_COPIES_SQL = """
SELECT b.id, b.name_book FROM books b
WHERE NOT EXISTS (SELECT 1 FROM books_on_stock l WHERE l.id_books = b.id)
"""

# Titles without any linked existing author, with their count of dangling links.
TITLES_WITHOUT_AUTHORS_SQL = """
WITH l AS (SELECT DISTINCT * FROM books_authors)
SELECT b.id, b.name_book, (SELECT COUNT(*) FROM l WHERE l.id_books = b.id)::BIGINT AS n_links
FROM books b
WHERE NOT EXISTS (SELECT 1 FROM l JOIN authors a ON a.id = l.id_authors WHERE l.id_books = b.id)
"""

# Members with no trace of activity in any table.
INACTIVE_MEMBERS_SQL = """
WITH seen AS (
  SELECT received_from AS u FROM books_on_stock UNION SELECT reserved_by FROM books_on_stock
  UNION SELECT received_by FROM books_on_stock UNION SELECT id_users FROM users_wishlists
  UNION SELECT id_users FROM users_comments UNION SELECT id_users FROM books_rating
  UNION SELECT user_id FROM exchange_requests)
SELECT u.id AS user_id, u.registred_at FROM users u
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.u = u.id)
"""

# Per wished title: wanted copies, wishers, copies on the shelf and the shortfall.
DEMAND_VS_SUPPLY_SQL = """
WITH w AS (
  SELECT id_books, COALESCE(SUM(wish_count), 0)::BIGINT AS wished, COUNT(DISTINCT id_users)::BIGINT AS wishers
  FROM (SELECT DISTINCT * FROM users_wishlists) GROUP BY id_books),
a AS (
  SELECT id_books, COUNT(*)::BIGINT AS available FROM (SELECT DISTINCT * FROM books_on_stock)
  WHERE received_by IS NULL GROUP BY id_books)
SELECT b.id AS id_books, w.wished, w.wishers, COALESCE(a.available, 0)::BIGINT AS available,
       GREATEST(w.wished - COALESCE(a.available, 0), 0)::BIGINT AS shortfall
FROM books b JOIN w ON w.id_books = b.id LEFT JOIN a ON a.id_books = b.id
"""

# One line per member with all activity counts.
MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM books_on_stock),
d AS (SELECT received_from AS u, COUNT(*) AS n FROM l GROUP BY 1),
t AS (SELECT received_by AS u, COUNT(*) AS n FROM l GROUP BY 1),
r AS (SELECT reserved_by AS u, COUNT(*) AS n FROM l
      WHERE received_by IS NULL OR received_by <> reserved_by GROUP BY 1),
w AS (SELECT id_users AS u, SUM(wish_count) AS n FROM (SELECT DISTINCT * FROM users_wishlists) GROUP BY 1),
c AS (SELECT id_users AS u, COUNT(*) AS n FROM (SELECT DISTINCT * FROM users_comments) GROUP BY 1),
g AS (SELECT id_users AS u, COUNT(*) AS n FROM (SELECT DISTINCT * FROM books_rating) GROUP BY 1)
SELECT us.id AS user_id,
       COALESCE(d.n, 0)::BIGINT AS donated, COALESCE(t.n, 0)::BIGINT AS taken, COALESCE(r.n, 0)::BIGINT AS reserved,
       GREATEST(COALESCE(d.n, 0) - COALESCE(t.n, 0), 0)::BIGINT AS points,
       COALESCE(w.n, 0)::BIGINT AS wished, COALESCE(c.n, 0)::BIGINT AS comments, COALESCE(g.n, 0)::BIGINT AS ratings
FROM users us
LEFT JOIN d ON d.u = us.id LEFT JOIN t ON t.u = us.id LEFT JOIN r ON r.u = us.id
LEFT JOIN w ON w.u = us.id LEFT JOIN c ON c.u = us.id LEFT JOIN g ON g.u = us.id
"""

# How often each label was given to each title.
RATING_DISTRIBUTION_SQL = """
SELECT id_books, rating, COUNT(*)::BIGINT AS n_ratings FROM (SELECT DISTINCT * FROM books_rating) GROUP BY 1, 2
"""

# The hundred members who donated the most copies.
TOP_DONORS_SQL = """
WITH d AS (SELECT received_from AS user_id, COUNT(*)::BIGINT AS donated
           FROM (SELECT DISTINCT * FROM books_on_stock) WHERE received_from IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY donated DESC, user_id) AS INTEGER) AS rank, user_id, donated
FROM d ORDER BY donated DESC, user_id LIMIT 100
"""

# The hundred members with the highest point balance.
POINTS_LEADERBOARD_SQL = f"""
WITH p AS ({metrics.USER_POINTS_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY points DESC, user_id) AS INTEGER) AS rank, user_id, points
FROM p ORDER BY points DESC, user_id LIMIT 100
"""

# Copies reserved by one member and taken by another.
LOST_RESERVATIONS_SQL = """
SELECT id AS copy_id, id_books, reserved_by, received_by, updated_at
FROM (SELECT DISTINCT * FROM books_on_stock)
WHERE reserved_by IS NOT NULL AND received_by IS NOT NULL AND reserved_by <> received_by
"""


def titles_per_publisher(db: Mapping[str, DataFrame]) -> DataFrame:
    """Titles per publisher name; names without titles show 0.

    Titles are counted per publisher id first, then summed per name, since
    several publisher ids may share one name.
    """
    per_id = db["books"].where(F.col("id_publishers").isNotNull()).groupBy("id_publishers").agg(F.count(F.lit(1)).alias("n"))
    pubs = db["publishers"].select("id", "name_publisher").distinct()
    return (
        pubs.join(per_id, pubs["id"] == per_id["id_publishers"], "left")
        .groupBy("name_publisher")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_books"))
    )


def copies_per_publisher(db: Mapping[str, DataFrame], on_shelf_only: bool = False) -> DataFrame:
    """Ledger copies per publisher name, zeros kept, and a total row with a NULL name.

    Every copy counts, taken or not, as in the exchange's own report; with
    ``on_shelf_only`` only copies not yet taken count. Copies whose title or
    publisher is unknown count nowhere, also not in the total.
    """
    copies = metrics.ledger(db, "id_books", "received_by").where(F.col("id_books").isNotNull())
    if on_shelf_only:
        copies = copies.where(F.col("received_by").isNull())
    per_title = copies.groupBy("id_books").agg(F.count(F.lit(1)).alias("n"))
    books = db["books"].select(F.col("id").alias("id_books"), "id_publishers").where(F.col("id_publishers").isNotNull())
    per_pub = per_title.join(books, "id_books").groupBy("id_publishers").agg(F.sum("n").alias("n"))
    pubs = db["publishers"].select("id", "name_publisher").distinct()
    per_name = (
        pubs.join(per_pub, pubs["id"] == per_pub["id_publishers"], "left")
        .groupBy("name_publisher")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_books"))
    )
    total = per_name.agg(F.coalesce(F.sum("total_books"), F.lit(0)).cast("long").alias("total_books")).select(
        F.lit(None).cast("string").alias("name_publisher"), "total_books"
    )
    return per_name.unionByName(total)


def users_without_wishes(db: Mapping[str, DataFrame]) -> DataFrame:
    u = db["users"]
    w = db["users_wishlists"].select(F.col("id_users").alias("id")).distinct()
    return u.join(w, "id", "left_anti").select(display_name().alias("user_name"), F.col("id").alias("user_id"))


def empty_categories(db: Mapping[str, DataFrame]) -> DataFrame:
    c = db["categories"]
    links = db["books_categories"].select(F.col("id_categories").alias("id")).distinct()
    return c.join(links, "id", "left_anti").select("name_category", "id")


def duplicate_titles(db: Mapping[str, DataFrame], collation: str | None = None) -> DataFrame:
    """Titles whose name is shared by another title, with their distinct author names.

    Names are compared exactly by default; with a ``collation`` such as
    ``"UNICODE_CI_AI"`` they are compared under it (ignoring case and
    accents, so 'Ёж' equals 'еж').
    """
    b = db["books"]
    key = F.collate("name_book", collation) if collation else F.col("name_book")
    keyed = b.withColumn("_name_key", key)
    rep = keyed.groupBy("_name_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("_name_key")
    titles = keyed.join(rep, "_name_key", "left_semi").select("id", "name_book")
    links = db["books_authors"].select(F.col("id_books").alias("id"), "id_authors")
    authors = db["authors"].select(F.col("id").alias("id_authors"), display_name().alias("name"))
    names = titles.select("id").join(links, "id").join(authors, "id_authors").groupBy("id").agg(sorted_join_distinct("name", ", ").alias("authors"))
    return titles.join(names, "id", "left").select("id", "name_book", "authors")


def duplicate_titles_folded(db: Mapping[str, DataFrame]) -> DataFrame:
    """Titles whose names collide once case, outer white space and ё/е are ignored."""
    b = db["books"].select("id", "name_book", fold_name("name_book").alias("folded_name"))
    groups = b.groupBy("folded_name").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return b.join(groups, "folded_name").select("id", "name_book", "folded_name", F.col("group_size").cast("long"))


def top_wished_categories(db: Mapping[str, DataFrame], k: int = 3) -> DataFrame:
    """Categories whose titles are wanted in the most copies; a title counts in full in each of its categories."""
    per_title = db["users_wishlists"].distinct().groupBy("id_books").agg(F.sum("wish_count").alias("w"))
    per_title = per_title.join(db["books"].select(F.col("id").alias("id_books")), "id_books", "left_semi")
    links = db["books_categories"].distinct()
    cats = db["categories"].select(F.col("id").alias("id_categories"), "name_category")
    per_cat = (
        links.join(per_title, "id_books")
        .groupBy("id_categories")
        .agg(F.sum("w").cast("long").alias("total"))
        .join(cats, "id_categories")
        .select(F.col("id_categories").alias("id"), "name_category", "total")
    )
    return top_k(per_cat, [F.col("total").desc_nulls_last(), F.col("id").asc()], k)


def wished_by_age(
    db: Mapping[str, DataFrame], as_of: dt.date | dt.datetime = AS_OF, under: int = 40, more_than: int = 1
) -> DataFrame:
    """Titles that members younger than ``under`` want in more than ``more_than`` copies in total.

    Sums wanted quantities, not people. Members without a birth date drop out;
    titles without an author stay, with a NULL author list.
    """
    young = db["users"].where(age_years("date_of_birth", as_of) < under).select(F.col("id").alias("id_users"))
    w = db["users_wishlists"].distinct().join(young, "id_users", "left_semi")
    totals = w.groupBy("id_books").agg(F.sum("wish_count").cast("long").alias("total")).where(F.col("total") > more_than)
    books = db["books"].select(F.col("id").alias("id_books"), "name_book")
    return (
        totals.join(books, "id_books")
        .join(author_lists(db), "id_books", "left")
        .select(F.col("id_books").alias("id"), "name_book", "author", "total")
    )


def most_commented_category(db: Mapping[str, DataFrame], k: int = 1) -> DataFrame:
    """The category whose titles received the most comments, also from removed writers."""
    per_title = db["users_comments"].groupBy("id_books").agg(F.count(F.lit(1)).alias("n"))
    links = db["books_categories"].distinct()
    cats = db["categories"].select(F.col("id").alias("id_categories"), "name_category")
    per_cat = (
        links.join(per_title, "id_books")
        .groupBy("id_categories")
        .agg(F.sum("n").cast("long").alias("total_comments"))
        .join(cats, "id_categories")
        .select(F.col("id_categories").alias("id"), "name_category", "total_comments")
    )
    return top_k(per_cat, [F.col("total_comments").desc(), F.col("id").asc()], k)


def author_ratings(db: Mapping[str, DataFrame], scale: str = "as_written") -> DataFrame:
    """``author_id, total_rating`` for every author with a link.

    The unweighted mean of the linked titles' rounded ratings, rounded again
    half to even; unrated titles are ignored and an author without a rated
    title gets NULL. Ratings are taken in hundredths, so both roundings are exact.
    """
    s = metrics.title_scores(db, scale)
    h = s.select("id_books", half_even_ratio(F.col("total") * 100, "n").alias("h"))
    links = db["books_authors"].distinct()
    per_author = links.join(h, "id_books", "left").groupBy("id_authors").agg(F.sum("h").alias("t"), F.count("h").alias("n"))
    return per_author.select(
        F.col("id_authors").alias("author_id"),
        (half_even_ratio("t", "n") / 100.0).cast("double").alias("total_rating"),
    )


def top_rated_author(db: Mapping[str, DataFrame], k: int = 1, scale: str = "as_written") -> DataFrame:
    """The author with the highest mean title rating; authors without ratings rank last."""
    r = author_ratings(db, scale)
    a = db["authors"].select(F.col("id").alias("author_id"), display_name().alias("author_name"))
    ranked = r.join(a, "author_id").select("author_id", "author_name", "total_rating")
    return top_k(ranked, [F.col("total_rating").desc_nulls_last(), F.col("author_id").asc()], k)


def titles_without_copies(db: Mapping[str, DataFrame]) -> DataFrame:
    ledger = db["books_on_stock"].select(F.col("id_books").alias("id")).distinct()
    return db["books"].join(ledger, "id", "left_anti").select("id", "name_book")


def titles_without_authors(db: Mapping[str, DataFrame]) -> DataFrame:
    """Titles with no link to an existing author, with their number of dangling links."""
    links = db["books_authors"].distinct()
    authored = links.join(db["authors"].select(F.col("id").alias("id_authors")), "id_authors", "left_semi").select(F.col("id_books").alias("id")).distinct()
    n_links = links.groupBy(F.col("id_books").alias("id")).agg(F.count(F.lit(1)).alias("n_links"))
    return (
        db["books"]
        .join(authored, "id", "left_anti")
        .join(n_links, "id", "left")
        .select("id", "name_book", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def inactive_members(db: Mapping[str, DataFrame]) -> DataFrame:
    """Members named nowhere: no copy, wish, comment, rating or request of any kind."""
    l = db["books_on_stock"]
    seen = (
        l.select(F.col("received_from").alias("id"))
        .unionByName(l.select(F.col("reserved_by").alias("id")))
        .unionByName(l.select(F.col("received_by").alias("id")))
        .unionByName(db["users_wishlists"].select(F.col("id_users").alias("id")))
        .unionByName(db["users_comments"].select(F.col("id_users").alias("id")))
        .unionByName(db["books_rating"].select(F.col("id_users").alias("id")))
        .unionByName(db["exchange_requests"].select(F.col("user_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()  # a member with very many rows is one row per task before the shuffle
    )
    return db["users"].join(seen, "id", "left_anti").select(F.col("id").alias("user_id"), "registred_at")


def demand_vs_supply(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per wished title: copies wanted, distinct wishers, copies on the shelf and the shortfall."""
    w = db["users_wishlists"].distinct().groupBy("id_books").agg(
        F.coalesce(F.sum("wish_count"), F.lit(0)).cast("long").alias("wished"),
        F.count_distinct("id_users").cast("long").alias("wishers"),
    )
    shelf = metrics.ledger(db, "id_books", "received_by", where=F.col("received_by").isNull()).groupBy("id_books").agg(F.count(F.lit(1)).alias("available"))
    books = db["books"].select(F.col("id").alias("id_books"))
    out = books.join(w, "id_books").join(shelf, "id_books", "left").withColumn("available", F.coalesce("available", F.lit(0)).cast("long"))
    return out.select(
        "id_books", "wished", "wishers", "available", F.greatest(F.col("wished") - F.col("available"), F.lit(0)).cast("long").alias("shortfall")
    )


def member_activity_summary(db: Mapping[str, DataFrame]) -> DataFrame:
    """One line per member: donations, pickups, open reservations, points, wishes, comments, ratings."""
    users = db["users"].select(F.col("id").alias("user_id"))
    flows = metrics.member_flows(db)
    res = metrics.open_reservation_counts(db)
    wished = db["users_wishlists"].distinct().groupBy(F.col("id_users").alias("user_id")).agg(F.sum("wish_count").alias("wished"))
    comments = db["users_comments"].distinct().groupBy(F.col("id_users").alias("user_id")).agg(F.count(F.lit(1)).alias("comments"))
    ratings = db["books_rating"].distinct().groupBy(F.col("id_users").alias("user_id")).agg(F.count(F.lit(1)).alias("ratings"))
    out = users.join(flows, "user_id", "left").join(res, "user_id", "left").join(wished, "user_id", "left")
    out = out.join(comments, "user_id", "left").join(ratings, "user_id", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "user_id",
        z("donated").alias("donated"),
        z("taken").alias("taken"),
        z("reserved").alias("reserved"),
        F.greatest(z("donated") - z("taken"), F.lit(0)).cast("long").alias("points"),
        z("wished").alias("wished"),
        z("comments").alias("comments"),
        z("ratings").alias("ratings"),
    )


def rating_distribution(db: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per (title, label as stored); NULL labels form their own group."""
    return db["books_rating"].distinct().groupBy("id_books", "rating").agg(F.count(F.lit(1)).cast("long").alias("n_ratings"))


def top_donors(db: Mapping[str, DataFrame], k: int = 100) -> DataFrame:
    donated = (
        metrics.ledger(db, "received_from", where=F.col("received_from").isNotNull())
        .groupBy(F.col("received_from").alias("user_id"))
        .agg(F.count(F.lit(1)).cast("long").alias("donated"))
    )
    best = top_k(donated, [F.col("donated").desc(), F.col("user_id").asc()], k, rank_col="rank")
    return best.select("rank", "user_id", "donated")


def points_leaderboard(db: Mapping[str, DataFrame], k: int = 100) -> DataFrame:
    best = top_k(metrics.user_points(db), [F.col("points").desc(), F.col("user_id").asc()], k, rank_col="rank")
    return best.select("rank", "user_id", "points")


def lost_reservations(db: Mapping[str, DataFrame]) -> DataFrame:
    """Copies reserved by one member but taken by another; such reservations stay open."""
    l = metrics.ledger(db)
    lost = l.where(F.col("reserved_by").isNotNull() & F.col("received_by").isNotNull() & (F.col("reserved_by") != F.col("received_by")))
    return lost.select(F.col("id").alias("copy_id"), "id_books", "reserved_by", "received_by", "updated_at")


# Members waiting for titles with no copy on the shelf, in the order they asked.
TITLE_WAITLIST_SQL = """
WITH w AS (
  SELECT id_users, id_books, created_at,
         ROW_NUMBER() OVER (PARTITION BY id_users, id_books ORDER BY created_at, updated_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM users_wishlists)),
shelf AS (SELECT id_books, COUNT(*) AS n FROM (SELECT DISTINCT * FROM books_on_stock) WHERE received_by IS NULL GROUP BY 1),
waiting AS (
  SELECT w.id_books, w.id_users, w.created_at AS wished_at FROM w
  JOIN books b ON b.id = w.id_books JOIN users u ON u.id = w.id_users
  LEFT JOIN shelf ON shelf.id_books = w.id_books
  WHERE w.rn = 1 AND COALESCE(shelf.n, 0) = 0)
SELECT id_books, id_users, CAST(ROW_NUMBER() OVER (PARTITION BY id_books ORDER BY wished_at, id_users) AS BIGINT) AS position, wished_at
FROM waiting
"""


def title_waitlist(db: Mapping[str, DataFrame]) -> DataFrame:
    """Members waiting for each title that has no copy on the shelf, in the order they first wished it.

    One row per existing member and existing title with no available copy:
    ``id_books, id_users, position, wished_at``; position 1 is the member to
    tell first when a copy of the title is donated. Positions are a running
    count per title split into chunks by month, so a much-wanted title is not
    ranked in one task.
    """
    w = db["users_wishlists"].groupBy("id_users", "id_books").agg(F.min("created_at").alias("wished_at"))
    books = db["books"].select(F.col("id").alias("id_books"))
    users = db["users"].select(F.col("id").alias("id_users"))
    empty = metrics.copies_available(db).where(F.col("available") == 0).select("id_books")
    waiting = w.join(books, "id_books", "left_semi").join(users, "id_users", "left_semi").join(empty, "id_books", "left_semi")
    waiting = waiting.withColumn("_chunk", F.date_trunc("month", "wished_at"))
    ranked = running_sums(waiting, ["id_books"], "_chunk", [F.col("wished_at").asc(), F.col("id_users").asc()], {"position": F.lit(1).cast("long")})
    return ranked.select("id_books", "id_users", F.col("position").cast("long"), "wished_at")


# Each member's balance at the end of every day on which it changed.
MEMBER_BALANCE_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM books_on_stock),
moves AS (
  SELECT received_from AS user_id, CAST(registred_at AS DATE) AS day, 1 AS d FROM l WHERE received_from IS NOT NULL
  UNION ALL
  SELECT received_by, CAST(updated_at AS DATE), -1 FROM l WHERE received_by IS NOT NULL),
per_day AS (
  SELECT m.user_id, m.day, SUM(CASE WHEN d > 0 THEN 1 ELSE 0 END)::BIGINT AS donated,
         SUM(CASE WHEN d < 0 THEN 1 ELSE 0 END)::BIGINT AS taken, SUM(d) AS change
  FROM moves m JOIN users u ON u.id = m.user_id GROUP BY 1, 2)
SELECT user_id, day, donated, taken,
       CAST(SUM(change) OVER (PARTITION BY user_id ORDER BY day) AS BIGINT) AS balance,
       CAST(GREATEST(SUM(change) OVER (PARTITION BY user_id ORDER BY day), 0) AS BIGINT) AS points
FROM per_day
"""


def member_balance_history(db: Mapping[str, DataFrame]) -> DataFrame:
    """Each member's balance at the end of every day on which it changed.

    A ledger copy counts for its donor from the day it was registered and
    against its holder from the day of its last change, the ledger's record of
    when it was taken. Rows: ``user_id, day, donated, taken`` that day,
    ``balance`` (not floored) and ``points`` (floored at 0) after the day.
    Days without a change are not listed. The running balance is a chunked
    scan per member by month, so a very active member is not ranked in one task.
    """
    l = metrics.ledger(db, "received_from", "received_by", "registred_at", "updated_at")
    moves = l.select(
        F.explode(
            F.array(
                F.struct(F.col("received_from").alias("user_id"), F.to_date("registred_at").alias("day"), F.lit(1).alias("d")),
                F.struct(F.col("received_by").alias("user_id"), F.to_date("updated_at").alias("day"), F.lit(-1).alias("d")),
            )
        ).alias("m")
    ).select("m.*").where(F.col("user_id").isNotNull())
    per_day = moves.groupBy("user_id", "day").agg(
        F.sum(F.when(F.col("d") > 0, 1).otherwise(0)).cast("long").alias("donated"),
        F.sum(F.when(F.col("d") < 0, 1).otherwise(0)).cast("long").alias("taken"),
        F.sum("d").cast("long").alias("change"),
    )
    per_day = per_day.join(db["users"].select(F.col("id").alias("user_id")), "user_id", "left_semi")
    per_day = per_day.withColumn("_chunk", F.date_trunc("month", F.col("day")))
    running = running_sums(per_day, ["user_id"], "_chunk", [F.col("day").asc()], {"balance": F.col("change")})
    return running.select(
        "user_id", "day", "donated", "taken", F.col("balance").cast("long"), F.greatest("balance", F.lit(0)).cast("long").alias("points")
    )


# Monthly events per category, with the copies left on the shelf after each month.
MONTHLY_CATEGORY_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM books_on_stock),
e AS (
  SELECT registred_at AS happened, id_books, 1 AS donated, 0 AS taken, 0 AS wishes, 0 AS comments, 0 AS ratings FROM l
  UNION ALL SELECT updated_at, id_books, 0, 1, 0, 0, 0 FROM l WHERE received_by IS NOT NULL
  UNION ALL SELECT created_at, id_books, 0, 0, 1, 0, 0 FROM (SELECT DISTINCT * FROM users_wishlists)
  UNION ALL SELECT created_at, id_books, 0, 0, 0, 1, 0 FROM (SELECT DISTINCT * FROM users_comments)
  UNION ALL SELECT created_at, id_books, 0, 0, 0, 0, 1 FROM (SELECT DISTINCT * FROM books_rating)),
c AS (SELECT DISTINCT id_books, id_categories FROM books_categories WHERE id_categories IN (SELECT id FROM categories)),
m AS (SELECT CAST(DATE_TRUNC('month', happened) AS DATE) AS month, id_categories, SUM(donated) AS donated, SUM(taken) AS taken,
             SUM(wishes) AS wishes, SUM(comments) AS comments, SUM(ratings) AS ratings
      FROM e LEFT JOIN c ON c.id_books = e.id_books GROUP BY 1, 2)
SELECT month, id_categories, donated::BIGINT AS donated, taken::BIGINT AS taken,
       SUM(donated - taken) OVER (PARTITION BY id_categories ORDER BY month)::BIGINT AS on_shelf,
       wishes::BIGINT AS wishes, comments::BIGINT AS comments, ratings::BIGINT AS ratings
FROM m
"""


def monthly_category_report(db: Mapping[str, DataFrame]) -> DataFrame:
    """What happened to each category's titles month by month, and the copies left on the shelf.

    An event counts under every existing category of its title, or under NULL
    if there is none. ``on_shelf`` carries over months without events. Events
    are counted per title and month before they meet the categories, so a
    title in several categories multiplies counts, not events.
    """
    kinds = ("donated", "taken", "wishes", "comments", "ratings")
    copies = metrics.ledger(db, "id_books", "registred_at", "updated_at", "received_by")
    times = {
        "donated": copies.select("id_books", F.col("registred_at").alias("at")),
        "taken": copies.where("received_by IS NOT NULL").select("id_books", F.col("updated_at").alias("at")),
        "wishes": db["users_wishlists"].distinct().select("id_books", F.col("created_at").alias("at")),
        "comments": db["users_comments"].distinct().select("id_books", F.col("created_at").alias("at")),
        "ratings": db["books_rating"].distinct().select("id_books", F.col("created_at").alias("at")),
    }
    events = reduce(DataFrame.unionByName, [t.withColumn("kind", F.lit(k)) for k, t in times.items()])
    monthly = events.groupBy("id_books", F.trunc("at", "month").alias("month")).agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    links = db["books_categories"].join(db["categories"].select(F.col("id").alias("id_categories")), "id_categories", "left_semi").distinct()
    totals = monthly.join(links, "id_books", "left").groupBy("month", "id_categories").agg(*[F.sum(k).cast("long").alias(k) for k in kinds])
    so_far = Window.partitionBy("id_categories").orderBy("month")
    shelf = F.sum(F.col("donated") - F.col("taken")).over(so_far).cast("long")
    return totals.select("month", "id_categories", "donated", "taken", shelf.alias("on_shelf"), "wishes", "comments", "ratings")

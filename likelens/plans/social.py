"""Engagement analyses over users, posts and likes.

Conventions shared by every function here:

* a post or a like is one distinct id (re-delivered copies are collapsed first);
* days and hours are UTC, whatever the session time zone;
* ids are compared exactly as stored (no case folding or trimming);
* likes are aggregated *before* they are joined with posts, so the most-liked post reaches every
  join as one (or a few) pre-aggregated rows instead of a tenth of the likes table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likelens.functions.text import explode_tokens, hashtags, strip_text
from likelens.functions.time import (MICROS_PER_DAY, as_utc, recency_cutoff, seconds_between,
                                     utc_day, utc_hour_of_day)
from likelens.operators.counting import count_and_distinct
from likelens.operators.dedupe import distinct_by_id
from likelens.operators.engagement import (daily_like_counts, like_totals,
                                           likes_per_post_and_user, spike_scores, spikes)
from likelens.operators.ranking import top_k, top_k_per_group, with_position
from likelens.operators.skew import split_hot_join
from likelens.sources.catalog import save_table
from likelens.sources.jdbc import JdbcConnection, replace_table_jdbc
from likelens.sources.tables import read_social, read_table

#: When a job is to look back from: an aware time, an ISO text (UTC if it names no zone) or, if not
#: given, the moment at which the job runs.
Instant = dt.datetime | str | None

VIRAL_COLUMNS = ["post_id", "like_date", "daily_likes", "moving_avg", "spike_ratio",
                 "content", "created_at", "user_id"]


def unique_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per post id."""
    return distinct_by_id(posts, *columns)


# --------------------------------------------------------------------------- daily series

def daily_likes(likes: DataFrame) -> DataFrame:
    """Likes per post per UTC day; days without likes have no row."""
    return daily_like_counts(likes)


DAILY_LIKES_SQL = """
SELECT post_id, CAST(timezone('UTC', liked_at) AS DATE) AS like_date, count(*) AS daily_likes
FROM (SELECT DISTINCT * FROM post_likes) l
WHERE liked_at IS NOT NULL
GROUP BY 1, 2
"""


def like_moving_average(likes: DataFrame, window_rows: int = 3) -> DataFrame:
    """Every post-day with likes, its moving average over ``window_rows`` rows and the ratio."""
    return spike_scores(likes, window_rows)


LIKE_MOVING_AVERAGE_SQL = """
WITH daily AS (""" + DAILY_LIKES_SQL + """)
SELECT post_id, like_date, daily_likes,
       avg(daily_likes) OVER w AS moving_avg,
       daily_likes / avg(daily_likes) OVER w AS spike_ratio
FROM daily
WINDOW w AS (PARTITION BY post_id ORDER BY like_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def sorted_daily_likes(likes: DataFrame) -> DataFrame:
    """Daily counts in ascending (post_id, like_date) order with a gap-free ``position``."""
    return with_position(daily_like_counts(likes), [F.col("post_id"), F.col("like_date")])


SORTED_DAILY_LIKES_SQL = """
WITH daily AS (""" + DAILY_LIKES_SQL + """)
SELECT post_id, like_date, daily_likes,
       row_number() OVER (ORDER BY post_id COLLATE "C", like_date) AS position
FROM daily
"""


# --------------------------------------------------------------------------- viral posts

def viral_posts(posts: DataFrame, likes: DataFrame, window_rows: int = 3,
                threshold: float = 2.0) -> DataFrame:
    """Post-days whose likes spike above their moving average, with the post's details.

    Spike rows are computed from likes alone and are few, so they meet posts only at the end; a
    spike on a post absent from ``posts`` is dropped by the inner join.
    """
    hot = spikes(likes, window_rows, threshold)
    post_rows = unique_posts(_only_posts_in(posts, hot), "user_id", "content", "created_at")
    joined = hot.join(post_rows, hot["post_id"] == post_rows["id"], "inner")
    return joined.select(*VIRAL_COLUMNS)


def _only_posts_in(posts: DataFrame, rows: DataFrame) -> DataFrame:
    """The posts whose id occurs as ``post_id`` in ``rows``, selected before the posts are
    de-duplicated, so only those posts (with their text) are shuffled."""
    ids = rows.select(F.col("post_id").alias("_wanted")).distinct()
    return posts.join(ids, posts["id"] == ids["_wanted"], "left_semi")


VIRAL_POSTS_SQL = """
WITH scored AS (""" + LIKE_MOVING_AVERAGE_SQL + """)
SELECT s.post_id, s.like_date, s.daily_likes, s.moving_avg, s.spike_ratio,
       p.content, p.created_at, p.user_id
FROM scored s JOIN (SELECT DISTINCT * FROM posts) p ON s.post_id = p.id
WHERE s.spike_ratio > 2.0
"""


def viral_posts_job(spark: SparkSession, source: str | JdbcConnection,
                    table: str = "viral_posts") -> DataFrame:
    """Find spiking post-days and save them as ``table``, replacing earlier contents (also with
    an empty result)."""
    result = viral_posts(read_table(spark, source, "posts"), read_table(spark, source, "post_likes"))
    return save_table(result, table)


def viral_posts_database_job(spark: SparkSession, conn: JdbcConnection | None = None,
                             schema: str = "public", table: str = "viral_posts") -> DataFrame:
    """Find spiking post-days from a database's posts and likes and replace a table there by them.

    The connection comes from the caller or from the ``DB_*`` environment variables.
    """
    conn = conn or JdbcConnection.from_env()
    result = viral_posts(read_table(spark, conn, "posts"), read_table(spark, conn, "post_likes"))
    return replace_table_jdbc(result, conn, table, schema)


def viral_authors(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Authors whose posts had like spikes: spike days, spiking posts and the largest ratio."""
    return (viral_posts(posts, likes).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("viral_days"),
                 F.count_distinct("post_id").alias("viral_posts"),
                 F.max("spike_ratio").alias("max_spike_ratio")))


VIRAL_AUTHORS_SQL = """
WITH v AS (""" + VIRAL_POSTS_SQL + """)
SELECT user_id, count(*) AS viral_days, count(DISTINCT post_id) AS viral_posts,
       max(spike_ratio) AS max_spike_ratio
FROM v GROUP BY user_id
"""


# --------------------------------------------------------------------------- post totals

def posts_with_totals(posts: DataFrame, likes: DataFrame,
                      columns: tuple[str, ...] = ("user_id", "content", "created_at")) -> DataFrame:
    """Every distinct post with ``columns`` and ``total_likes`` (distinct like ids naming it, 0 if none)."""
    post_rows = unique_posts(posts, *columns)
    totals = like_totals(likes)
    joined = post_rows.join(totals, post_rows["id"] == totals["post_id"], "left")
    return joined.select("id", *columns, F.coalesce("total_likes", F.lit(0)).alias("total_likes"))


def most_liked(posts: DataFrame, likes: DataFrame, k: int) -> DataFrame:
    """The ``k`` most-liked posts with ``total_likes`` and ``rank``, best first.

    Posts are ranked by id and count alone; only the winners' text is fetched.
    """
    scored = posts_with_totals(posts, likes, ()).withColumnRenamed("id", "post_id")
    order = [F.desc("total_likes"), F.asc("post_id")]
    top = F.broadcast(top_k(scored, order, k, rank="rank"))
    return posts.join(top, posts["id"] == top["post_id"]).select(
        "post_id", "user_id", "content", "created_at", "total_likes", "rank").distinct().orderBy("rank")


def posts_view(posts: DataFrame, likes: DataFrame, view_name: str | None = "posts_view") -> DataFrame:
    """Every post with its all-time like count, registered as a temporary view for SQL users."""
    result = posts_with_totals(posts, likes).select("id", "user_id", "content", "total_likes", "created_at")
    if view_name:
        result.createOrReplaceTempView(view_name)
    return result


POSTS_VIEW_SQL = """
SELECT p.id, p.user_id, p.content, coalesce(t.total_likes, 0) AS total_likes, p.created_at
FROM (SELECT DISTINCT * FROM posts) p
LEFT JOIN (SELECT post_id, count(DISTINCT id) AS total_likes FROM post_likes GROUP BY post_id) t
  ON p.id = t.post_id
"""


def posts_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, posts, likes = read_social(spark, data_dir)
    return posts_view(posts, likes)


def recent_posts(posts: DataFrame, as_of: Instant = None,
                 days: int = 30) -> DataFrame:
    """Posts created at or after midnight UTC ``days`` days before ``as_of``'s day.

    There is no upper bound, so posts dated after ``as_of`` are kept.  The bound is a literal
    instant compared with the bare column, so it is pushed into the parquet scan.
    """
    return unique_posts(_created_since(posts, as_of, days), "user_id", "content", "created_at")


def _created_since(posts: DataFrame, as_of: Instant, days: int) -> DataFrame:
    return posts.where(F.col("created_at") >= F.lit(recency_cutoff(as_of, days)))


RECENT_POSTS_SQL = """
SELECT DISTINCT id, user_id, content, created_at FROM posts
WHERE created_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""


def top_recent_posts(posts: DataFrame, likes: DataFrame, as_of: Instant = None,
                     days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` most-liked posts among those created in the last ``days`` days.

    Likes of any age count; unliked recent posts are eligible with 0; ties go to the smaller id.
    """
    return most_liked(_created_since(posts, as_of, days), likes, k).drop("rank")


TOP_RECENT_POSTS_SQL = """
SELECT p.id AS post_id, p.user_id, p.content, p.created_at, coalesce(t.n, 0) AS total_likes
FROM (""" + RECENT_POSTS_SQL + """) p
LEFT JOIN (SELECT post_id, count(DISTINCT id) AS n FROM post_likes GROUP BY post_id) t
  ON p.id = t.post_id
ORDER BY total_likes DESC, post_id COLLATE "C" LIMIT 10
"""


def top_recent_posts_job(spark: SparkSession, data_dir: str, as_of: Instant = None) -> DataFrame:
    _, posts, likes = read_social(spark, data_dir)
    return top_recent_posts(posts, likes, as_of)


def recent_posts_job(spark: SparkSession, data_dir: str, as_of: Instant = None) -> DataFrame:
    return recent_posts(read_table(spark, data_dir, "posts"), as_of)


def top_posts_all_time(posts: DataFrame, likes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-liked posts over all time, numbered by ``rank``."""
    return most_liked(posts, likes, k)


TOP_POSTS_ALL_TIME_SQL = """
SELECT id AS post_id, user_id, content, created_at, total_likes,
       CAST(row_number() OVER (ORDER BY total_likes DESC, id COLLATE "C") AS INTEGER) AS rank
FROM (""" + POSTS_VIEW_SQL + """) v
ORDER BY total_likes DESC, id COLLATE "C" LIMIT 10
"""


def top_posts_per_author(posts: DataFrame, likes: DataFrame, k: int = 3) -> DataFrame:
    """Each author's ``k`` most-liked posts (unliked posts compete with 0)."""
    scored = posts_with_totals(posts, likes, ("user_id",)).withColumnRenamed("id", "post_id")
    top = top_k_per_group(scored, ["user_id"], [F.desc("total_likes"), F.asc("post_id")], k)
    return top.select("user_id", "rank", "post_id", "total_likes")


TOP_POSTS_PER_AUTHOR_SQL = """
SELECT user_id, rank, post_id, total_likes FROM (
  SELECT user_id, id AS post_id, total_likes,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_likes DESC, id COLLATE "C")
              AS INTEGER) AS rank
  FROM (""" + POSTS_VIEW_SQL + """) v) r
WHERE rank <= 3
"""


def trending_posts(posts: DataFrame, likes: DataFrame, as_of: Instant = None,
                   days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` posts with most likes in ``[as_of - days, as_of)``, whatever their age."""
    end = as_utc(as_of or dt.datetime.now(dt.timezone.utc))
    start = end - dt.timedelta(days=days)
    window = likes.where((F.col("liked_at") >= F.lit(start)) & (F.col("liked_at") < F.lit(end)))
    recent = like_totals(window, "recent_likes")
    post_rows = unique_posts(_only_posts_in(posts, recent), "user_id", "created_at")
    joined = recent.join(post_rows, recent["post_id"] == post_rows["id"], "inner")
    scored = joined.select("post_id", "user_id", "created_at", "recent_likes")
    return top_k(scored, [F.desc("recent_likes"), F.asc("post_id")], k, rank="rank")


TRENDING_POSTS_SQL = """
WITH r AS (
  SELECT post_id, count(DISTINCT id) AS recent_likes FROM post_likes
  WHERE liked_at >= TIMESTAMPTZ '2024-04-13 00:00:00+00' AND liked_at < TIMESTAMPTZ '2024-04-20 00:00:00+00'
  GROUP BY post_id)
SELECT r.post_id, p.user_id, p.created_at, r.recent_likes,
       CAST(row_number() OVER (ORDER BY r.recent_likes DESC, r.post_id COLLATE "C") AS INTEGER) AS rank
FROM r JOIN (SELECT DISTINCT id, user_id, created_at FROM posts) p ON r.post_id = p.id
ORDER BY rank LIMIT 10
"""


def trending_posts_job(spark: SparkSession, data_dir: str, as_of: Instant = None) -> DataFrame:
    _, posts, likes = read_social(spark, data_dir)
    return trending_posts(posts, likes, as_of)


# --------------------------------------------------------------------------- posts with likes

def posts_with_likes(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Every post paired with each of its likes; an unliked post appears once with NULL likes.

    Written as matched pairs plus unliked posts rather than a left join: with likes as the
    streamed side of an inner join, adaptive execution can split the most-liked post's partition
    across tasks, which it cannot do for the right side of a left outer join.
    """
    post_rows = unique_posts(posts, "user_id", "content", "created_at").withColumnRenamed("id", "post_id")
    like_rows = distinct_by_id(likes, "post_id", "user_id", "liked_at").select(
        F.col("id").alias("like_id"), "post_id", F.col("user_id").alias("liker_id"), "liked_at")
    matched = split_hot_join(like_rows, post_rows.withColumnRenamed("post_id", "_pid"), "post_id", "_pid",
                             counted=likes)
    liked_ids = like_rows.select("post_id").distinct()
    unliked = post_rows.join(liked_ids, "post_id", "left_anti").select(
        "post_id", "user_id", "content", "created_at",
        F.lit(None).cast("string").alias("like_id"), F.lit(None).cast("string").alias("liker_id"),
        F.lit(None).cast("timestamp").alias("liked_at"))
    cols = ["post_id", "user_id", "content", "created_at", "like_id", "liker_id", "liked_at"]
    return matched.select(*cols).unionByName(unliked.select(*cols))


POSTS_WITH_LIKES_SQL = """
SELECT p.id AS post_id, p.user_id, p.content, p.created_at,
       l.id AS like_id, l.user_id AS liker_id, l.liked_at
FROM (SELECT DISTINCT * FROM posts) p
LEFT JOIN (SELECT DISTINCT * FROM post_likes) l ON p.id = l.post_id
"""


# --------------------------------------------------------------------------- per-user views

def likes_given_per_user(likes: DataFrame) -> DataFrame:
    """Per liking user: likes given and distinct posts liked (users is not consulted)."""
    unique = distinct_by_id(likes.where(F.col("user_id").isNotNull()), "user_id", "post_id")
    return count_and_distinct(unique, ["user_id"], "post_id", "likes_given", "distinct_posts")


LIKES_GIVEN_PER_USER_SQL = """
SELECT user_id, count(*) AS likes_given, count(DISTINCT post_id) AS distinct_posts
FROM (SELECT DISTINCT * FROM post_likes) l WHERE user_id IS NOT NULL GROUP BY user_id
"""


def author_engagement(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per author: posts written, likes received and distinct users who liked them."""
    authored = unique_posts(posts, "user_id").where(F.col("user_id").isNotNull())
    n_posts = authored.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))
    pairs = likes_per_post_and_user(likes).withColumnRenamed("user_id", "liker_id")
    owners = authored.select(F.col("id").alias("post_id"), F.col("user_id").alias("author_id"))
    received = (pairs.join(owners, "post_id", "inner")
                .groupBy("author_id", "liker_id").agg(F.sum("n").alias("n"))
                .groupBy("author_id").agg(F.sum("n").alias("likes_received"),
                                          F.count("liker_id").alias("distinct_likers")))
    joined = n_posts.join(received, n_posts["user_id"] == received["author_id"], "left")
    return joined.select("user_id", "n_posts",
                         F.coalesce("likes_received", F.lit(0)).alias("likes_received"),
                         F.coalesce("distinct_likers", F.lit(0)).alias("distinct_likers"))


AUTHOR_ENGAGEMENT_SQL = """
WITH p AS (SELECT DISTINCT id, user_id FROM posts WHERE user_id IS NOT NULL),
     l AS (SELECT DISTINCT id, post_id, user_id FROM post_likes)
SELECT p.user_id, count(DISTINCT p.id) AS n_posts, count(l.id) AS likes_received,
       count(DISTINCT l.user_id) AS distinct_likers
FROM p LEFT JOIN l ON l.post_id = p.id
GROUP BY p.user_id
"""


def self_likes(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per author, likes they gave to their own posts and how many posts that involved."""
    pairs = likes_per_post_and_user(likes)
    owners = unique_posts(posts, "user_id").select(F.col("id").alias("post_id"),
                                                   F.col("user_id").alias("author_id"))
    own = pairs.join(owners, "post_id", "inner").where(F.col("user_id") == F.col("author_id"))
    return own.groupBy("user_id").agg(F.sum("n").alias("self_likes"),
                                      F.count(F.lit(1)).alias("posts_self_liked"))


SELF_LIKES_SQL = """
SELECT l.user_id, count(*) AS self_likes, count(DISTINCT l.post_id) AS posts_self_liked
FROM (SELECT DISTINCT id, post_id, user_id FROM post_likes) l
JOIN (SELECT DISTINCT id, user_id FROM posts) p ON l.post_id = p.id
WHERE l.user_id = p.user_id
GROUP BY l.user_id
"""


def repeat_likes(likes: DataFrame) -> DataFrame:
    """(post, user) pairs liked under two or more distinct like ids."""
    unique = distinct_by_id(likes.where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull()),
                            "post_id", "user_id", "liked_at")
    grouped = unique.groupBy("post_id", "user_id").agg(
        F.count(F.lit(1)).alias("n_likes"), F.min("liked_at").alias("first_liked_at"),
        F.max("liked_at").alias("last_liked_at"))
    return grouped.where(F.col("n_likes") >= 2)


REPEAT_LIKES_SQL = """
SELECT post_id, user_id, count(*) AS n_likes, min(liked_at) AS first_liked_at,
       max(liked_at) AS last_liked_at
FROM (SELECT DISTINCT * FROM post_likes) l
WHERE post_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY post_id, user_id HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- timing

def likes_before_creation(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Likes stamped strictly before the post they like was created."""
    like_rows = distinct_by_id(likes.where(F.col("liked_at").isNotNull()),
                               "post_id", "user_id", "liked_at")
    post_rows = unique_posts(posts.where(F.col("created_at").isNotNull()), "created_at")
    joined = split_hot_join(like_rows, post_rows.withColumnRenamed("id", "pid"), "post_id", "pid", counted=likes,
                            extra=F.col("liked_at") < F.col("created_at"))
    return joined.select(F.col("id").alias("like_id"), "post_id", "user_id", "liked_at",
                         "created_at", seconds_between("created_at", "liked_at").alias("lead_seconds"))


LIKES_BEFORE_CREATION_SQL = """
SELECT l.id AS like_id, l.post_id, l.user_id, l.liked_at, p.created_at,
       (epoch_us(p.created_at) - epoch_us(l.liked_at)) / 1e6 AS lead_seconds
FROM (SELECT DISTINCT * FROM post_likes) l
JOIN (SELECT DISTINCT id, created_at FROM posts) p ON l.post_id = p.id
WHERE l.liked_at < p.created_at
"""


def first_like_latency(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """For each liked post, the time from creation to its first like (``min`` needs no dedupe)."""
    first = (likes.where(F.col("liked_at").isNotNull()).groupBy("post_id")
             .agg(F.min("liked_at").alias("first_liked_at")))
    post_rows = unique_posts(posts.where(F.col("created_at").isNotNull()), "user_id", "created_at")
    joined = first.join(post_rows, first["post_id"] == post_rows["id"], "inner")
    return joined.select("post_id", "user_id", "created_at", "first_liked_at",
                         seconds_between("first_liked_at", "created_at").alias("latency_seconds"))


FIRST_LIKE_LATENCY_SQL = """
SELECT p.id AS post_id, p.user_id, p.created_at, f.first_liked_at,
       (epoch_us(f.first_liked_at) - epoch_us(p.created_at)) / 1e6 AS latency_seconds
FROM (SELECT post_id, min(liked_at) AS first_liked_at FROM post_likes
      WHERE liked_at IS NOT NULL GROUP BY post_id) f
JOIN (SELECT DISTINCT id, user_id, created_at FROM posts WHERE created_at IS NOT NULL) p
  ON f.post_id = p.id
"""


def hourly_like_profile(likes: DataFrame) -> DataFrame:
    """Likes per UTC hour of day and each hour's share of all likes."""
    unique = distinct_by_id(likes.where(F.col("liked_at").isNotNull()), "liked_at")
    hours = unique.groupBy(utc_hour_of_day("liked_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_likes"))
    total = hours.agg(F.sum("n_likes")).scalar()
    return hours.withColumn("share", F.col("n_likes") / total)


HOURLY_LIKE_PROFILE_SQL = """
SELECT CAST(hour(timezone('UTC', liked_at)) AS INTEGER) AS hour, count(*) AS n_likes,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM post_likes) l WHERE liked_at IS NOT NULL GROUP BY 1
"""


def daily_active_likers(likes: DataFrame) -> DataFrame:
    """Per UTC day: likes, distinct likers and distinct posts liked.

    Each distinct count is taken in two steps (pairs, then pairs per day), so a day, which holds
    every like of that day, never sends its distinct values to a single task.
    """
    unique = distinct_by_id(likes.where(F.col("liked_at").isNotNull()),
                            "post_id", "user_id", "liked_at").withColumn("like_date", utc_day("liked_at"))
    likers = count_and_distinct(unique, ["like_date"], "user_id", "n_likes", "n_likers")
    liked_posts = (unique.groupBy("like_date", "post_id").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy("like_date").agg(F.count("post_id").alias("n_posts")))
    return likers.join(liked_posts, "like_date").select("like_date", "n_likes", "n_likers", "n_posts")


DAILY_ACTIVE_LIKERS_SQL = """
SELECT CAST(timezone('UTC', liked_at) AS DATE) AS like_date, count(*) AS n_likes,
       count(DISTINCT user_id) AS n_likers, count(DISTINCT post_id) AS n_posts
FROM (SELECT DISTINCT * FROM post_likes) l WHERE liked_at IS NOT NULL GROUP BY 1
"""


def post_age_curve(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """How likes spread over whole days after their post's creation, with a cumulative share.

    The result has one row per age in days, bounded by the data's time span, so the running sum
    over it is a small single-task window.
    """
    like_rows = distinct_by_id(likes.where(F.col("liked_at").isNotNull()), "post_id", "liked_at")
    post_rows = unique_posts(posts.where(F.col("created_at").isNotNull()), "created_at")
    joined = split_hot_join(like_rows, post_rows.withColumnRenamed("id", "pid"), "post_id", "pid",
                            counted=likes)
    age = F.floor((F.unix_micros("liked_at") - F.unix_micros("created_at")) / F.lit(MICROS_PER_DAY))
    counts = joined.groupBy(age.cast("int").alias("age_days")).agg(F.count(F.lit(1)).alias("n_likes"))
    running = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return counts.withColumn("cumulative_share",
                             F.sum("n_likes").over(running) / F.sum("n_likes").over(everything))


POST_AGE_CURVE_SQL = """
WITH a AS (
  SELECT CAST(floor((epoch_us(l.liked_at) - epoch_us(p.created_at)) / 86400000000.0) AS INTEGER) AS age_days
  FROM (SELECT DISTINCT id, post_id, liked_at FROM post_likes WHERE liked_at IS NOT NULL) l
  JOIN (SELECT DISTINCT id, created_at FROM posts WHERE created_at IS NOT NULL) p ON l.post_id = p.id)
SELECT age_days, count(*) AS n_likes,
       sum(count(*)) OVER (ORDER BY age_days) / sum(count(*)) OVER () AS cumulative_share
FROM a GROUP BY age_days
"""


# --------------------------------------------------------------------------- users

def shared_emails(users: DataFrame) -> DataFrame:
    """Normalised e-mail addresses (trimmed, lower-cased) held by two or more user ids."""
    normalised = users.select(F.lower(strip_text("email")).alias("email"), "id")
    pairs = normalised.where(F.col("id").isNotNull()).distinct()
    counted = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("n_users"))
    return counted.where(F.col("n_users") >= 2)


SHARED_EMAILS_SQL = """
SELECT lower(trim(email)) AS email, count(DISTINCT id) AS n_users
FROM users GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def user_status_counts(users: DataFrame) -> DataFrame:
    """Accounts and rows per normalised status (trimmed, lower-cased, NULL as ``unknown``)."""
    normalised = users.select(F.coalesce(F.lower(strip_text("status")), F.lit("unknown")).alias("status"), "id")
    return count_and_distinct(normalised, ["status"], "id", "n_rows", "n_users").select(
        "status", "n_users", "n_rows")


USER_STATUS_COUNTS_SQL = """
SELECT coalesce(lower(trim(status)), 'unknown') AS status, count(DISTINCT id) AS n_users,
       count(*) AS n_rows
FROM users GROUP BY 1
"""


# --------------------------------------------------------------------------- post text

def hashtag_trends(posts: DataFrame) -> DataFrame:
    """Per UTC day of creation and hashtag, the number of distinct posts using it."""
    post_rows = unique_posts(posts.where(F.col("content").isNotNull() & F.col("created_at").isNotNull()),
                             "content", "created_at")
    tagged = post_rows.select(utc_day("created_at").alias("day"),
                              F.explode(hashtags("content")).alias("hashtag"))
    return tagged.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))


def post_word_count(posts: DataFrame) -> DataFrame:
    """Word frequencies over post content, with the number of posts using each word."""
    post_rows = unique_posts(posts.where(F.col("content").isNotNull()), "content")
    words = explode_tokens(post_rows, "content", keep=["id"])
    return count_and_distinct(words, ["word"], "id", "n", "n_posts")


# --------------------------------------------------------------------------- runners

def _posts_likes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_likes")


def daily_likes_job(spark, data_dir):
    return daily_likes(read_table(spark, data_dir, "post_likes"))


def like_moving_average_job(spark, data_dir):
    return like_moving_average(read_table(spark, data_dir, "post_likes"))


def sorted_daily_likes_job(spark, data_dir):
    return sorted_daily_likes(read_table(spark, data_dir, "post_likes"))


def viral_authors_job(spark, data_dir):
    return viral_authors(*_posts_likes(spark, data_dir))


def top_posts_all_time_job(spark, data_dir):
    return top_posts_all_time(*_posts_likes(spark, data_dir))


def top_posts_per_author_job(spark, data_dir):
    return top_posts_per_author(*_posts_likes(spark, data_dir))


def posts_with_likes_job(spark, data_dir):
    return posts_with_likes(*_posts_likes(spark, data_dir))


def likes_given_per_user_job(spark, data_dir):
    return likes_given_per_user(read_table(spark, data_dir, "post_likes"))


def author_engagement_job(spark, data_dir):
    return author_engagement(*_posts_likes(spark, data_dir))


def self_likes_job(spark, data_dir):
    return self_likes(*_posts_likes(spark, data_dir))


def repeat_likes_job(spark, data_dir):
    return repeat_likes(read_table(spark, data_dir, "post_likes"))


def likes_before_creation_job(spark, data_dir):
    return likes_before_creation(*_posts_likes(spark, data_dir))


def first_like_latency_job(spark, data_dir):
    return first_like_latency(*_posts_likes(spark, data_dir))


def hourly_like_profile_job(spark, data_dir):
    return hourly_like_profile(read_table(spark, data_dir, "post_likes"))


def daily_active_likers_job(spark, data_dir):
    return daily_active_likers(read_table(spark, data_dir, "post_likes"))


def post_age_curve_job(spark, data_dir):
    return post_age_curve(*_posts_likes(spark, data_dir))


def shared_emails_job(spark, data_dir):
    return shared_emails(read_table(spark, data_dir, "users"))


def user_status_counts_job(spark, data_dir):
    return user_status_counts(read_table(spark, data_dir, "users"))


def hashtag_trends_job(spark, data_dir):
    return hashtag_trends(read_table(spark, data_dir, "posts"))


def post_word_count_job(spark, data_dir):
    return post_word_count(read_table(spark, data_dir, "posts"))

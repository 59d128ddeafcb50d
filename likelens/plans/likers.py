"""What the users who like posts do over time: who stays, and who finds spiking posts first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likelens.functions.ids import unpacked_id, with_packed_ids
from likelens.functions.time import MICROS_PER_DAY, utc_day
from likelens.operators.engagement import spikes
from likelens.operators.skew import split_hot_join
from likelens.plans.social import DAILY_LIKES_SQL
from likelens.sources.tables import read_table


def liker_cohorts(likes: DataFrame) -> DataFrame:
    """Users by the week of their first like, and how many of them like posts in each later week.

    Weeks start on Monday, UTC.  Every cohort has a row for each week up to the last one with likes,
    also for weeks in which none of its users was active.
    """
    weeks = (likes.where(F.col("user_id").isNotNull() & F.col("liked_at").isNotNull())
             .groupBy("user_id").agg(F.collect_set(F.trunc(utc_day("liked_at"), "week")).alias("weeks")))
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users")))
    last_week = active.agg(F.max("week")).scalar()
    grid = active.where(F.col("week") == F.col("cohort_week")).select(
        "cohort_week", F.col("active_users").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int")))
        .alias("week_number")).withColumn("week", F.date_add("cohort_week", F.col("week_number") * 7))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", "week_number", "cohort_size",
        F.coalesce("active_users", F.lit(0)).alias("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("cohort_size")).alias("retention"))


LIKER_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', liked_at)) AS DATE) AS week
  FROM post_likes WHERE user_id IS NOT NULL AND liked_at IS NOT NULL),
joined AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM joined GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, cohort_size,
         unnest(range(0, (SELECT max(week) FROM active) - cohort_week + 1, 7)) // 7 AS week_number
  FROM sizes)
SELECT g.cohort_week, CAST(g.week_number AS INTEGER) AS week_number, g.cohort_size,
       count(a.user_id) AS active_users, count(a.user_id) / g.cohort_size AS retention
FROM grid g LEFT JOIN (SELECT * FROM active JOIN joined USING (user_id)) a
  ON a.cohort_week = g.cohort_week AND a.week = g.cohort_week + CAST(g.week_number * 7 AS INTEGER)
GROUP BY g.cohort_week, g.week_number, g.cohort_size
"""


def viral_trendsetters(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Users who liked posts on a day before those first spiked, and the share of such posts among
    all posts they liked."""
    first_spike = spikes(likes).groupBy("post_id").agg(F.min("like_date").alias("spike_day"))
    post_days = posts.select(F.col("id").alias("_post")).distinct().join(
        first_spike, F.col("_post") == first_spike["post_id"], "left").select("_post", "spike_day")
    liked = (likes.where(F.col("user_id").isNotNull() & F.col("liked_at").isNotNull())
             .groupBy("user_id", "post_id").agg(F.min(utc_day("liked_at")).alias("first_day")))
    matched = split_hot_join(liked, post_days, "post_id", "_post", counted=likes)
    early = F.count(F.when(F.col("first_day") < F.col("spike_day"), 1))
    return (matched.groupBy("user_id")
            .agg(early.alias("early_posts"), F.count(F.lit(1)).alias("posts_liked"))
            .where(F.col("early_posts") > 0)
            .withColumn("early_share", F.col("early_posts") / F.col("posts_liked")))


VIRAL_TRENDSETTERS_SQL = """
WITH daily AS (""" + DAILY_LIKES_SQL + """),
scored AS (
  SELECT post_id, like_date, daily_likes / avg(daily_likes) OVER (
           PARTITION BY post_id ORDER BY like_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ratio
  FROM daily),
spiked AS (SELECT post_id, min(like_date) AS spike_day FROM scored WHERE ratio > 2.0 GROUP BY post_id),
liked AS (
  SELECT user_id, post_id, min(CAST(timezone('UTC', liked_at) AS DATE)) AS first_day FROM post_likes
  WHERE user_id IS NOT NULL AND liked_at IS NOT NULL AND post_id IN (SELECT id FROM posts)
  GROUP BY user_id, post_id)
SELECT user_id, count(*) FILTER (first_day < spike_day) AS early_posts, count(*) AS posts_liked,
       count(*) FILTER (first_day < spike_day) / count(*) AS early_share
FROM liked LEFT JOIN spiked USING (post_id) GROUP BY user_id HAVING early_posts > 0
"""


def post_like_retention(posts: DataFrame, likes: DataFrame, days: int = 7) -> DataFrame:
    """For each post, the share of its likers who like another post by its author within ``days``
    days after their first like of it.

    Likes are marked as the liker's first of their post before they meet the posts.  Then a liker's
    likes of one author are brought together and put in order once, the latest first, and each is told
    when a like of another post follows: at the next instant with likes, unless only the same post was
    liked then; in that case whatever follows that like does.  So no like is paired with others,
    however many a user gives.
    """
    likes = with_packed_ids(likes)
    of_post = Window.partitionBy("post_id", "liker").orderBy(F.desc("ago"))
    known = likes.where(F.col("user_id").isNotNull() & F.col("liked_at").isNotNull()).select(
        "post_id", F.col("user_id").alias("liker"), (-F.unix_micros("liked_at")).alias("ago")).withColumn(
        "is_first", F.row_number().over(of_post) == 1)
    authors = with_packed_ids(posts.where(F.col("user_id").isNotNull()).select("id", "user_id")).distinct()
    # The windows below all keep to these partitions and to one sorting.
    liked = split_hot_join(known, authors, "post_id", "id", counted=likes).repartition("liker", "user_id")
    instant = Window.partitionBy("liker", "user_id", "ago")
    later = (Window.partitionBy("liker", "user_id").orderBy("ago")
             .rangeBetween(Window.unboundedPreceding, -1))
    only = F.when(F.min("post_id").over(instant) == F.max("post_id").over(instant), F.col("post_id"))
    followed = (liked.withColumn("only", only)
                .withColumns({"next_ago": F.last("ago").over(later), "next_only": F.last("only").over(later)})
                .withColumn("other", F.when(~F.col("next_only").eqNullSafe(F.col("post_id")), F.col("next_ago")))
                .withColumn("back", F.coalesce("other", F.last("other", ignorenulls=True).over(later))))
    returns = F.count(F.when(F.col("ago") - F.col("back") <= days * MICROS_PER_DAY, 1))
    return (followed.where("is_first").groupBy("post_id", "user_id")
            .agg(F.count(F.lit(1)).alias("likers"), returns.alias("returning_likers"))
            .withColumns({"post_id": unpacked_id("post_id"), "user_id": unpacked_id("user_id"),
                          "retention": F.col("returning_likers") / F.col("likers")}))


POST_LIKE_RETENTION_SQL = """
WITH liked AS (
  SELECT l.post_id, p.user_id, l.user_id AS liker, l.liked_at
  FROM post_likes l JOIN (SELECT DISTINCT id, user_id FROM posts) p ON l.post_id = p.id
  WHERE l.user_id IS NOT NULL AND l.liked_at IS NOT NULL),
starts AS (SELECT post_id, user_id, liker, min(liked_at) AS start FROM liked GROUP BY ALL),
back AS (
  SELECT DISTINCT s.post_id, s.liker FROM starts s JOIN liked l
    ON l.liker = s.liker AND l.user_id = s.user_id AND l.post_id <> s.post_id
   AND l.liked_at > s.start AND l.liked_at <= s.start + INTERVAL 168 HOUR)
SELECT s.post_id, s.user_id, count(*) AS likers, count(b.liker) AS returning_likers,
       count(b.liker) / count(*) AS retention
FROM starts s LEFT JOIN back b ON b.post_id = s.post_id AND b.liker = s.liker
GROUP BY s.post_id, s.user_id
"""


def liker_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return liker_cohorts(read_table(spark, data_dir, "post_likes"))


def viral_trendsetters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return viral_trendsetters(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_likes"))


def post_like_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_like_retention(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_likes"))

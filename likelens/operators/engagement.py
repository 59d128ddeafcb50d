"""Like counting, moving averages and spike detection.

The daily series of a post has one row per calendar day that had a like, so a post holds at most
one row per day of the data's time span however many likes it receives.  That bounds every window
partition below, including the most-liked post's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likelens.functions.time import utc_day
from likelens.operators.dedupe import distinct_by_id


def daily_like_counts(likes: DataFrame) -> DataFrame:
    """Distinct like ids per post and UTC day: ``[post_id, like_date, daily_likes]``.

    Likes with a NULL ``liked_at`` have no day and are left out.  Copies are collapsed by id first
    (a shuffle hashed on the like id), then counted per post and day with map-side partial
    aggregation, so a viral post reaches the reducer as one partial count per task.
    """
    unique = distinct_by_id(likes.where(F.col("liked_at").isNotNull()), "post_id", "liked_at")
    return (unique.groupBy("post_id", utc_day("liked_at").alias("like_date"))
            .agg(F.count(F.lit(1)).alias("daily_likes")))


def with_moving_average(daily: DataFrame, window_rows: int = 3, key: str = "post_id",
                        order: str = "like_date", value: str = "daily_likes") -> DataFrame:
    """Add ``moving_avg``: the mean of ``value`` over the current row and up to
    ``window_rows - 1`` preceding rows of the same key.

    The frame counts rows, not calendar days: days without likes have no row and are not filled.
    """
    if window_rows < 1:
        raise ValueError("window_rows must be at least 1")
    frame = Window.partitionBy(key).orderBy(order).rowsBetween(1 - window_rows, 0)
    return daily.withColumn("moving_avg", F.avg(value).over(frame))


def with_spike_ratio(df: DataFrame, value: str = "daily_likes") -> DataFrame:
    """Add ``spike_ratio = value / moving_avg``; the average includes the row itself, so the
    ratio is 1 on a key's first row and always below ``window_rows``."""
    return df.withColumn("spike_ratio", F.col(value) / F.col("moving_avg"))


def filter_spikes(df: DataFrame, threshold: float = 2.0, window_rows: int = 3) -> DataFrame:
    """Keep rows whose ``spike_ratio`` is strictly above ``threshold``.

    Because the average includes the day under test, the ratio can never reach ``window_rows``; a
    threshold at or above it could match nothing and is rejected as an argument error.
    """
    if threshold >= window_rows:
        raise ValueError(f"threshold {threshold} can never be exceeded with window_rows={window_rows}")
    return df.where(F.col("spike_ratio") > F.lit(float(threshold)))


def spike_scores(likes: DataFrame, window_rows: int = 3) -> DataFrame:
    """Every post-day with its moving average and ratio:
    ``[post_id, like_date, daily_likes, moving_avg, spike_ratio]``."""
    return with_spike_ratio(with_moving_average(daily_like_counts(likes), window_rows))


def spikes(likes: DataFrame, window_rows: int = 3, threshold: float = 2.0) -> DataFrame:
    """Post-days whose likes spike above their moving average (posts not looked up)."""
    return filter_spikes(spike_scores(likes, window_rows), threshold, window_rows)


def like_totals(likes: DataFrame, name: str = "total_likes") -> DataFrame:
    """Distinct like ids per ``post_id`` whatever ``liked_at`` holds: ``[post_id, name]``.

    Computed before any join with posts, so post text is never a grouping key and a viral post
    reaches the join as a single row.
    """
    return (distinct_by_id(likes, "post_id").groupBy("post_id")
            .agg(F.count(F.lit(1)).alias(name)))


def likes_per_post_and_user(likes: DataFrame) -> DataFrame:
    """Distinct like ids per (post, liker): ``[post_id, user_id, n]``.

    The pre-aggregate for joins of likes with their posts: it shrinks the most-liked post to one
    row per distinct liker before the join's shuffle.
    """
    return (distinct_by_id(likes, "post_id", "user_id").groupBy("post_id", "user_id")
            .agg(F.count(F.lit(1)).alias("n")))

"""Daily counts, moving averages, spikes and the post rankings on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from likelens.functions.time import recency_cutoff, utc_day, utc_hour_of_day
from likelens.operators.engagement import daily_like_counts, spike_scores, spikes
from likelens.plans import social
from tests.builders import daily_series, likes_df, posts_df, ts

# Daily series and whether the last row spikes: (counts, days, last ratio, flagged).
SPIKE_CASES = [
    ([300], None, 1.0, False),                 # a first day never spikes
    ([1, 100], None, 1.9802, False),           # nor does a second
    ([1, 1, 4], None, 2.0, False),             # the comparison is strict
    ([1, 1, 5], None, 2.1429, True),           # the smallest spike
    ([1, 1, 10], [1, 10, 20], 2.5, True),      # the frame counts rows, not days
    ([50, 1, 1, 7], None, 2.3333, True),       # the oldest row leaves the frame
]


@pytest.mark.parametrize("counts,days,ratio,flagged", SPIKE_CASES)
def test_spike_boundaries(spark, counts, days, ratio, flagged):
    likes = likes_df(spark, daily_series(spark, "p", counts, days))
    scored = spike_scores(likes).orderBy("like_date").collect()
    assert [r.daily_likes for r in scored] == counts
    assert scored[-1].spike_ratio == pytest.approx(ratio, abs=1e-4)
    hot = {r.like_date for r in spikes(likes).collect()}
    assert (scored[-1].like_date in hot) == flagged


def test_threshold_at_window_is_rejected(spark):
    likes = likes_df(spark, daily_series(spark, "p", [1, 2]))
    with pytest.raises(ValueError):
        spikes(likes, window_rows=3, threshold=3.0)


def test_copies_count_once_and_null_times_are_ignored(spark):
    rows = daily_series(spark, "p", [2, 3])
    rows += rows[:2]                                     # re-delivered copies
    rows.append(("p-like-x", "p", "u2", None))           # no timestamp
    daily = daily_like_counts(likes_df(spark, rows)).orderBy("like_date").collect()
    assert [r.daily_likes for r in daily] == [2, 3]


def test_days_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(ts(2024, 1, 1, 23, 30),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_day("t").alias("d"), utc_hour_of_day("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2024, 1, 1) and row.h == 23


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=12), min_size=1, max_size=8))
def test_flagged_exactly_when_above_twice_the_two_previous(spark, counts):
    likes = likes_df(spark, daily_series(spark, "p", counts))
    hot = sorted(r.daily_likes for r in spikes(likes).collect())
    want = sorted(x for i, x in enumerate(counts) if i >= 2 and x > 2 * (counts[i - 1] + counts[i - 2]))
    assert hot == want


def test_daily_counts_sum_to_distinct_likes_and_ignore_partitioning(spark, sf001):
    likes = spark.read.parquet(f"{sf001}/post_likes.parquet")
    distinct = likes.where("liked_at IS NOT NULL").select("id").distinct().count()
    daily = daily_like_counts(likes)
    assert daily.agg(F.sum("daily_likes")).first()[0] == distinct
    again = daily_like_counts(likes.repartition(3))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, again.collect()))


def test_recency_cutoff_starts_at_midnight():
    assert recency_cutoff(ts(2024, 1, 31, 18), 30) == ts(2024, 1, 1)


def _post(pid, created, user="author"):
    return (pid, user, f"text of {pid}", created)


def test_recent_posts_boundaries(spark):
    posts = posts_df(spark, [
        _post("before", ts(2023, 12, 31, 23, 59, 59)),
        _post("at", ts(2024, 1, 1)),
        _post("future", ts(2024, 2, 15)),
        _post("no-time", None),
    ])
    kept = {r.id for r in social.recent_posts(posts, ts(2024, 1, 31, 18), 30).collect()}
    assert kept == {"at", "future"}


def test_top_recent_posts_counts_and_ties(spark):
    posts = [_post(f"p{i:02d}", ts(2024, 1, 20)) for i in range(12)] + [_post("unliked", ts(2024, 1, 21))]
    likes = [(f"l{i:02d}", f"p{i:02d}", "u1", ts(2024, 1, 22)) for i in range(12)]
    likes += [("twice-1", "p11", "u9", ts(2024, 1, 23)), ("twice-2", "p11", "u9", ts(2024, 1, 24))]
    top = social.top_recent_posts(posts_df(spark, posts), likes_df(spark, likes), ts(2024, 1, 31, 18))
    got = [(r.post_id, r.total_likes) for r in top.collect()]
    assert got[0] == ("p11", 3)
    assert [p for p, _ in got[1:]] == [f"p{i:02d}" for i in range(9)]
    everything = social.posts_view(posts_df(spark, posts), likes_df(spark, likes), view_name=None)
    assert {r.id: r.total_likes for r in everything.collect()}["unliked"] == 0


def test_posts_view_is_registered_for_sql(spark):
    posts = posts_df(spark, [_post("a", ts(2024, 1, 1))])
    likes = likes_df(spark, [("l1", "a", "u", ts(2024, 1, 2)), ("l1", "a", "u", ts(2024, 1, 2))])
    social.posts_view(posts, likes)
    assert spark.sql("SELECT total_likes FROM posts_view").first()[0] == 1


def test_posts_with_likes_keeps_unliked_posts_once(spark):
    posts = posts_df(spark, [_post("a", ts(2024, 1, 1)), _post("b", ts(2024, 1, 1))])
    likes = likes_df(spark, [("l1", "a", "u", ts(2024, 1, 2)), ("l2", "a", "v", ts(2024, 1, 3)),
                             ("l3", "missing", "u", ts(2024, 1, 3))])
    rows = social.posts_with_likes(posts, likes).collect()
    assert sorted((r.post_id, r.like_id) for r in rows) == [("a", "l1"), ("a", "l2"), ("b", None)]

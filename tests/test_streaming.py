"""Streaming jobs over files delivered in two rounds equal the batch answers, restart included."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile

import pytest

from likelens.plans import social
from likelens.streaming import likes as streams
from likelens.streaming import text as text_streams
from tests.builders import daily_series, likes_df, ts


def stream_rows(spark):
    """Two deliveries in arrival order: mostly in time order, one like two days late, two
    re-delivered copies and a like without a timestamp delivered twice."""
    rows = daily_series(spark, "p1", [1, 1, 5, 2, 9]) + daily_series(spark, "p2", [3, 1, 1, 2, 8])
    rows.sort(key=lambda r: r[3])
    first = [r for r in rows if r[3] < ts(2024, 1, 4)]
    second = [r for r in rows if r[3] >= ts(2024, 1, 4)]
    late = ("late-1", "p2", "u7", ts(2024, 1, 2, 5))                  # two days behind the stream
    copies = first[-2:]                                                 # delivered again later
    untimed = [("untimed", "p1", None, None)]
    return first + untimed, second[:3] + [late] + copies + second[3:] + untimed


def deliver(spark, folder, rows):
    likes_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def run_twice(spark, start):
    root = tempfile.mkdtemp(prefix="likelens-stream-")
    first, second = stream_rows(spark)
    deliver(spark, f"{root}/in", first)
    start(spark, f"{root}/in", f"{root}/state")
    deliver(spark, f"{root}/in", second)
    start(spark, f"{root}/in", f"{root}/state")
    return f"{root}/state", likes_df(spark, first + second)


def tuples(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_unique_likes_of_many_days_share_files(spark):
    """A micro-batch is stored in as many files as it has tasks, however many days its likes have."""
    log = streams.UniqueLikeLog(spark, f"{tempfile.mkdtemp(prefix='likelens-log-')}/unique_likes")
    likes = likes_df(spark, daily_series(spark, "p1", [1] * 28))
    stored = log.add(likes, 0)
    assert stored.count() == 28 and len(stored.inputFiles()) <= 8
    assert log.add(likes, 1).count() == 0 and log.add(likes, 0).count() == 28


def test_looking_up_earlier_ids_leaves_the_log_in_place(spark):
    """Only the new likes are shuffled; likes without an id are never taken for copies of one another."""
    tables = spark.catalog.listTables()
    log = streams.UniqueLikeLog(spark, f"{tempfile.mkdtemp(prefix='likelens-log-')}/unique_likes")
    likes = likes_df(spark, [*daily_series(spark, "p1", [3, 4]), (None, "p1", "u1", ts(2024, 1, 2))])
    log.add(likes, 0)
    with log._tables() as (table, _):
        plan = log._unseen(likes.select("id", "post_id", "liked_at"), table, ["0"]) \
            ._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    spark.conf.set("spark.sql.shuffle.partitions", "5")  # the log keeps the buckets that it began with
    try:
        again = streams.UniqueLikeLog(spark, log.path)
        assert [row.id for row in again.add(likes, 1).collect()] == [None]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert log.rows().count() == 9 and spark.catalog.listTables() == tables


def test_looking_up_earlier_ids_leaves_other_days_unread(spark):
    """Neither likes without a time nor a late one open the files of all days."""
    log = streams.UniqueLikeLog(spark, f"{tempfile.mkdtemp(prefix='likelens-log-')}/unique_likes")
    months = [daily_series(spark, f"p{month}", [2, 2], month=month) for month in (1, 2, 3)]
    for k, rows in enumerate(months):
        log.add(likes_df(spark, [*rows, (f"untimed-{k}", "p1", "u1", None)]), k)
    likes = likes_df(spark, [months[0][0], *months[2], ("untimed-1", "p1", "u1", None), ("new", "p1", "u1", None)])
    seen = spark.read.parquet(log.path).where(log._same_days(likes)).select("id")
    assert seen.count() == 2 + 4 + 3 and len(seen.collect()) == 9
    scan = seen._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4 + 4 + 3  # none of February
    assert [row.id for row in log.add(likes, 3).collect()] == ["new"]


def test_a_log_without_days_is_not_taken_for_an_empty_one(spark):
    log = streams.UniqueLikeLog(spark, f"{tempfile.mkdtemp(prefix='likelens-log-')}/unique_likes")
    log.ledger.record("0")
    with pytest.raises(ValueError, match="earlier version"):
        log.add(likes_df(spark, daily_series(spark, "p1", [1])), 1)


def test_daily_counts(spark):
    state, everything = run_twice(spark, streams.daily_counts_stream)
    cols = ("post_id", "like_date", "daily_likes")
    assert tuples(streams.daily_counts(spark, state), *cols) == tuples(social.daily_likes(everything), *cols)


def test_exactly_once_copy(spark):
    state, everything = run_twice(spark, streams.dedupe_stream)
    got = tuples(streams.deduped_likes(spark, state), "id")
    assert got == tuples(everything.select("id").distinct(), "id")


def test_totals_and_top_posts(spark):
    state, everything = run_twice(spark, streams.like_totals_stream)
    totals = {r.post_id: (r.total_likes, r.last_liked_at) for r in streams.like_totals(spark, state).collect()}
    assert totals["p1"][0] == 19 and totals["p2"][0] == 16
    assert [r.post_id for r in streams.top_posts(spark, state, k=1).collect()] == ["p1"]


def test_alerts_follow_late_likes(spark):
    state, everything = run_twice(spark, streams.viral_alerts_stream)
    cols = ("post_id", "like_date", "daily_likes")
    want = tuples(social.like_moving_average(everything).where("spike_ratio > 2.0"), *cols)
    assert tuples(streams.viral_alerts(spark, state), *cols) == want


def test_hourly_windows(spark):
    state, everything = run_twice(spark, streams.hourly_windows_stream)
    likes = {(r.id, r.post_id, r.liked_at) for r in everything.where("liked_at IS NOT NULL").collect()}
    hours = {at.replace(minute=0, second=0, microsecond=0) for *_, at in likes}
    want = {hour: (len(here), len({post for _, post, _ in here})) for hour in hours
            if (here := [like for like in likes if hour <= like[2] < hour + dt.timedelta(hours=1)])}
    got = {r.window_start: (r.n_likes, r.n_posts) for r in streams.hourly_windows(spark, state).collect()}
    assert len(want) > 3 and got == want


def test_word_count_stream(spark):
    root = tempfile.mkdtemp(prefix="likelens-words-")
    batches = [["Hola mundo", "hola  MUNDO!"], ["mundo\tfeliz", "", "   "]]
    for i, lines in enumerate(batches):
        spark.createDataFrame([(x,) for x in lines], "text string").coalesce(1).write.mode("append") \
            .text(f"{root}/in")
        text_streams.word_count_stream(spark, f"{root}/in", f"{root}/state")
    want = collections.Counter(w for b in batches for x in b for w in x.lower().split())
    assert {r.word: r.n for r in text_streams.word_counts(spark, f"{root}/state").collect()} == want


def test_very_late_likes_still_count(spark):
    root = tempfile.mkdtemp(prefix="likelens-stream-")
    early = daily_series(spark, "p1", [2, 3], days=[20, 21], month=3)
    late = [("late-old", "p1", "u8", ts(2024, 1, 5, 8))] + early[:1]   # two months late, and a copy
    deliver(spark, f"{root}/in", early)
    streams.daily_counts_stream(spark, f"{root}/in", f"{root}/state")
    deliver(spark, f"{root}/in", late)
    streams.daily_counts_stream(spark, f"{root}/in", f"{root}/state")
    got = tuples(streams.daily_counts(spark, f"{root}/state"), "like_date", "daily_likes")
    assert [n for _, n in got] == [1, 2, 3]

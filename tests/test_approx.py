"""Approximate aggregates stay within their stated tolerances of the exact answers."""

from __future__ import annotations

import collections

from likelens.plans import approx
from tests.helpers import duck


def test_distinct_likers_within_five_percent(spark, sf001):
    likes = spark.read.parquet(f"{sf001}/post_likes.parquet")
    exact = dict(duck(sf001).execute(
        "SELECT post_id, count(DISTINCT user_id) FROM post_likes WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.post_id: r.approx_likers for r in approx.approx_distinct_likers(likes).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def _acceptable(sorted_values, value, q):
    n = len(sorted_values)
    return any(abs((i + 1) - q * n) <= 0.01 * n + 1 for i, v in enumerate(sorted_values) if v == value)


def test_daily_quantiles_take_acceptable_positions(spark, sf001):
    likes = spark.read.parquet(f"{sf001}/post_likes.parquet")
    per_day = collections.defaultdict(list)
    for day, n in duck(sf001).execute("""
        SELECT CAST(timezone('UTC', liked_at) AS DATE), count(*) FROM (SELECT DISTINCT * FROM post_likes)
        WHERE liked_at IS NOT NULL GROUP BY post_id, 1""").fetchall():
        per_day[day].append(n)
    rows = approx.approx_daily_likes_quantiles(likes).collect()
    assert len(rows) == len(per_day)
    for r in rows:
        counts = sorted(per_day[r.like_date])
        assert r.n_posts == len(counts)
        assert _acceptable(counts, r.p50, 0.5) and _acceptable(counts, r.p90, 0.9)


def test_median_price_takes_an_acceptable_position(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    prices = dict(duck(sf001).execute("""
        SELECT category, list(price ORDER BY price) FROM (SELECT DISTINCT * FROM purchases)
        WHERE category IS NOT NULL AND price IS NOT NULL GROUP BY 1""").fetchall())
    rows = approx.approx_median_price_by_category(sales).collect()
    assert len(rows) == len(prices)
    for r in rows:
        assert r.n_sales == len(prices[r.category])
        assert _acceptable(prices[r.category], r.approx_median, 0.5)

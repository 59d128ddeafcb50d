"""Bursts equal the best of all ways to choose ranges of days."""

from __future__ import annotations

import datetime as dt
import math
import random

from likelens.plans.bursts import like_bursts
from tests.builders import daily_series, likes_df


def best_ranges(days: dict[int, int]) -> set[tuple]:
    """Try every set of ranges that lie apart."""
    total, first, last = sum(days.values()), min(days), max(days)
    mean = total / (last - first + 1)

    def strength(a, b):
        n = sum(days.get(day, 0) for day in range(a, b + 1))
        return (n - 5) * math.log(3) - 2 * mean * (b - a + 1), n

    def best(start):
        if start > last:
            return 0.0, []
        options = [best(start + 1)]
        for end in range(start, last + 1):
            value, n = strength(start, end)
            rest, chosen = best(end + 1)
            options.append((value + rest, [(start, end, n, round(value, 6)), *chosen]))
        return max(options, key=lambda option: round(option[0], 9))

    return set(best(first)[1])


def test_equals_trying_every_choice(spark):
    draw, series = random.Random(3), {"quiet": {1: 5}, "steady": {day: 4 for day in range(1, 9)}}
    for i in range(30):
        series[f"p{i}"] = {day: draw.choice([1, 1, 2, 9, 25]) for day in sorted(draw.sample(range(1, 10), draw.randint(1, 7)))}
    rows = [row for post, days in series.items()
            for row in daily_series(spark, post, list(days.values()), list(days))]
    found = {}
    for row in like_bursts(likes_df(spark, [*rows, rows[-1], ("x", "quiet", "u", None)])).collect():
        day = lambda date: (date - dt.date(2023, 12, 31)).days
        found.setdefault(row.post_id, set()).add(
            (day(row.burst_start), day(row.burst_end), row.n_likes, round(row.strength, 6)))
    assert len(found) > 10 and any(len(ranges) > 1 for ranges in found.values())
    assert found == {post: ranges for post, days in series.items() if (ranges := best_ranges(days))}

"""Small tables built in the tests.  Ids, names and text here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from likelens.sources.tables import POST_LIKES, POSTS, PURCHASES, USERS

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def uid(n: int, kind: str = "a") -> str:
    """A canonical UUID-shaped id made up for the tests."""
    prefix = {"a": "aaaaaaaa", "p": "bbbbbbbb", "l": "cccccccc"}[kind]
    return f"{prefix}-0000-4000-8000-{n:012d}"


def users_df(spark, rows):
    return spark.createDataFrame(rows, USERS)


def posts_df(spark, rows):
    return spark.createDataFrame(rows, POSTS)


def likes_df(spark, rows):
    return spark.createDataFrame(rows, POST_LIKES)


def sales_df(spark, rows):
    return spark.createDataFrame(rows, PURCHASES)


def daily_series(spark, post: str, counts: list[int], days: list[int] | None = None,
                 month: int = 1):
    """Likes giving ``post`` the daily ``counts`` on January ``days`` (default 1, 2, 3 ...)."""
    days = days or list(range(1, len(counts) + 1))
    rows, n = [], 0
    for day, c in zip(days, counts):
        for i in range(c):
            n += 1
            rows.append((f"{post}-like-{n}", post, "u1", ts(2024, month, day, 10, i % 60)))
    return rows

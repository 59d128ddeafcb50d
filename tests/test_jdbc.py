"""JDBC round trips against a private in-memory embedded database (no server, no port)."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from likelens.plans.social import viral_posts_database_job
from likelens.sources import jdbc
from tests.builders import daily_series, likes_df, posts_df, ts


@pytest.fixture()
def conn():
    return jdbc.JdbcConnection(f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true",
                               {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def sample(spark):
    rows = daily_series(spark, "p", [3, 4, 5, 6])
    rows += [("untimed-1", "p", None, None), ("untimed-1", "p", None, None), rows[0]]
    return likes_df(spark, rows)


def tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("slices", [1, 2, 5, 16])
def test_sliced_read_returns_every_row_once(spark, conn, slices):
    df = sample(spark)
    jdbc.write_table_jdbc(df, conn, "post_likes")
    got = jdbc.read_table_sliced(spark, conn, "post_likes", "liked_at", slices)
    if slices > 1:
        assert got.rdd.getNumPartitions() == slices
    assert tuples(got) == tuples(df)


def test_preview_and_schema(spark, conn):
    df = sample(spark)
    jdbc.write_table_jdbc(df, conn, "post_likes")
    preview = jdbc.preview_table(spark, conn, "post_likes", 10)
    stored = set(tuples(df))
    rows = tuples(preview)
    assert len(rows) == 10 and all(r in stored for r in rows)
    assert [r.column_name for r in jdbc.describe_table(spark, conn, "post_likes").collect()] == \
        ["id", "post_id", "user_id", "liked_at"]


def test_overwrite_and_append(spark, conn):
    df = sample(spark)
    n = df.count()
    jdbc.write_table_jdbc(df, conn, "t")
    jdbc.write_table_jdbc(df, conn, "t")
    assert jdbc.read_table_jdbc(spark, conn, "t").count() == n
    jdbc.write_table_jdbc(df.limit(0), conn, "t")
    assert jdbc.read_table_jdbc(spark, conn, "t").count() == 0
    jdbc.load_tables_jdbc(conn, [("t", df), ("t", df)])
    assert jdbc.read_table_jdbc(spark, conn, "t").count() == 2 * n


def test_replacing_a_table_by_what_it_holds(spark, conn):
    """Nulls, empty and long texts, days and microseconds come back unchanged, in any session time zone."""
    rows = [("a", "", ts(2024, 3, 31, 1, 30, 0, 123456), dt.date(2024, 2, 29), 0.1),
            ("b", "é👍🏽" * 40_000, ts(1999, 12, 31, 23, 59, 59, 999999), None, None), ("c", None, None, None, -1.5)]
    df = spark.createDataFrame(rows, "id string, text string, at timestamp, day date, x double")
    want = tuples(df)
    jdbc.replace_table_jdbc(df, conn, "results", "APP")
    for zone in ("Asia/Kolkata", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        again = jdbc.replace_table_jdbc(jdbc.read_table_jdbc(spark, conn, "results"), conn, "results", "APP")
        assert tuples(again) == want
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert jdbc.replace_table_jdbc(df.limit(0), conn, "results", "APP").count() == 0


def test_viral_posts_from_and_to_a_database(spark, conn):
    posts = posts_df(spark, [("p", "author", "", ts(2024, 1, 1)), ("q", "author", None, None)])
    jdbc.write_table_jdbc(posts, conn, "posts")
    jdbc.write_table_jdbc(likes_df(spark, daily_series(spark, "p", [1, 1, 5])), conn, "post_likes")
    for _ in range(2):  # the second run replaces the table of the first
        found = viral_posts_database_job(spark, conn, schema="APP")
        assert [(row.post_id, row.like_date, row.daily_likes, row.content, row.user_id) for row in found.collect()] \
            == [("p", dt.date(2024, 1, 3), 5, "", "author")]


def test_connection_from_environment(monkeypatch):
    monkeypatch.setenv("DB_HOST", "db.internal.test")
    monkeypatch.setenv("DB_USER", "reader")
    monkeypatch.delenv("DB_URL", raising=False)
    conn = jdbc.JdbcConnection.from_env()
    assert conn.url == "jdbc:postgresql://db.internal.test:5432/postgres"
    assert conn.properties == {"user": "reader"}

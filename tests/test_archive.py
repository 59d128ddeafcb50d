"""Archiving moves whole accounts, each row once, and survives a stop after every write."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from likelens.plans.archive import ARCHIVE_ACCOUNTS_SQL, TABLES, archive_accounts, archive_accounts_job
from likelens.sources.moves import MovedTables
from tests.builders import likes_df, posts_df, ts, users_df
from tests.helpers import assert_same, duck

WHEN = ts(2024, 1, 1, 0, 0, 0, 123456)
USERS = [("a", "A", "a@x", "", "archived"), ("a", "A", "a@x", "", "archived"), ("b", "B", "b@x", "", "active"),
         ("c", "C", "c@x", "", "archived"), ("c", "C", "c@x", "", "active"), ("d", None, "d@x", "", "Archived"),
         ("e", "E", "e@x", "", None)]
POSTS = [("pa", "a", "text", WHEN), ("pa", "a", "text", WHEN), ("pb", "b", None, None), ("px", "gone", "", WHEN)]
LIKES = [("1", "pa", "b", WHEN), ("2", "pb", "a", None), ("2", "pb", "a", None), ("3", "pb", "b", WHEN),
         ("4", "px", None, WHEN), ("5", "missing", "c", WHEN), ("6", "pa", None, WHEN)]


@pytest.fixture()
def raw(spark):
    return dict(zip(TABLES, (users_df(spark, USERS), posts_df(spark, POSTS), likes_df(spark, LIKES))))


def rows(df):
    return Counter(map(tuple, df.collect()))


def check(tables, raw):
    for name, stored in raw.items():
        assert rows(tables.live(name)) + rows(tables.archived(name)) == rows(stored)
    assert {row.id for row in tables.archived("post_likes").collect()} == {"1", "2", "6"}


def test_moves_whole_accounts_once(spark, raw, tmp_path):
    tables = MovedTables(spark, str(tmp_path), raw)
    moved = sorted(map(tuple, archive_accounts(tables).collect()))
    assert moved == [("post_likes", "1", 1), ("post_likes", "2", 2), ("post_likes", "6", 1), ("posts", "pa", 2),
                     ("users", "a", 2)]
    check(tables, raw)
    assert archive_accounts(tables).count() == 0
    check(tables, raw)


@pytest.mark.parametrize("writes", range(4))
def test_a_stop_after_any_write_loses_nothing(spark, raw, tmp_path, monkeypatch, writes):
    tables, done, write = MovedTables(spark, str(tmp_path), raw), [], DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if len(done) == writes:
            raise InterruptedError("stopped by the test")
        write(self, path, *args, **kwargs)
        done.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(InterruptedError):
        archive_accounts(tables)
    monkeypatch.undo()
    assert rows(tables.live("users")) == rows(raw["users"]) and tables.archived("users").count() == 0
    archive_accounts(tables)
    check(tables, raw)


def test_equals_reference_sql(spark, sf001):
    assert_same(archive_accounts_job(spark, sf001), duck(sf001), ARCHIVE_ACCOUNTS_SQL)

"""Physical plans: no Python evaluation, top-k without a full sort, one scan for the summary,
filters and column choices pushed into the parquet scan, bounded broadcasts only."""

from __future__ import annotations

import pytest

from likelens.plans import sales, social, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    from likelens.sources.tables import read_table
    return {n: read_table(spark, sf001, n) for n in ("posts", "post_likes", "purchases", "text_lines")}


def test_no_python_evaluation_in_core_queries(tables):
    for df in (social.viral_posts(tables["posts"], tables["post_likes"]),
               sales.sales_summary(tables["purchases"]), text.word_count(tables["text_lines"])):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_k_is_take_ordered(tables):
    df = social.top_recent_posts(tables["posts"], tables["post_likes"], "2024-03-31T12:00")
    assert "TakeOrderedAndProject" in plan(df)


def test_summary_scans_sales_once(tables):
    assert plan(sales.sales_summary(tables["purchases"])).count("FileScan parquet") == 1


def test_recency_filter_and_pruning_reach_the_scan(tables):
    p = plan(social.recent_posts(tables["posts"], "2024-03-31T12:00"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in p
    likes_scan = [line for line in plan(social.daily_likes(tables["post_likes"])).splitlines()
                  if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<id:string,post_id:string,liked_at:timestamp>" in likes_scan


def test_sized_conf_scales_with_input():
    from likelens.session import sized_conf

    small = sized_conf(10 * 1024 * 1024, 8)
    huge = sized_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)

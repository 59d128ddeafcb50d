"""Sales metrics on a few sales with known results and on boundary rows."""

from __future__ import annotations

import pytest

from likelens.functions.format import format_fixed
from likelens.plans import sales
from tests.builders import sales_df

# Made up: a return, a free gift, a product sold twice and a tie between two products.
SALES = [
    (1, "lamp", "home", 1999, 2), (2, "lamp", "home", 1999, -1), (3, "rug", "home", 8000, 1),
    (4, "pen", "office", 120, 30), (5, "clip", "office", 0, 30), (6, "pen", "office", 100, 5),
]


def test_golden_totals_means_and_best_sellers(spark):
    df = sales_df(spark, SALES)
    summary = {r.category: (r.total_revenue, r.avg_revenue) for r in sales.sales_summary(df).collect()}
    assert summary == {"home": (9999, pytest.approx(3333.0)), "office": (4100, pytest.approx(4100 / 3))}
    best = {r.category: (r.product, r.total_quantity) for r in sales.best_seller_by_category(df).collect()}
    assert best == {"home": ("lamp", 1), "office": ("pen", 35)}


def test_product_ranking_order_and_positions(spark):
    rows = sales.product_ranking(sales_df(spark, SALES)).collect()
    assert [r.product for r in rows] == ["lamp", "rug", "pen", "clip"]
    assert [r.position for r in rows] == [1, 2, 3, 4]


def test_best_seller_sums_before_arg_max_and_breaks_ties_by_name(spark):
    rows = [(1, "X", "c", 1, 3), (2, "X", "c", 1, 3), (3, "Y", "c", 1, 5),
            (4, "Y", "d", 1, 5), (5, "X", "d", 1, 5), (5, "X", "d", 1, 5)]
    best = {r.category: (r.product, r.total_quantity)
            for r in sales.best_seller_by_category(sales_df(spark, rows)).collect()}
    assert best == {"c": ("X", 6), "d": ("X", 5)}


def test_null_category_is_grouped_or_excluded(spark):
    rows = SALES + [(11, "tape", None, 10, 1), (12, "glue", "office", None, 3)]
    df = sales_df(spark, rows)
    assert None in {r.category for r in sales.revenue_by_category(df).collect()}
    assert None in {r.category for r in sales.avg_revenue_by_category(df).collect()}
    assert None not in {r.category for r in sales.sales_summary(df).collect()}
    office = {r.category: r for r in sales.sales_summary(df).collect()}["office"]
    assert office.avg_revenue == pytest.approx(4100 / 3)        # NULL revenue is not a sale with 0


@pytest.mark.parametrize("value,text", [(0.125, "0.12"), (2.675, "2.67"), (1234567.5, "1234567.50"),
                                        (-3.0, "-3.00"), (0.005, "0.01")])
def test_two_decimals_round_from_the_binary_value(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(format_fixed("x")).first()[0]
    assert got == text == f"{value:.2f}"


def test_report_lines(spark):
    lines = {(r.category, r.report): r.line for r in sales.sales_report_lines(sales_df(spark, SALES)).collect()}
    assert lines[("home", "total")] == "home: 9999"
    assert lines[("home", "best_seller")] == "home: lamp (1)"
    assert lines[("home", "average")] == "home: 3333.00"


def test_revenue_share_sums_to_one(spark):
    shares = sales.category_revenue_share(sales_df(spark, SALES)).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)

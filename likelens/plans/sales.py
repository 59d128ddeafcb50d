"""Sales metrics per category from raw sale rows.

A sale is one distinct id (repeated rows of a sale count once).  Revenue is ``price * quantity``
in integer cents, NULL when the price is NULL and negative for returns, so sums are exact.
Categories are compared exactly as stored: ``'Cocina'``, ``'cocina'`` and ``'Cocina '`` are
three groups.  The catalogue of (category, product) pairs does not grow with the number of sale
rows, so the per-product results below are small whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likelens.functions.format import format_fixed, format_label
from likelens.operators.dedupe import distinct_by_id
from likelens.operators.ranking import rank_within, top_k_per_group, with_position
from likelens.sources.tables import read_table

DISTINCT_SALES = "(SELECT DISTINCT * FROM purchases)"


def unique_sales(purchases: DataFrame) -> DataFrame:
    """One row per sale id."""
    return distinct_by_id(purchases)


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue = price * quantity`` (bigint cents)."""
    return sales.withColumn("revenue", F.col("price") * F.col("quantity"))


def sales_with_revenue(purchases: DataFrame) -> DataFrame:
    """Every distinct sale with its revenue."""
    return with_revenue(unique_sales(purchases)).select(
        "id", "product", "category", "price", "quantity", "revenue")


SALES_WITH_REVENUE_SQL = f"""
SELECT id, product, category, price, quantity, price * quantity AS revenue FROM {DISTINCT_SALES} s
"""


def revenue_by_category(purchases: DataFrame) -> DataFrame:
    """Total revenue per category, NULL category a group of its own."""
    return (sales_with_revenue(purchases).groupBy("category")
            .agg(F.sum("revenue").alias("total_revenue")))


REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(price * quantity) AS BIGINT) AS total_revenue FROM {DISTINCT_SALES} s
GROUP BY category
"""


def avg_revenue_by_category(purchases: DataFrame) -> DataFrame:
    """Mean revenue per sale row (not per unit) in each category, NULL category included."""
    return (sales_with_revenue(purchases).groupBy("category")
            .agg(F.avg("revenue").alias("avg_revenue")))


AVG_REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, avg(price * quantity) AS avg_revenue FROM {DISTINCT_SALES} s GROUP BY category
"""


def sales_summary(purchases: DataFrame) -> DataFrame:
    """Total and mean revenue per non-NULL category in a single aggregation (one scan)."""
    categorised = sales_with_revenue(purchases).where(F.col("category").isNotNull())
    return categorised.groupBy("category").agg(F.sum("revenue").alias("total_revenue"),
                                               F.avg("revenue").alias("avg_revenue"))


SALES_SUMMARY_SQL = f"""
SELECT category, CAST(sum(price * quantity) AS BIGINT) AS total_revenue,
       avg(price * quantity) AS avg_revenue
FROM {DISTINCT_SALES} s WHERE category IS NOT NULL GROUP BY category
"""


def sales_summary_by_join(purchases: DataFrame) -> DataFrame:
    """The same summary as two aggregates joined on their shared ``category`` column (which
    appears once).  The inner join drops the NULL category, which each aggregate keeps.  Kept for
    callers who hold the two aggregates already; :func:`sales_summary` needs one scan instead of
    two."""
    totals = revenue_by_category(purchases)
    means = avg_revenue_by_category(purchases)
    return totals.join(means, "category", "inner").select("category", "total_revenue", "avg_revenue")


def quantity_by_product(purchases: DataFrame) -> DataFrame:
    """Units sold per (category, product), returns and zeros included."""
    return (unique_sales(purchases).groupBy("category", "product")
            .agg(F.sum("quantity").alias("total_quantity")))


QUANTITY_BY_PRODUCT_SQL = f"""
SELECT category, product, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM {DISTINCT_SALES} s
GROUP BY category, product
"""


def best_seller_by_category(purchases: DataFrame) -> DataFrame:
    """The product with most units in each category; ties go to the smaller name."""
    ranked = top_k_per_group(quantity_by_product(purchases), ["category"],
                             [F.desc("total_quantity"), F.asc("product")], 1)
    return ranked.select("category", "product", "total_quantity")


BEST_SELLER_BY_CATEGORY_SQL = f"""
SELECT category, product, total_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY total_quantity DESC, product COLLATE "C") AS rn
  FROM ({QUANTITY_BY_PRODUCT_SQL}) q) r
WHERE rn = 1
"""


def product_ranking(purchases: DataFrame) -> DataFrame:
    """Every product with its units, ordered by category (NULL first), units descending and
    product, with its 1-based ``position`` in that order."""
    order = [F.asc_nulls_first("category"), F.desc("total_quantity"), F.asc("product")]
    return with_position(quantity_by_product(purchases), order)


PRODUCT_RANKING_SQL = f"""
SELECT category, product, total_quantity,
       row_number() OVER (ORDER BY category COLLATE "C" NULLS FIRST, total_quantity DESC,
                          product COLLATE "C") AS position
FROM ({QUANTITY_BY_PRODUCT_SQL}) q
"""


def category_revenue_share(purchases: DataFrame) -> DataFrame:
    """Each non-NULL category's revenue and its share of all categorised revenue."""
    totals = (sales_with_revenue(purchases).where(F.col("category").isNotNull())
              .groupBy("category").agg(F.sum("revenue").alias("total_revenue")))
    grand = totals.agg(F.sum("total_revenue")).scalar()
    return totals.withColumn("share", F.col("total_revenue") / grand)


CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, CAST(sum(price * quantity) AS BIGINT) AS total_revenue,
       sum(price * quantity) / sum(sum(price * quantity)) OVER () AS share
FROM {DISTINCT_SALES} s WHERE category IS NOT NULL GROUP BY category
"""


def sales_by_product_margin(purchases: DataFrame) -> DataFrame:
    """Revenue per category and product before and after returns (sales of negative quantity), with
    the share of the category's revenue that returns take back.

    The share is worked out over products, of which a category has few however much it sells.
    """
    returned = F.col("quantity") < 0
    products = sales_with_revenue(purchases).groupBy("category", "product").agg(
        F.coalesce(F.sum(F.when(~returned, F.col("revenue"))), F.lit(0)).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(returned, -F.col("revenue"))), F.lit(0)).alias("returned_revenue"))
    category = Window.partitionBy("category")
    return products.select(
        "category", "product", "gross_revenue", "returned_revenue",
        (F.col("gross_revenue") - F.col("returned_revenue")).alias("net_revenue"),
        F.try_divide(F.sum("returned_revenue").over(category), F.sum("gross_revenue").over(category))
        .alias("category_returned_share"))


SALES_BY_PRODUCT_MARGIN_SQL = f"""
SELECT category, product, gross_revenue, returned_revenue,
       gross_revenue - returned_revenue AS net_revenue,
       sum(returned_revenue) OVER c / nullif(sum(gross_revenue) OVER c, 0) AS category_returned_share
FROM (SELECT category, product,
             CAST(coalesce(sum(price * quantity) FILTER (quantity >= 0), 0) AS BIGINT) AS gross_revenue,
             CAST(coalesce(-sum(price * quantity) FILTER (quantity < 0), 0) AS BIGINT) AS returned_revenue
      FROM {DISTINCT_SALES} s GROUP BY category, product) p
WINDOW c AS (PARTITION BY category)
"""


def product_revenue_rank(purchases: DataFrame) -> DataFrame:
    """Every product ranked within its (non-NULL) category by revenue, ties by product name."""
    revenue = (sales_with_revenue(purchases).where(F.col("category").isNotNull())
               .groupBy("category", "product")
               .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))
    ranked = rank_within(revenue, ["category"], [F.desc("revenue"), F.asc("product")])
    return ranked.select("category", "product", "revenue", "rank")


PRODUCT_REVENUE_RANK_SQL = f"""
SELECT category, product, revenue,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product COLLATE "C")
            AS INTEGER) AS rank
FROM (SELECT category, product, CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue
      FROM {DISTINCT_SALES} s WHERE category IS NOT NULL GROUP BY category, product) r
"""


def sales_report_lines(purchases: DataFrame) -> DataFrame:
    """Printable report lines per non-NULL category: total, best seller and average.

    Money is rendered as plain integers and the average with exactly two decimals rounded from
    the exact binary value; categories whose revenues are all NULL get no total or average line.
    """
    summary = sales_summary(purchases)
    totals = summary.where(F.col("total_revenue").isNotNull()).select(
        "category", F.lit("total").alias("report"),
        format_label("%s: %d", "category", "total_revenue").alias("line"))
    averages = summary.where(F.col("avg_revenue").isNotNull()).select(
        "category", F.lit("average").alias("report"),
        F.concat_ws(": ", "category", format_fixed("avg_revenue").alias("a")).alias("line"))
    best = best_seller_by_category(purchases).where(F.col("category").isNotNull()).select(
        "category", F.lit("best_seller").alias("report"),
        format_label("%s: %s (%d)", "category", "product", "total_quantity").alias("line"))
    return totals.unionByName(best).unionByName(averages)


SALES_REPORT_LINES_SQL = f"""
WITH s AS ({SALES_SUMMARY_SQL}), b AS ({BEST_SELLER_BY_CATEGORY_SQL})
SELECT category, 'total' AS report, category || ': ' || total_revenue AS line
FROM s WHERE total_revenue IS NOT NULL
UNION ALL
SELECT category, 'best_seller', category || ': ' || product || ' (' || total_quantity || ')'
FROM b WHERE category IS NOT NULL
UNION ALL
SELECT category, 'average', category || ': ' || printf('%.2f', avg_revenue)
FROM s WHERE avg_revenue IS NOT NULL
"""


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def sales_with_revenue_job(spark, data_dir):
    return sales_with_revenue(_purchases(spark, data_dir))


def revenue_by_category_job(spark, data_dir):
    return revenue_by_category(_purchases(spark, data_dir))


def avg_revenue_by_category_job(spark, data_dir):
    return avg_revenue_by_category(_purchases(spark, data_dir))


def sales_summary_job(spark, data_dir):
    return sales_summary(_purchases(spark, data_dir))


def quantity_by_product_job(spark, data_dir):
    return quantity_by_product(_purchases(spark, data_dir))


def best_seller_by_category_job(spark, data_dir):
    return best_seller_by_category(_purchases(spark, data_dir))


def product_ranking_job(spark, data_dir):
    return product_ranking(_purchases(spark, data_dir))


def category_revenue_share_job(spark, data_dir):
    return category_revenue_share(_purchases(spark, data_dir))


def sales_by_product_margin_job(spark, data_dir):
    return sales_by_product_margin(_purchases(spark, data_dir))


def product_revenue_rank_job(spark, data_dir):
    return product_revenue_rank(_purchases(spark, data_dir))


def sales_report_lines_job(spark, data_dir):
    return sales_report_lines(_purchases(spark, data_dir))


def sales_subtotals(sales: DataFrame) -> DataFrame:
    """One report with a row per product, per category and for all sales, told apart by ``level``.

    Sales are first summed per category and product; the subtotals are sums of these few rows.  A
    NULL category is one like any other.
    """
    amount = F.col("price") * F.col("quantity")
    products = distinct_by_id(sales).groupBy("category", "product").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("quantity").alias("total_quantity"),
        F.sum(amount).alias("total_revenue"), F.count(amount).alias("n_priced"))
    level = F.element_at(F.array(*map(F.lit, ["product", "category", "none", "total"])),
                         (F.grouping_id() + 1).cast("int"))
    sums = [F.sum(name).alias(name) for name in ("n_sales", "total_quantity", "total_revenue", "n_priced")]
    report = products.groupingSets([["category", "product"], ["category"], []], "category", "product").agg(
        level.alias("level"), *sums)
    return report.select("level", "category", "product", "n_sales", "total_quantity", "total_revenue",
                         F.try_divide("total_revenue", "n_priced").alias("avg_revenue"))


SALES_SUBTOTALS_SQL = """
SELECT CASE grouping(category, product) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, product, count(*) AS n_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price * quantity) AS BIGINT) AS total_revenue, avg(price * quantity) AS avg_revenue
FROM (SELECT DISTINCT * FROM purchases) GROUP BY GROUPING SETS ((category, product), (category), ())
"""


def sales_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_subtotals(read_table(spark, data_dir, "purchases"))

"""Approximate aggregates in bounded memory.

* Distinct likers per post use HyperLogLog sketches: a post with few likers keeps an exact sparse
  list, a post with millions keeps a fixed-size sketch, and partial sketches merge across tasks.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary per group).
* Frequent words use a two-pass heavy-hitter scheme: Spark's ``freqItems`` keeps at most
  ``1/support`` counters per task to find candidates, then only those candidates are counted
  exactly, so no task ever holds the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.functions.text import explode_tokens
from likelens.operators.engagement import daily_like_counts
from likelens.operators.dedupe import distinct_by_id
from likelens.sources.tables import read_table

#: log2 of the HyperLogLog register count: 2^14 registers give about 0.8% standard error.
HLL_LG_K = 14
#: ``percentile_approx`` accuracy: the rank error is at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_likers(likes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL likers per liked post: ``[post_id, approx_likers]``."""
    known = likes.where(F.col("user_id").isNotNull())
    return known.groupBy("post_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_likers"))


def approx_daily_likes_quantiles(likes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day: posts liked, and approximate median and 90th percentile of their daily counts."""
    q = F.percentile_approx("daily_likes", [0.5, 0.9], accuracy)
    per_day = daily_like_counts(likes).groupBy("like_date").agg(
        F.count(F.lit(1)).alias("n_posts"), q.alias("q"))
    return per_day.select("like_date", "n_posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_median_price_by_category(purchases: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: distinct sales with a price, and their approximate median unit price."""
    sales = distinct_by_id(purchases.where(F.col("category").isNotNull() & F.col("price").isNotNull()),
                           "category", "price")
    return sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median"))


def approx_top_words(lines: DataFrame, min_share: float = 0.001, text: str = "text") -> DataFrame:
    """Words making up at least ``min_share`` of all tokens, with their counts.

    Candidates come from ``freqItems`` at a slightly lower support (it may return false
    positives, never misses an item above the support); the candidate list holds at most
    ``1/support`` words, which bounds both the driver-side list and the broadcast that recounts
    them exactly.
    """
    words = explode_tokens(lines, text)
    support = min_share * 0.9
    candidates = words.stat.freqItems(["word"], support).first()[0]
    spark = lines.sparkSession
    cand = spark.createDataFrame([(w,) for w in candidates], "word string")
    total = words.agg(F.count(F.lit(1))).scalar()
    counted = (words.join(F.broadcast(cand), "word", "left_semi")
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return (counted.where(F.col("n") >= F.lit(min_share) * total)
            .select("word", F.col("n").cast("double").alias("approx_n")))


def approx_distinct_likers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_likers(read_table(spark, data_dir, "post_likes"))


def approx_daily_likes_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_likes_quantiles(read_table(spark, data_dir, "post_likes"))


def approx_median_price_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median_price_by_category(read_table(spark, data_dir, "purchases"))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(read_table(spark, data_dir, "text_lines"))

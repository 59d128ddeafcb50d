"""Cleaning the likes table: collapsing re-deliveries into a saved clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from likelens.operators.dedupe import distinct_by_id
from likelens.sources.catalog import save_table
from likelens.sources.tables import read_table


def dedupe_post_likes(likes: DataFrame) -> DataFrame:
    """One row per like id with its values unchanged; NULLs and malformed ids are kept."""
    return distinct_by_id(likes, "post_id", "user_id", "liked_at")


DEDUPE_POST_LIKES_SQL = "SELECT DISTINCT id, post_id, user_id, liked_at FROM post_likes"


def dedupe_post_likes_job(spark: SparkSession, data_dir: str,
                          table: str = "post_likes_clean") -> DataFrame:
    """Collapse re-delivered likes and save them as ``table``; a rerun replaces it."""
    return save_table(dedupe_post_likes(read_table(spark, data_dir, "post_likes")), table)

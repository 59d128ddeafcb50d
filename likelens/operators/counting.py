"""Skew-proof counting of distinct values per group.

Spark plans a single ``count(DISTINCT x) GROUP BY g`` by shuffling on ``g`` alone, so one hot
group (a day, a viral post, a heavy account) lands in a single task with all its distinct values.
Counting in two steps avoids that: first collapse to ``(g, x)`` pairs with a shuffle hashed on
both columns, then count pairs per ``g`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_and_distinct(df: DataFrame, group: list[str], distinct: str,
                       count_name: str, distinct_name: str) -> DataFrame:
    """Per ``group``: the number of rows and the number of distinct non-NULL ``distinct`` values."""
    pairs = df.groupBy(*group, distinct).agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy(*group).agg(
        F.sum("_rows").alias(count_name),
        F.count(distinct).alias(distinct_name),
    )


def count_distinct(df: DataFrame, group: list[str], distinct: str, name: str) -> DataFrame:
    """Per ``group``: the number of distinct non-NULL ``distinct`` values."""
    pairs = df.select(*group, distinct).where(F.col(distinct).isNotNull()).distinct()
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias(name))

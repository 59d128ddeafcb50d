"""Constraint checks a relational database would enforce on insert, run as Spark jobs instead.

Each check returns the violating keys or rows; an empty result means the constraint holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likelens.functions.ids import is_canonical_uuid


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_or_null_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys held by two or more rows, plus one row for all NULL keys: ``[key, n]``."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") >= 2) | F.col(key).isNull())


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULLs per column in one pass, one row per column: ``[column_name, n_null]``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "n_null")


def disallowed_values(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Rows whose ``column`` is non-NULL and outside ``allowed`` (NULL passes, as in a CHECK)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent ``pk``.

    A left anti join streams the child; when one key dominates the child (a viral post in the
    likes), adaptive execution splits that partition across tasks.
    """
    keys = parent.select(F.col(pk).alias("_pk"))
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")


def non_canonical_ids(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that are not canonical UUID text, with their row counts."""
    bad = df.where(F.col(column).isNotNull() & ~is_canonical_uuid(column))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))

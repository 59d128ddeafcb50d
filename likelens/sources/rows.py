"""Tables built from literal rows or integer ranges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def rows_frame(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A distributed table from literal tuples under a declared schema (no type inference)."""
    return spark.createDataFrame(list(rows), schema=schema)


def count_rows(df: DataFrame) -> DataFrame:
    """The number of rows as a one-row table ``[n]`` (each task counts its own rows first)."""
    from pyspark.sql import functions as F

    return df.agg(F.count(F.lit(1)).alias("n"))


def integer_range(spark: SparkSession, start: int = 1, end: int = 1000) -> DataFrame:
    """The half-open range ``[start, end)`` as a one-column ``id`` table, generated on executors."""
    return spark.range(start, end)

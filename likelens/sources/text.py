"""Free text as one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every plain text file in ``folder`` as a ``text`` column.

    Files are split across tasks by Spark's text source; line breaks are the record separator.
    """
    return spark.read.text(folder).withColumnRenamed("value", "text")


def write_text_folder(df: DataFrame, folder: str, column: str = "text") -> None:
    """Write a string column as plain text files, one value per line (NULL lines are dropped,
    as a text file cannot hold them)."""
    df.select(column).where(df[column].isNotNull()).write.mode("overwrite").text(folder)

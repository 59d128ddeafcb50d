"""Declared schemas of the raw tables and a reader that applies them.

Every table is read with its schema stated up front, never inferred, so a malformed file fails
loudly instead of silently changing a column's type.  Reading only the columns a query names lets
the parquet scan prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likelens.sources.jdbc import JdbcConnection, read_table_jdbc, read_table_sliced

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("profile_picture", T.StringType()),
    T.StructField("status", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

POST_LIKES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("liked_at", T.TimestampType()),
])

PURCHASES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("quantity", T.LongType()),
])

TEXT_LINES = T.StructType([T.StructField("text", T.StringType())])

PEOPLE = T.StructType([
    T.StructField("firstname", T.StringType()),
    T.StructField("middlename", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("salary", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "posts": POSTS,
    "post_likes": POST_LIKES,
    "purchases": PURCHASES,
    "text_lines": TEXT_LINES,
    "people": PEOPLE,
}

#: The time columns by which database tables are read in parallel.
SLICED_BY = {"posts": "created_at", "post_likes": "liked_at"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str | JdbcConnection, name: str) -> DataFrame:
    """Read a raw table under its declared schema, from a data folder or a relational database.

    Large database tables are read in parallel slices of their time column.
    """
    if isinstance(source, JdbcConnection):
        rows = (read_table_sliced(spark, source, name, SLICED_BY[name]) if name in SLICED_BY
                else read_table_jdbc(spark, source, name))
        return rows.select([F.col(field.name).cast(field.dataType) for field in SCHEMAS[name].fields])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def read_social(spark: SparkSession, source: str | JdbcConnection) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three social tables: users, posts and post_likes."""
    return (read_table(spark, source, "users"), read_table(spark, source, "posts"),
            read_table(spark, source, "post_likes"))

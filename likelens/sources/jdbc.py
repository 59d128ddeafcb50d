"""Relational tables over JDBC: reading whole, previewing, reading in parallel slices, writing.

Connection settings come from the caller or from the environment, never from code:
``DB_URL`` (or ``DB_HOST``, ``DB_PORT`` and ``DB_NAME`` for PostgreSQL), ``DB_USER``,
``DB_PASSWORD`` and ``DB_DRIVER``.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """A JDBC URL plus the properties handed to the driver (user, password, driver class...)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_env(cls, prefix: str = "DB_") -> "JdbcConnection":
        env = os.environ
        url = env.get(f"{prefix}URL")
        if not url:
            host = env.get(f"{prefix}HOST")
            if not host:
                raise ValueError(f"set {prefix}URL or {prefix}HOST to name the database")
            url = f"jdbc:postgresql://{host}:{env.get(f'{prefix}PORT', '5432')}/{env.get(f'{prefix}NAME', 'postgres')}"
        props = {k: env[f"{prefix}{k.upper()}"] for k in ("user", "password", "driver")
                 if f"{prefix}{k.upper()}" in env}
        return cls(url, props)


def read_table_jdbc(spark: SparkSession, conn: JdbcConnection, table: str) -> DataFrame:
    """The whole table in one slice (filters and column choices are still pushed to the database)."""
    return spark.read.jdbc(conn.url, table, properties=dict(conn.properties))


def preview_table(spark: SparkSession, conn: JdbcConnection, table: str, n: int = 10) -> DataFrame:
    """At most ``n`` rows of ``table``; ``.schema`` of the result is the table's schema as Spark
    maps it.

    The limit is pushed into the query where the database dialect supports it (PostgreSQL does);
    otherwise rows are fetched ``n`` at a time and consumed lazily, so no more are read than
    needed.
    """
    reader = spark.read.format("jdbc").options(url=conn.url, dbtable=table, pushDownLimit="true",
                                               fetchsize=str(max(n, 1)),
                                               **conn.properties)
    return reader.load().limit(n)


def describe_table(spark: SparkSession, conn: JdbcConnection, table: str) -> DataFrame:
    """The table's columns and Spark types as rows ``[column_name, data_type, nullable]``."""
    fields = read_table_jdbc(spark, conn, table).schema.fields
    return spark.createDataFrame([(f.name, f.dataType.simpleString(), f.nullable) for f in fields],
                                 "column_name string, data_type string, nullable boolean")


def read_table_sliced(spark: SparkSession, conn: JdbcConnection, table: str, column: str,
                      slices: int = 16) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on a numeric, date or timestamp column.

    The bounds come from one ``MIN``/``MAX`` query run in the database.  Spark's slicing covers the
    whole line: the first slice also takes values below the lower bound and NULLs, the last one
    values above the upper bound, so no row is lost or read twice.  The result does not depend on
    the number of slices.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    quoted = '"' + column.replace('"', '""') + '"'
    bounds = read_table_jdbc(
        spark, conn, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds").first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if slices == 1 or lo is None or lo == hi:
        return read_table_jdbc(spark, conn, table)
    return (spark.read.format("jdbc")
            .options(url=conn.url, dbtable=table, partitionColumn=column, lowerBound=str(lo),
                     upperBound=str(hi), numPartitions=str(slices), **conn.properties)
            .load())


def write_table_jdbc(df: DataFrame, conn: JdbcConnection, table: str, mode: str = "overwrite",
                     batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``: ``overwrite`` drops and recreates it (also for an empty result),
    ``append`` inserts in batches of ``batch_size`` rows."""
    df.write.jdbc(conn.url, table, mode=mode,
                  properties={**conn.properties, "batchsize": str(batch_size)})


def _catalog(spark: SparkSession, conn: JdbcConnection) -> str:
    """A Spark catalog over the connection, to drop and rename tables in the database."""
    name = f"jdbc_{zlib.crc32(conn.url.encode()):08x}"
    prefix = f"spark.sql.catalog.{name}"
    spark.conf.set(prefix, "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    for key, value in {**conn.properties, "url": conn.url}.items():
        spark.conf.set(f"{prefix}.{key}", value)
    return name


def replace_table_jdbc(df: DataFrame, conn: JdbcConnection, table: str, schema: str = "public") -> DataFrame:
    """Replace ``table`` with all rows of ``df``, also with none, and return a reader of it.

    The rows are written to ``<table>_new`` first, which then takes the table's place.  So ``df`` may
    read the old table, and readers never see half a result.  A stop leaves the old table as it is, or,
    between the last two steps, the complete new one under its first name; running again mends both.
    """
    spark = df.sparkSession
    write_table_jdbc(df, conn, f'{schema}."{table}_new"')
    where = f"{_catalog(spark, conn)}.{schema}"
    for row in spark.sql(f"SHOW TABLES IN {where}").collect():
        if row["tableName"].lower() == table.lower():  # databases keep names in upper or lower case
            spark.sql(f"DROP TABLE {where}.`{row['tableName']}`")
    spark.sql(f"ALTER TABLE {where}.`{table}_new` RENAME TO {schema}.`{table}`")
    return read_table_jdbc(spark, conn, f"{schema}.{table}")


def load_tables_jdbc(conn: JdbcConnection, tables: list[tuple[str, DataFrame]],
                     batch_size: int = 10_000) -> None:
    """Append related tables in the given order, parents before children."""
    for name, df in tables:
        write_table_jdbc(df, conn, name, mode="append", batch_size=batch_size)

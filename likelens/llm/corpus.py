"""The corpus tables and the helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likelens.session import job_folder
from likelens.sources.tables import table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality bigint, toxic bigint"
BENCHMARK = "item_id bigint, text string"
PAGES = "page_id bigint, url string, html string"
CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"

#: A table of at most this many rows is sent to every executor; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000

#: Separators between words: space and the ASCII controls tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read a corpus table; integer columns of any width come back as ``bigint``."""
    wanted = T._parse_datatype_string(schema)
    table = spark.read.parquet(table_path(data_dir, name))
    return table.select([F.col(f.name).cast(f.dataType) for f in wanted.fields])


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents", DOCUMENTS)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps start from there."""
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialized table for broadcast if counting shows that it is small enough."""
    return F.broadcast(table) if table.count() <= most else table


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def words(text: Column) -> Column:
    """The lower-cased words of a text; null or blank text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), "")

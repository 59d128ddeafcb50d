"""Exact deduplication as a stream with state on disk.

Arriving documents are keyed by a digest of their text.  For each digest the state store holds the
document that stays, where its text is stored, and how many texts had that digest; it keeps them on
disk and for ever, so a copy is found however much later it comes.  Where a digest came up again, the
full texts are read from their places and compared, so equal digests alone never drop a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.llm.corpus import DOCUMENTS, materialize, small
from likelens.session import job_folder
from likelens.sources.tables import table_path

#: Keeps state on disk, without setting space aside for each of its many small stores.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the settings above for a while."""
    before = {key: spark.conf.get(key, None) for key in ON_DISK}
    try:
        for key, value in ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def with_place(rows: DataFrame) -> DataFrame:
    """``doc_id, text`` with the file and row in which each text lies."""
    return rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(F.col("_metadata.file_path").alias("file"),
                                F.col("_metadata.row_index").alias("row")).alias("place"))


def update_state(spark: SparkSession, files: str, state: str,
                 digest: Callable[[Column], Column] = text_digest) -> None:
    """Take all files that are new since the last call with this ``state`` folder into the state."""
    # Files count as new however old they are; by default those a week older than the newest don't.
    arriving = with_place(spark.readStream.schema(DOCUMENTS).option("maxFileAge", "100000d").parquet(files))
    groups = arriving.groupBy(digest(F.col("text")).alias("digest")).agg(
        F.max(F.struct("doc_id", "place")).alias("keep"), F.count("*").alias("n"))
    # The result is the state itself, so no sink has to keep a second copy.
    (groups.writeStream.outputMode("update").format("noop")
     .option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination())


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """The state as a table: ``digest, keep_id, keep_place, n``."""
    return spark.read.format("statestore").load(state).select(
        F.col("key._groupingexpression").alias("digest"), F.col("value.max.doc_id").alias("keep_id"),
        F.col("value.max.place").alias("keep_place"), F.col("value.count").alias("n"))


def differing_copies(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts that share a digest with the one that stays but not all its bytes."""
    repeated = small(materialize(groups.where("n > 1"), "repeated-digests"), most=200_000)
    originals = texts.join(repeated.select(F.col("keep_place").alias("place")), "place").select(
        "digest", F.col("text").alias("original"))
    copies = texts.join(repeated.select("digest", "keep_place"), "digest").where("place != keep_place")
    return copies.join(originals, "digest").where("text != original").select("place", "doc_id", "digest", "text")


def exact_duplicates(spark: SparkSession, files: str, state: str,
                     digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """Bring the state up to date with ``files`` and report on every document in them.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per document.  Of identical
    texts the one with the largest ``doc_id`` stays, among equal ids the one stored last; a null
    text counts as empty and a null id as smallest.  ``files`` is a path or glob that covers all
    files the state has seen.  Texts that only share a digest form groups of their own.
    """
    with state_on_disk(spark):
        update_state(spark, files, state, digest)
        groups = materialize(read_state(spark, state), "text-groups")
    texts = with_place(spark.read.schema(DOCUMENTS).parquet(files)).withColumn("digest", digest(F.col("text")))
    apart = materialize(differing_copies(texts, groups), "differing-copies")
    found = texts.join(groups, "digest").select(
        "doc_id", "place", "keep_id", "keep_place", F.col("n").alias("group_size"), "digest",
        text_digest(F.col("text")).alias("text_sha256"))
    if not apart.isEmpty():
        own = apart.groupBy("digest", "text").agg(
            F.max(F.struct("doc_id", "place")).alias("own"), F.count("*").alias("own_size"))
        moved = apart.join(own, ["digest", "text"]).select("place", "own", "own_size")
        fewer = apart.groupBy("digest").agg(F.count("*").alias("fewer"))
        found = found.join(moved, "place", "left").join(fewer, "digest", "left").withColumns({
            "keep_id": F.when(F.col("own").isNull(), F.col("keep_id")).otherwise(F.col("own.doc_id")),
            "keep_place": F.coalesce("own.place", "keep_place"),
            "group_size": F.coalesce("own_size", F.col("group_size") - F.coalesce("fewer", F.lit(0)))})
    return found.select("doc_id", "keep_id", "group_size",
                        (F.col("place") == F.col("keep_place")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Deduplicate the stored documents; pass the same ``state`` again to take in new files only."""
    # A stream reads folders; as a pattern, the path may also be a single file.
    files = table_path(data_dir, "documents")
    return exact_duplicates(spark, f"{files[:-1]}[{files[-1]}]", state or job_folder(spark, "exact-dedup"))

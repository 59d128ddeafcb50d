"""Streaming word count over a folder of plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from likelens.functions.text import explode_tokens
from likelens.streaming.sinks import DeltaLog

_WORDS = "word string, n long"


def line_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of the text files arriving in ``source``, oldest file first."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(source)
            .withColumnRenamed("value", "text"))


def word_count_stream(spark: SparkSession, source: str, state: str, once: bool = True,
                      files_per_batch: int = 1) -> StreamingQuery:
    """Keep word frequencies current; every line counts, repeated lines included."""
    log = DeltaLog(spark, f"{state}/words", _WORDS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(explode_tokens(batch).groupBy("word").agg(F.count(F.lit(1)).alias("n")), batch_id)

    writer = (line_stream(spark, source, files_per_batch).writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{state}/checkpoint").queryName("word_count"))
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
    if once:
        query.awaitTermination()
    return query


def word_counts(spark: SparkSession, state: str) -> DataFrame:
    """The current frequencies: the sum of every recorded micro-batch's counts."""
    return DeltaLog(spark, f"{state}/words", _WORDS).changes().groupBy("word").agg(F.sum("n").alias("n"))

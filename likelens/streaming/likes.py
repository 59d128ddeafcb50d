"""Streaming like analyses: daily counts, running totals, hourly windows, top posts, spike alerts
and an exactly-once copy of the stream.

The likes stream is read from a folder of parquet files in arrival order.  Re-delivered copies
(identical rows with the same id) are removed exactly, however late they arrive: every
micro-batch is checked against a log of the unique likes seen so far, one folder for each
micro-batch.  A copy carries the same timestamp as the original, so only ids of the days present in
the micro-batch are compared -- a late like costs a lookup in its own day, and is never dropped the
way rows behind an event-time watermark are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from likelens.functions.time import utc_day
from likelens.operators.batches import BatchLedger
from likelens.operators.engagement import filter_spikes, with_moving_average, with_spike_ratio
from likelens.operators.ranking import top_k
from likelens.sources.tables import POST_LIKES
from likelens.streaming.sinks import DeltaLog, SnapshotTable

LIKE_COLUMNS = ["id", "post_id", "user_id", "liked_at"]
#: What counting needs of a like.
COUNTED_COLUMNS = ["id", "post_id", "liked_at"]


def like_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Likes arriving as parquet files in ``source``, oldest file first."""
    return (spark.readStream.schema(POST_LIKES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


class UniqueLikeLog:
    """Every like id seen so far, once, with the wanted columns, stored under ``path/batch_id=<n>``.

    All micro-batches are stored in the same buckets by id, so that looking up earlier ids reads the
    log in place: only the new likes are shuffled, however long the log has grown.  Each like has
    its UTC day beside it, and likes without one have files of their own, so that files without a
    wanted day are left unread.
    """

    def __init__(self, spark: SparkSession, path: str, columns: list[str] = COUNTED_COLUMNS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType([POST_LIKES[name] for name in columns])
        self.ledger = BatchLedger(spark, f"{self.path}_batches")

    @cached_property
    def buckets(self) -> int:
        """How many buckets the log has: as many as the session that began it had shuffle partitions."""
        known = BatchLedger(self.spark, f"{self.path}_dated_buckets")
        if not known.done():
            if self.ledger.done():
                raise ValueError(f"{self.path} was begun by an earlier version; start with a new state folder")
            known.record(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return int(known.done().pop())

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the micro-batch's likes not seen before and return them.

        Re-running the same micro-batch after a failure rewrites its own partition and returns
        the same rows, because earlier micro-batches are the only ones it is checked against.
        """
        key = str(batch_id)
        rows = batch.select(*self.schema.names)
        earlier = sorted(self.ledger.done() - {key})
        target = f"{self.path}/batch_id={key}"
        with self._tables() as (log, added):
            fresh = self._unseen(rows, log, earlier).withColumns(
                {"day": utc_day("liked_at"), "dated": F.col("liked_at").isNotNull()})
            fresh.write.mode("overwrite").format("parquet").partitionBy("dated").bucketBy(self.buckets, "id") \
                .option("path", target).saveAsTable(added)
        self.ledger.record(key)
        return self._logged([key])

    def _unseen(self, rows: DataFrame, log: str, earlier: list[str]) -> DataFrame:
        """The distinct ``rows`` whose ids the ``earlier`` micro-batches lack; ``log`` names a table to make."""
        fresh = rows.repartition(self.buckets, "id").distinct()
        if not earlier:
            return fresh
        self.spark.sql(f"CREATE TABLE {log} ({self.schema.toDDL()}, day DATE, batch_id STRING, dated BOOLEAN) "
                       f"USING parquet PARTITIONED BY (batch_id, dated) CLUSTERED BY (id) INTO {self.buckets} BUCKETS "
                       f"LOCATION '{self.path}'")
        self.spark.catalog.recoverPartitions(log)
        seen = self.spark.table(log).where(F.col("batch_id").isin(earlier) & self._same_days(rows))
        # With the new likes on its right, the join keeps these in memory and not the log.
        found = seen.select(F.col("id").alias("seen_id")).join(
            fresh.hint("shuffle_hash"), F.col("seen_id") == F.col("id"), "right_outer")
        return found.where(F.col("seen_id").isNull()).drop("seen_id")

    @contextmanager
    def _tables(self) -> Iterator[tuple[str, str]]:
        """Names for two tables over the log's files, which the catalog forgets afterwards.

        Spark keeps track of buckets for tables of the catalog only.
        """
        names = tuple(f"{name}_{uuid.uuid4().hex}" for name in ("unique_likes", "added_likes"))
        try:
            yield names
        finally:
            for name in names:  # the files stay, as the tables have a location of their own
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def rows(self) -> DataFrame:
        """All unique likes recorded so far."""
        done = sorted(self.ledger.done())
        return self._logged(done) if done else self.spark.createDataFrame([], self.schema)

    def _logged(self, batches: list[str]) -> DataFrame:
        files = self.spark.read.schema(self.schema).option("basePath", self.path)
        return files.parquet(*[f"{self.path}/batch_id={key}" for key in batches]).select(*self.schema.names)

    @staticmethod
    def _same_days(rows: DataFrame) -> Column:
        """True for logged likes of the UTC days that ``rows`` have, where copies of these can be.

        Days less than a week apart also make up ranges, by which files can be left unread.  So a late
        like opens files around its own day, but not all files since then.
        """
        days = {day for day, in rows.select(utc_day("liked_at")).distinct().collect()}
        undated = F.col("day").isNull() if None in days else F.lit(False)
        ranges: list[list[dt.date]] = []
        for day in sorted(days - {None}):
            if ranges and day - ranges[-1][-1] < dt.timedelta(days=7):
                ranges[-1].append(day)
            else:
                ranges.append([day])
        near, same = undated, undated
        for dated in ranges:
            near |= F.col("day").between(dated[0], dated[-1])
            same |= F.col("day").isin(dated)
        return near & same


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           name: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------------- exactly-once copy

def dedupe_stream(spark: SparkSession, source: str, state: str, once: bool = True,
                  files_per_batch: int = 1) -> StreamingQuery:
    """Append every like id exactly once to the sink under ``state``, across restarts too."""
    log = UniqueLikeLog(spark, f"{state}/unique_likes", LIKE_COLUMNS)
    query = _start(like_stream(spark, source, files_per_batch), lambda b, i: log.add(b, i), f"{state}/checkpoint",
                   "dedupe_likes", once)
    return _run(query, once)


def deduped_likes(spark: SparkSession, state: str) -> DataFrame:
    return UniqueLikeLog(spark, f"{state}/unique_likes", LIKE_COLUMNS).rows()


# --------------------------------------------------------------------------- daily counts

_DAILY = "post_id string, like_date date, daily_likes long"


def daily_counts_stream(spark: SparkSession, source: str, state: str, once: bool = True,
                        files_per_batch: int = 1) -> StreamingQuery:
    """Keep per-post daily like counts current: each micro-batch adds its new likes' counts."""
    log = DeltaLog(spark, f"{state}/daily", _DAILY)
    unique = UniqueLikeLog(spark, f"{state}/unique_likes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unique.add(batch, batch_id)
        delta = (fresh.where(F.col("liked_at").isNotNull())
                 .groupBy("post_id", utc_day("liked_at").alias("like_date"))
                 .agg(F.count(F.lit(1)).alias("daily_likes")))
        log.write(delta, batch_id)

    return _run(_start(like_stream(spark, source, files_per_batch), handle, f"{state}/checkpoint",
                       "daily_likes", once), once)


def daily_counts(spark: SparkSession, state: str) -> DataFrame:
    """The current daily counts: the sum of every recorded micro-batch's counts."""
    log = DeltaLog(spark, f"{state}/daily", _DAILY)
    return log.changes().groupBy("post_id", "like_date").agg(F.sum("daily_likes").alias("daily_likes"))


# --------------------------------------------------------------------------- hourly windows

_HOURLY = "window_start timestamp, post_id string, n long"


def hourly_windows_stream(spark: SparkSession, source: str, state: str, once: bool = True,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Count likes in tumbling event-time hours; late rows update their own window."""
    log = DeltaLog(spark, f"{state}/hourly", _HOURLY)
    unique = UniqueLikeLog(spark, f"{state}/unique_likes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = (unique.add(batch, batch_id).where(F.col("liked_at").isNotNull())
                 .groupBy(F.window("liked_at", "1 hour").start.alias("window_start"), "post_id")
                 .agg(F.count(F.lit(1)).alias("n")))
        log.write(delta, batch_id)

    return _run(_start(like_stream(spark, source, files_per_batch), handle, f"{state}/checkpoint",
                       "hourly_windows", once), once)


def hourly_windows(spark: SparkSession, state: str) -> DataFrame:
    """Per hour window: likes and distinct posts liked."""
    log = DeltaLog(spark, f"{state}/hourly", _HOURLY)
    per_post = log.changes().groupBy("window_start", "post_id").agg(F.sum("n").alias("n"))
    return per_post.groupBy("window_start").agg(F.sum("n").alias("n_likes"),
                                                F.count(F.lit(1)).alias("n_posts"))


# --------------------------------------------------------------------------- running totals

_TOTALS = "post_id string, total_likes long, last_liked_at timestamp"


def _merge_totals(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    delta = batch.groupBy("post_id").agg(F.count(F.lit(1)).alias("total_likes"),
                                         F.max("liked_at").alias("last_liked_at"))
    if previous is None:
        return delta
    both = previous.unionByName(delta)
    return both.groupBy("post_id").agg(F.sum("total_likes").alias("total_likes"),
                                       F.max("last_liked_at").alias("last_liked_at"))


def like_totals_stream(spark: SparkSession, source: str, state: str, once: bool = True,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Keep a running total and latest like time per post, one snapshot per micro-batch."""
    table = SnapshotTable(spark, f"{state}/totals", _TOTALS, _merge_totals)
    unique = UniqueLikeLog(spark, f"{state}/unique_likes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(unique.add(batch, batch_id), batch_id)

    return _run(_start(like_stream(spark, source, files_per_batch), handle, f"{state}/checkpoint",
                       "like_totals", once), once)


def like_totals(spark: SparkSession, state: str) -> DataFrame:
    return SnapshotTable(spark, f"{state}/totals", _TOTALS, _merge_totals).current()


def top_posts(spark: SparkSession, state: str, k: int = 10) -> DataFrame:
    """The ``k`` posts with most likes so far (ties by post id), numbered by ``rank``."""
    totals = like_totals(spark, state).select("post_id", "total_likes")
    return top_k(totals, [F.desc("total_likes"), F.asc("post_id")], k, rank="rank")


# --------------------------------------------------------------------------- spike alerts

_ALERTS = ("post_id string, like_date date, daily_likes long, moving_avg double, "
           "spike_ratio double")


def viral_alerts_stream(spark: SparkSession, source: str, state: str, window_rows: int = 3,
                        threshold: float = 2.0, once: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Emit the current spike rows of every post a micro-batch touched.

    Daily counts of the new unique likes are kept as a change log; after each micro-batch the
    full daily series of the touched posts (at most one row per day each) is re-scored, so a late
    like can create, change or remove a spike.  The alert table keeps, per post, the rows of the latest batch that touched
    it.
    """
    log = DeltaLog(spark, f"{state}/daily", _DAILY)
    alerts = DeltaLog(spark, f"{state}/alerts", _ALERTS)
    touched_log = DeltaLog(spark, f"{state}/touched", "post_id string")
    unique = UniqueLikeLog(spark, f"{state}/unique_likes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = (unique.add(batch, batch_id).where(F.col("liked_at").isNotNull())
                 .groupBy("post_id", utc_day("liked_at").alias("like_date"))
                 .agg(F.count(F.lit(1)).alias("daily_likes")))
        log.write(delta, batch_id)
        touched = (spark.read.schema(_DAILY).parquet(f"{state}/daily/data/batch_id={batch_id}")
                   .select("post_id").distinct())
        series = (log.changes().join(touched, "post_id", "left_semi")
                  .groupBy("post_id", "like_date").agg(F.sum("daily_likes").alias("daily_likes")))
        scored = filter_spikes(with_spike_ratio(with_moving_average(series, window_rows)),
                               threshold, window_rows)
        alerts.write(scored, batch_id)
        touched_log.write(touched, batch_id)

    return _run(_start(like_stream(spark, source, files_per_batch), handle, f"{state}/checkpoint",
                       "viral_alerts", once), once)


def viral_alerts(spark: SparkSession, state: str) -> DataFrame:
    """Current spike rows: for each post, the alerts of the latest micro-batch that touched it."""
    touched = DeltaLog(spark, f"{state}/touched", "post_id string").changes()
    latest = touched.groupBy("post_id").agg(F.max(F.col("batch_id").cast("long")).alias("_latest"))
    rows = DeltaLog(spark, f"{state}/alerts", _ALERTS).changes()
    current = rows.join(latest, (rows["post_id"] == latest["post_id"])
                        & (rows["batch_id"].cast("long") == latest["_latest"]), "left_semi")
    return current.drop("batch_id")

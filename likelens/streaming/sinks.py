"""Idempotent ``foreachBatch`` targets.

* :class:`DeltaLog` stores, per micro-batch, the change that batch made to an additive aggregate
  (counts, sums); the current result sums the changes per key.
* :class:`SnapshotTable` stores, per micro-batch, the full keyed result merged from the previous
  snapshot and the batch; the current result is the newest snapshot.

Both write ``<path>/batch_id=<n>`` with an overwrite and record finished batches in a ledger.  A
micro-batch replayed after a failure rewrites the same partition, and readers only see batches
recorded in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.operators.batches import BatchLedger, read_partitions, write_partition


class DeltaLog:
    """Per-batch changes of an additive aggregate, keyed by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.ledger = BatchLedger(spark, f"{self.path}_batches")

    def write(self, delta: DataFrame, batch_id: int) -> None:
        key = str(batch_id)
        write_partition(delta.withColumn("batch_id", F.lit(key)), f"{self.path}/data", "batch_id", key)
        self.ledger.record(key)

    def changes(self) -> DataFrame:
        """Every recorded change, with its ``batch_id`` (as text)."""
        rows = read_partitions(self.spark, f"{self.path}/data", f"{self.schema}, batch_id string")
        done = self.ledger.done()
        return rows.where(F.col("batch_id").isin(sorted(done))) if done else rows.limit(0)


class SnapshotTable:
    """A keyed result re-written in full after every micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.ledger = BatchLedger(spark, f"{self.path}_batches")

    def _latest_before(self, batch_id: int) -> int | None:
        earlier = [int(b) for b in self.ledger.done() if int(b) < batch_id]
        return max(earlier) if earlier else None

    def _read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/batch_id={batch_id}")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        previous = self._latest_before(batch_id)
        merged = self.merge(self._read(previous) if previous is not None else None, batch)
        key = str(batch_id)
        write_partition(merged.withColumn("batch_id", F.lit(key)), f"{self.path}/data", "batch_id", key)
        self.ledger.record(key)

    def current(self) -> DataFrame:
        latest = self._latest_before(2**62)
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self._read(latest)

"""Moving rows out of live tables into archive tables, several tables as one step.

Every run writes each table's remaining and moved rows side by side in folders of its own and then a
marker.  Readers go by the markers: live tables are what remained in the last finished run, archive
tables what was moved in any finished run.  A run that stopped before its marker is as if it had
never been, wherever it stopped, and is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likelens.sources.tables import SCHEMAS

MARKER = "number bigint, run string"


class MovedTables:
    """Live and archived rows of some raw tables, kept below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, raw: dict[str, DataFrame]):
        self.spark, self.root, self.raw = spark, root.rstrip("/"), raw

    def finished_runs(self) -> list[str]:
        """The runs whose tables are all written, in order."""
        try:
            markers = self.spark.read.schema(MARKER).parquet(f"{self.root}/finished/*").collect()
        except AnalysisException:  # nothing was moved yet
            return []
        return [row["run"] for row in sorted(markers)]

    def _read(self, name: str, run: str, moved: bool) -> DataFrame:
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("moved", T.BooleanType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{run}/{name}")
        return rows.where(F.col("moved") == moved).drop("moved")

    def live(self, name: str) -> DataFrame:
        """The rows that no run has moved; at first the raw table."""
        runs = self.finished_runs()
        return self._read(name, runs[-1], False) if runs else self.raw[name]

    def archived(self, name: str) -> DataFrame:
        """All rows moved so far."""
        rows = self.raw[name].limit(0)
        for run in self.finished_runs():
            rows = rows.unionByName(self._read(name, run, True))
        return rows

    def last_moved(self, name: str) -> DataFrame:
        """The rows that the last finished run moved."""
        runs = self.finished_runs()
        return self._read(name, runs[-1], True) if runs else self.raw[name].limit(0)

    def move(self, tables: dict[str, DataFrame]) -> None:
        """Replace the live tables: each frame has all live rows and tells in ``moved`` which to archive."""
        number, run = len(self.finished_runs()), uuid.uuid4().hex
        for name, rows in tables.items():
            rows.write.partitionBy("moved").parquet(f"{self.root}/{run}/{name}")
        self.spark.createDataFrame([(number, run)], MARKER).coalesce(1).write.parquet(f"{self.root}/finished/{run}")

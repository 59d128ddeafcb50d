"""The personnel list, loaded under a declared schema with every value passed through."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from likelens.sources.rows import rows_frame
from likelens.sources.tables import PEOPLE, read_table

PEOPLE_COLUMNS = [f.name for f in PEOPLE.fields]


def people_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``people`` table as stored: empty strings stay empty, ``dob`` stays text, -1 stays -1."""
    return read_table(spark, data_dir, "people").select(*PEOPLE_COLUMNS)


def people_from_rows(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """A people table from literal tuples under the declared schema (no type inference)."""
    return rows_frame(spark, rows, PEOPLE)


PEOPLE_FRAME_SQL = "SELECT firstname, middlename, lastname, dob, gender, salary FROM people"

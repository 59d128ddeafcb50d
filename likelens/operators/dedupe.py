"""Collapsing re-delivered rows.

In the raw tables, rows that share an id are identical copies of one record, so keeping one row
per id is a plain ``DISTINCT`` over the projected columns.  That plans as a hash aggregate on the
grouping keys alone (``dropDuplicates`` on a subset would carry the other columns as ``first()``
values, which forces a sort-based aggregate), and its shuffle is hashed on columns that include
the id, so a hot post or author never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by_id(df: DataFrame, *columns: str, key: str = "id") -> DataFrame:
    """One row per ``key``, projecting ``columns`` first so the scan reads only what is used."""
    if columns:
        wanted = [key] + [c for c in columns if c != key]
        df = df.select(*wanted)
    return df.distinct()

"""Rendering numbers and rows as display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_fixed(x: str | Column, decimals: int = 2) -> Column:
    """A number with exactly ``decimals`` decimals, no thousands separator.

    Rounds from the exact binary value of the double, half-even, as C's ``printf`` does, so
    2.675 (stored as 2.67499...) gives ``2.67`` and 0.125 gives ``0.12``.  ``format_number`` with a
    pattern has these semantics; ``format_string('%.2f')`` and ``bround`` do not.
    """
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", _col(x), F.lit(pattern))


def format_label(template: str, *columns: str | Column) -> Column:
    """Fill a ``printf``-style template from column values, e.g. ``'%s: %s'``."""
    return F.format_string(template, *[_col(c) for c in columns])

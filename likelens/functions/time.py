"""Calendar helpers that do not depend on the session time zone.

Timestamps are instants.  Days and hours are taken in UTC from the microsecond count since the
epoch, so a job gives the same days whatever ``spark.sql.session.timeZone`` the cluster uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, as a ``date``."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: str | Column) -> Column:
    """The UTC hour of day (0-23) of an instant, as an ``int``."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision (negative if reversed)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_SECOND))


def as_utc(instant: dt.datetime | str) -> dt.datetime:
    """Parse or normalise an instant to an aware UTC ``datetime``; naive input is read as UTC."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def recency_cutoff(as_of: dt.datetime | str | None = None, days: int = 30) -> dt.datetime:
    """Midnight UTC starting the calendar day ``days`` before the UTC day of ``as_of``.

    "The last 30 days" therefore begins at a day boundary, and the bound is inclusive.  With no
    ``as_of`` the current instant is used.
    """
    now = as_utc(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc)
    day = now.date() - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)

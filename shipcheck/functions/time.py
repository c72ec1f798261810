"""Zone-free date and time expressions on TIMESTAMP_NTZ columns.

Differences count calendar boundaries, not elapsed time: from 10:59:59 to
11:00:00 the next day is 25 hour boundaries, and from 23:59 to 00:01 is one
day.  Every expression is built from ``to_date`` and ``hour`` fields, which do
not depend on the session time zone for zoneless timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def calendar_date(ts: Column) -> Column:
    """The calendar date of a timestamp (NULL stays NULL)."""
    return F.to_date(ts)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch of a timestamp truncated to the hour."""
    return F.datediff(F.to_date(ts), _epoch()).cast("long") * 24 + F.hour(ts)


def hour_boundaries(start: Column, end: Column) -> Column:
    """Signed number of hour boundaries crossed from ``start`` to ``end``."""
    return hour_index(end) - hour_index(start)


def day_boundaries(start: Column, end: Column) -> Column:
    """Signed number of midnight boundaries crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a zoneless timestamp, with its fraction.

    Built from calendar fields, so a daylight-saving switch in the session
    zone cannot add or remove an hour.
    """
    days = F.datediff(F.to_date(ts), _epoch()).cast("long")
    return (days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.date_part(F.lit("SECOND"), ts))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("long")


def utc_now_text() -> Column:
    """The current time in UTC as ISO-8601 text with a ``Z`` suffix,
    whatever the session time zone."""
    utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

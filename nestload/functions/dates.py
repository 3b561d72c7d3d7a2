"""Date helpers as column expressions: shifting, request date ranges and run stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def shift_date(d: Column, days=0, weeks=0, months=0, years=0) -> Column:
    """Add days and weeks first, then months and years in one step, clamped to month end.

    `add_months` clamps a day past the target month's end to its last day. The offsets may
    be Python ints or integer columns.
    """
    day_offset = (F.lit(days) + F.lit(7) * F.lit(weeks)).cast("int")
    month_offset = (F.lit(months) + F.lit(12) * F.lit(years)).cast("int")
    return F.add_months(F.date_add(d, day_offset), month_offset)


def date_range_label(as_of: Column, days_overlap: Column) -> Column:
    """`"<as_of - days> <as_of>"`, both as yyyy-MM-dd, as sent in a trends request."""
    start = F.date_sub(as_of, days_overlap.cast("int"))
    return F.concat_ws(" ", F.date_format(start, DATE_FORMAT), F.date_format(as_of, DATE_FORMAT))


def utc_text(ts: Column) -> Column:
    """A timestamp in UTC as `yyyy-MM-dd HH:mm:ss`, whatever the session's time zone."""
    since = F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since).cast("string")


def run_date(ts: Column) -> Column:
    """`yyyy-MM-dd` in UTC."""
    return F.substring(utc_text(ts), 1, 10)


def stamp14(ts: Column) -> Column:
    """`yyyyMMddHHmmss` in UTC."""
    return F.translate(utc_text(ts), "- :", "")


def file_stamp(ts: Column) -> Column:
    """`yyyyMMdd_HHmmss` in UTC."""
    return F.translate(utc_text(ts), " -:", "_")


# Date-time text: a date, 'T' or a space, a time, an optional fraction and an optional offset.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def is_datetime_text(s: Column) -> Column:
    """True for ISO date-time text; a bare date or year is not a date-time."""
    return s.rlike(DATETIME_PATTERN)


def parse_utc_timestamp(s: Column) -> Column:
    """ISO date-time text to a UTC timestamp; null when it is not date-time text."""
    return F.when(is_datetime_text(s), F.try_to_timestamp(s))


def iso_cursor(text: str) -> Column:
    """A cursor start such as `2026-01-01T00:00:00Z` as a timestamp literal."""
    return F.to_timestamp(F.lit(text))

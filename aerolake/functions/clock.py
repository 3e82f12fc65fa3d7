"""Helpers for event time, time bucketing and refresh schedules. All times are UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from aerolake.functions.columns import ColumnOrName, column

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

REFRESH_INTERVAL = timedelta(minutes=5)
RECENT_WINDOW = timedelta(minutes=15)

# Epoch seconds outside this bound (the years 1677 to 2262) are invalid. Most are milliseconds sent by mistake.
MAX_EPOCH_SECONDS = 9_223_372_036


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to an aware UTC datetime. Naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def start_of_day(moment: datetime) -> datetime:
    """Truncate a datetime to midnight UTC."""
    return utc(moment).replace(hour=0, minute=0, second=0, microsecond=0)


def instant(moment: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return timestamp_micros(lit((utc(moment) - EPOCH) // MICROSECOND))


def has_event_time(epoch: ColumnOrName = "time_position") -> Column:
    """Check whether epoch seconds are in the valid range. Supports Parquet predicate pushdown."""
    return column(epoch).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def is_event_since(moment: datetime, epoch: ColumnOrName = "time_position") -> Column:
    """Check whether the event time is at or after ``moment``. Supports Parquet predicate pushdown."""
    min_epoch = -((EPOCH - utc(moment)) // timedelta(seconds=1))
    return column(epoch).between(min_epoch, MAX_EPOCH_SECONDS)


def event_time(epoch: ColumnOrName = "time_position") -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return when(has_event_time(epoch), timestamp_seconds(epoch))


def event_hour(epoch: ColumnOrName = "time_position") -> Column:
    """Truncate the event time to the hour."""
    return floor_time(event_time(epoch), HOUR)


def event_date(epoch: ColumnOrName = "time_position") -> Column:
    """Return the UTC date of the event time."""
    return date_of(event_time(epoch))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval // MICROSECOND)))


def ceil_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(interval // MICROSECOND)))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    days = unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(days.cast("int"))


def month_of(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``YYYYMM``."""
    return date_format(timestamp, "yyyyMM")


def ingestion_hour(timestamp: ColumnOrName = "ingestion_ts") -> Column:
    """Truncate a report's ingestion time to the hour."""
    return floor_time(timestamp, HOUR).alias("ingestion_hour")


def first_refresh_time(timestamp: ColumnOrName = "ingestion_ts") -> Column:
    """Return the time of the first scheduled refresh that includes a report."""
    return ceil_time(timestamp, REFRESH_INTERVAL)


def partition_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Derive zero-padded year, month, day and hour partition columns from a timestamp."""
    patterns = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}
    return {name: date_format(timestamp, pattern) for name, pattern in patterns.items()}


def format_iso_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601 with microseconds and offset."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, which clients can represent even for the year 9999."""
    return date_format(timestamp, "yyyy-MM-dd HH:mm:ss")

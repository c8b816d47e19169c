"""UTC time arithmetic, independent of the Spark session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime.fromtimestamp(0, UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def clock_millis() -> Column:
    """Return the executor's wall-clock time in epoch milliseconds per row; `current_timestamp` is fixed per query."""
    return F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast(
        "bigint"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform floor division, exact for all bigint values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of length `duration` containing `timestamp`."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned bucket of length `duration`."""
    return F.timestamp_micros(time_bucket(timestamp, duration) * to_micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing `timestamp`."""
    return F.trunc(utc_day(timestamp), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6

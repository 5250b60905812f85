"""Timestamp and UTC date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. A naive datetime is interpreted as UTC, not as system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_lit(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return F.expr(timestamp_lit_sql(dt))


def timestamp_lit_sql(dt: datetime) -> str:
    return f"timestamp_micros({micros(as_utc(dt) - _EPOCH)})"


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `timestamp`. Interval arithmetic would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `interval` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(interval)))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`. A cast would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def date_from_micros(epoch_micros: int) -> date:
    """Convert epoch microseconds to a UTC date."""
    return (_EPOCH + timedelta(microseconds=epoch_micros)).date()


def epoch_hour(timestamp: Column | str) -> Column:
    """Return `timestamp` as whole hours since the epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds())


def epoch_hours_of_day(day: date) -> range:
    """Return the range of epoch hours in a UTC day."""
    first_hour = 24 * (day - _EPOCH.date()).days
    return range(first_hour, first_hour + 24)


def epoch_hours_since(start: datetime | int) -> range:
    """Return all epoch hours from the one containing `start`, given as a datetime or epoch microseconds."""
    epoch_micros = start if isinstance(start, int) else micros(as_utc(start) - _EPOCH)
    return range(epoch_micros // micros(HOUR), epoch_hours_of_day(date.max).stop)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def parse_time_sql(text: str) -> str:
    """Parse a validated RFC 3339 string into a timestamp.

    Spark's cast only supports UTC offsets up to 18 hours while RFC 3339 allows 23:59, hence the fallback.
    """
    local_time = f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS timestamp)"
    offset_minutes = (
        f"cast(try_cast(right({text}, 6) AS interval hour to minute) AS bigint)"
    )
    fallback = f"timestamp_micros(unix_micros({local_time}) - {offset_minutes} * {micros(MINUTE)})"
    return f"coalesce(try_cast({text} AS timestamp), {fallback})"


def truncate_to_millis_sql(timestamp: str) -> str:
    """Truncate `timestamp` to milliseconds, the precision at which listings are stored."""
    return f"timestamp_millis(unix_millis({timestamp}))"

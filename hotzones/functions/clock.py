"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int) -> Column:
    """Build a timestamp literal from microseconds since the epoch."""
    return expr(f"timestamp_micros({epoch_micros})")


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to an epoch-aligned `interval` boundary."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(interval)))


def time_bucket_sql(ts: str, interval: timedelta) -> str:
    """Return SQL for a timestamp column's bucket index: whole intervals since the epoch."""
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(interval)})) div {to_micros(interval)}"


def interval_end(ts: Column | str, interval: timedelta) -> Column:
    """Return the first epoch-aligned `interval` boundary strictly after a timestamp."""
    return add_duration(floor_time(ts, interval), interval)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return pmod(floor(unix_seconds(ts) / HOUR.total_seconds()), 24).cast("int")

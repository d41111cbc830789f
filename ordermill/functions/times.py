"""UTC dates and epoch-aligned windows, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_literal(value: datetime | str) -> Column:
    """Convert a datetime or ISO string to a timestamp literal. Naive values are treated as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return lit(value if value.tzinfo else value.replace(tzinfo=UTC))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + _seconds_to_micros(seconds))


def window_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the start of the tumbling window containing ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _seconds_to_micros(seconds)))


def window_end(timestamp: Column | str, seconds: Column | int) -> Column:
    return add_seconds(window_start(timestamp, seconds), seconds)


def to_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(to_epoch_day(timestamp).cast("int"))


def _seconds_to_micros(seconds: Column | int) -> Column:
    return lit(seconds).cast("long") * MICROS_PER_SECOND

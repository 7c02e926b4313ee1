"""UTC timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    unix_micros,
    unix_seconds,
    when,
)

from feedloom.functions.text import trim

SECONDS_PER_DAY = 86_400

_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)\z"
)


def parse_utc_time(text: Column) -> Column:
    """Parse ``2025-03-11 08:00:00`` or ``2025-03-11T08:00:00Z`` as UTC; null for other formats."""
    trimmed = trim(text)
    with_zone = concat(substring(trimmed, 1, 19), lit("Z"))
    return when(
        trimmed.rlike(_UTC_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp_ltz")
    )


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6

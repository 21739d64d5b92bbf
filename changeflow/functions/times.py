"""UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from changeflow.functions.text import full_match

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO 8601 with seconds and an explicit offset of at most 14 hours. The cast validates the calendar date.
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))"
)

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
FOUR_DIGIT_YEARS = (-62_135_596_800, 253_402_300_799)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are rejected because they depend on the system time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} needs a time zone")
    return lit(dt)


def parse_timestamp(text: Column) -> Column:
    """Parse a string matching `TIMESTAMP_PATTERN`, truncating to microseconds. Return null for invalid input."""
    return when(full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def has_four_digit_year(time: Column | str) -> Column:
    """Check whether the timestamp is in the years 1 to 9999, the range that `TIMESTAMP_PATTERN` supports."""
    return unix_seconds(time).between(*FOUR_DIGIT_YEARS)


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, using buckets of width `seconds` counted from the Unix epoch."""
    return floor(unix_seconds(time) / seconds)


def utc_date(time: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def truncate_to_millis(time: Column | str) -> Column:
    """Truncate the timestamp to milliseconds, the precision of the wire format."""
    return timestamp_millis(unix_millis(time))


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add the given number of elapsed seconds to the timestamp."""
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return the fractional milliseconds from `start` to `end`, negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 1000

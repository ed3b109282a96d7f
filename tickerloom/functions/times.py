"""Date and timestamp helpers. Dates are always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    least,
    lit,
    pmod,
    regexp_replace,
    rint,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
ISO_TIME_PATTERN = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
ISO_OUTPUT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def tumbling_window_index(instant: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window of `seconds` that contains the timestamp."""
    micros = unix_micros(instant)
    window_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, window_micros), window_micros)


def tumbling_window_start(instant: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window of `seconds` that contains the timestamp."""
    return timestamp_seconds(tumbling_window_index(instant, seconds) * seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if invalid."""
    return when(text.rlike(ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, defaulting to UTC. Return null if invalid."""
    # Spark only accepts a zone offset after the seconds field, so add ":00" to times that omit it.
    with_seconds = regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    normalized = (
        when(text.rlike(ISO_DATE_PATTERN + r"\z"), concat(text, lit("T00:00:00Z")))
        .when(
            text.rlike(ISO_DATE_PATTERN + ISO_TIME_PATTERN + r"\z"),
            concat(with_seconds, lit("Z")),
        )
        .when(
            text.rlike(ISO_DATE_PATTERN + ISO_TIME_PATTERN + ISO_ZONE_PATTERN + r"\z"),
            with_seconds,
        )
    )
    return normalized.try_cast("timestamp_ltz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or return null outside the years 1 to 9999."""
    micros = rint(seconds * MICROS_PER_SECOND).try_cast("bigint")
    return when(seconds.between(*EPOCH_SECONDS_RANGE), timestamp_micros(micros))


def add_weekdays(start_date: Column, count: Column) -> Column:
    """Add `count` weekdays to `start_date`, skipping Saturdays and Sundays. `count` must be at least 1."""
    weekday = F.weekday(start_date)
    weekdays_since_monday = least(weekday, lit(4)) + count
    return date_add(
        start_date,
        (weekdays_since_monday + 2 * floor(weekdays_since_monday / 5) - weekday).cast(
            "int"
        ),
    )

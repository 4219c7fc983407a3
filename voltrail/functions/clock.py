"""Date, time bucket and ISO-8601 helpers that use epoch time to be time zone independent."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_extract,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Expected reporting interval for a vehicle that is switched on.
INTERVAL_SECONDS = 300

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LOCAL_DATETIME_PATTERN = (
    rf"(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?"
)
_TIMESTAMP_PATTERN = rf"^({_LOCAL_DATETIME_PATTERN})(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def time_buckets_per_day(bucket_seconds: int) -> int:
    """Return the number of buckets per day. Raise ValueError unless they divide a day evenly."""
    if bucket_seconds <= 0 or SECONDS_PER_DAY % bucket_seconds:
        raise ValueError(
            f"{bucket_seconds} seconds don't divide a day of {SECONDS_PER_DAY}"
        )
    return SECONDS_PER_DAY // bucket_seconds


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def is_on_utc_date(timestamp: str, day: date | str) -> Column:
    """Check whether ``timestamp`` is on a UTC date, using a range filter to allow data skipping."""
    start = lit(f"{day}T00:00:00Z").cast("timestamp")
    return (col(timestamp) >= start) & (
        col(timestamp) < add_seconds(start, SECONDS_PER_DAY)
    )


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(time_bucket_index(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def hourly_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the UTC date and hour partition columns from ``timestamp``."""
    return {"event_date": utc_date(timestamp), "hour": utc_hour(timestamp)}


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a literal column, treating a naive datetime as UTC."""
    return lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS+00:00``, including six-digit microseconds if nonzero."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    time_parts = [
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    ]
    return concat(
        utc_date(timestamp).cast("string"),
        lit("T"),
        concat_ws(":", *[_zero_pad(part, 2) for part in time_parts]),
        when(micros > 0, concat(lit("."), _zero_pad(micros, 6))).otherwise(""),
        lit("+00:00"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM]``, returning null for other input.

    Text without an offset is treated as UTC. A plain cast would use the session time zone, and
    would also accept bare dates, zone names and special values such as ``epoch``.
    """
    local_as_utc = concat(
        regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("Z")
    ).try_cast("timestamp")
    sign = substring(text, -6, 1)
    hours = substring(text, -6, 3)
    minutes = concat(sign, substring(text, -2, 2))
    is_utc = text.endswith("+00:00") | ~sign.isin("+", "-")
    offset_minutes = when(is_utc, 0).otherwise(
        hours.try_cast("long") * 60 + minutes.try_cast("long")
    )
    return timestamp_micros(
        unix_micros(local_as_utc) - offset_minutes * 60 * MICROS_PER_SECOND
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")

"""UTC timestamp functions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from plantdesk.functions.columns import floor_div, is_full_match

# Durations, in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO 8601 with seconds and an optional fraction. TIME_PATTERN also allows a trailing Z.
LOCAL_TIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
TIME_PATTERN = LOCAL_TIME_PATTERN + "Z?"


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 string as UTC. Return null for malformed input or an invalid date."""
    utc_text = when(text.endswith("Z"), text).otherwise(concat(text, lit("Z")))
    return when(is_full_match(text, TIME_PATTERN), utc_text.try_cast("timestamp"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp in UTC with no zone suffix, matching the ticket ``created_at`` format."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))


def format_run_time(run_time: datetime) -> str:
    """Format the run time as an ISO 8601 string in UTC with no zone suffix."""
    return run_time.astimezone(UTC).replace(tzinfo=None).isoformat()


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast(
            "int"
        )
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to seconds, rounding towards negative infinity."""
    return floor_div(micros, MICROS_PER_SECOND)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def window_start(timestamp: Column | str, window_micros: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(window_micros)))

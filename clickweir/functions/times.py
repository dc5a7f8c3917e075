"""Timestamp parsing and bucketing. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000

# A full ISO 8601 date and time, with an optional fraction and offset. Spark's cast alone would also accept
# year-only and time-only strings, and assign the current date to the latter.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    has_offset = trimmed.endswith("Z") | F.substring(trimmed, -6, 1).isin("+", "-")
    normalized = F.when(_session_is_utc() | has_offset, text).otherwise(
        F.concat(trimmed, F.lit("Z"))
    )
    return F.when(
        _has_common_format(text) | trimmed.rlike(_ISO_TIMESTAMP_PATTERN),
        normalized.try_cast("timestamp"),
    )


def _has_common_format(text: Column) -> Column:
    """Whether ``text`` looks like ``2026-05-07T22:49:42.198836``, as nearly all times do.

    The cast checks the rest of such a text, so it can skip the pattern match, which costs four times the cast itself.
    """
    has_year = (F.instr(text, "-") == 5) & (text >= "0001")
    # Hex decoding is the cheapest digit check. It also accepts a-f, but those letters cannot form a time zone ID.
    has_fraction = F.octet_length(F.unhex(F.substring_index(text, ".", -1))) == 3
    return (F.octet_length(text) == 26) & has_year & has_fraction


def _session_is_utc() -> Column:
    """Check whether the session time zone is UTC, in which case plain casts suffice.

    The expression is constant-folded, so the optimizer prunes the unused branch.
    """
    return F.date_format(F.timestamp_seconds(F.lit(0)), "VV").isin(
        "UTC", "Etc/UTC", "GMT", "Z"
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a timestamp without time zone to a timestamp, interpreting it as UTC."""
    since_epoch = timestamp_ntz - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_seconds(since_epoch.cast("decimal(20, 6)"))
    return F.when(_session_is_utc(), timestamp_ntz.cast("timestamp")).otherwise(
        utc_timestamp
    )


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket containing ``timestamp``. It is negative before 1970."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def floor_time(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds. Unlike timestamp subtraction, this is unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)

"""Input schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The six fields of a click event, in CSV column order.
EVENT_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("pageview_id", StringType()),
        StructField("session_duration", LongType()),
        StructField("event_type", StringType()),
        StructField("event_time", StringType()),
    ]
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
EVENT_HEADER = ",".join(EVENT_FIELDS)

# Event types that are counted separately. Matching is case- and whitespace-sensitive.
EVENT_TYPES = ("page_view", "ad_click", "form_submit", "video_play", "purchase")

# The only columns needed for the per-user totals.
ACTIVITY_FIELDS = ("user_id", "session_duration", "event_type")

# Columns that describe a user action.
USER_ACTION_FIELDS = ("user_id", "event_type", "event_time")

# Session IDs are not unique across users, so a session needs a composite key.
SESSION_KEYS = ("user_id", "session_id")

# Stored types that can be read losslessly as each logical type.
_TEXT_TYPES = (StringType, IntegralType, NullType)
_INTEGER_TYPES = (IntegralType, NullType)
_TIME_TYPES = (StringType, TimestampType, TimestampNTZType, NullType)

MISSING_COLUMN = "missing_column"
BAD_TYPE = "bad_type"


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def sighting_schema(time_column: str) -> StructType:
    """Return the camera sighting schema, with its timestamp column named ``time_column``."""
    return StructType(
        [StructField(time_column, TimestampType()), StructField("animal", StringType())]
    )


def _compatible_types(field: StructField) -> tuple[type, ...]:
    if field.name == "event_time":
        return _TIME_TYPES
    if isinstance(field.dataType, StringType):
        return _TEXT_TYPES
    if isinstance(field.dataType, LongType):
        return _INTEGER_TYPES
    return (type(field.dataType),)


def find_column_errors(actual: StructType, expected: StructType) -> dict[str, str]:
    """Map each expected column that is missing or incompatible in ``actual`` to ``MISSING_COLUMN`` or ``BAD_TYPE``."""
    errors = {}
    for field in expected:
        if field.name not in actual.names:
            errors[field.name] = MISSING_COLUMN
        elif not isinstance(actual[field.name].dataType, _compatible_types(field)):
            errors[field.name] = BAD_TYPE
    return errors


def require_columns(actual: StructType, expected: StructType) -> None:
    """Raise a SchemaError listing any expected columns that are missing or incompatible in ``actual``."""
    messages = [
        (
            f"{name} is missing"
            if error == MISSING_COLUMN
            else f"{name} has the unusable type {actual[name].dataType.simpleString()}"
        )
        for name, error in find_column_errors(actual, expected).items()
    ]
    if messages:
        raise SchemaError("; ".join(messages))

"""Conform input tables to the typed event schema, with the event time as a timestamp."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from clickweir.functions.evaluation import evaluate_once
from clickweir.functions.times import parse_timestamp, ntz_to_utc
from clickweir.schemas import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    SESSION_KEYS,
    SchemaError,
    require_columns,
)


def conform_events(
    df: DataFrame, mapping: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Select and cast the six event fields from a batch or streaming DataFrame.

    ``mapping`` gives the source column or expression for each field that ``df`` does not have under the same name. A
    missing column or an incompatible type raises a SchemaError immediately, before any row is read.
    """
    mapping = dict(mapping or {})
    if unknown := sorted(set(mapping) - set(EVENT_FIELDS)):
        raise SchemaError(f"not event fields: {', '.join(unknown)}")
    try:
        mapped = df.withColumns(
            {
                name: F.col(source) if isinstance(source, str) else source
                for name, source in mapping.items()
            }
        )
    except AnalysisException as error:
        raise SchemaError(
            f"the mapping does not fit the table: {error.getMessage()}"
        ) from error
    require_columns(mapped.schema, EVENT_SCHEMA)
    cast_columns = (
        F.col(field.name).cast(field.dataType)
        for field in EVENT_SCHEMA
        if field.name != "event_time"
    )
    return mapped.select(
        *cast_columns, _event_time_to_timestamp(mapped).alias("event_time")
    )


def parse_event_times(events: DataFrame) -> DataFrame:
    """Convert ``event_time`` to a timestamp, or null if it cannot be parsed. Other columns are unchanged."""
    return events.withColumn(
        "event_time", evaluate_once(_event_time_to_timestamp(events))
    )


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Apply ``parse_event_times`` and keep the events with a valid timestamp."""
    return parse_event_times(events).filter(F.col("event_time").isNotNull())


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to a Parquet scan."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep the events that can be ordered within a session: those with both session keys and a valid timestamp."""
    return filter_timed_events(filter_not_null(events, *SESSION_KEYS))


def filter_page_views(events: DataFrame) -> DataFrame:
    """Keep the ``page_view`` events with a non-null ``pageview_id``."""
    return filter_not_null(events, "pageview_id").filter(
        F.col("event_type") == "page_view"
    )


def _event_time_to_timestamp(events: DataFrame) -> Column:
    data_type = events.schema["event_time"].dataType
    event_time = F.col("event_time")
    if isinstance(data_type, StringType):
        return parse_timestamp(event_time)
    return (
        ntz_to_utc(event_time)
        if isinstance(data_type, TimestampNTZType)
        else event_time.cast("timestamp")
    )

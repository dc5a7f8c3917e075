"""Activity metrics and numeric helpers shared by the aggregation jobs.

Two names are easy to confuse: ``total_pageviews`` counts events of every type, while ``total_page_views`` counts
those of type ``page_view``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickweir.schemas import EVENT_SCHEMA, EVENT_TYPES


def total_name(event_type: str) -> str:
    """Return the count column name for an event type, e.g. ``total_ad_clicks`` for ``ad_click``."""
    return f"total_{event_type}s"


# Per-user running totals, in state record field order.
STATE_TOTAL_COLUMNS = (
    "total_duration",
    "total_pageviews",
    *map(total_name, EVENT_TYPES),
)
STATE_SCHEMA = StructType(
    [
        EVENT_SCHEMA["user_id"],
        *(StructField(name, LongType()) for name in STATE_TOTAL_COLUMNS),
    ]
)


def is_event_type(event_type: str) -> Column:
    """Return a null-safe exact match on the event type. A null type evaluates to false."""
    return F.col("event_type").eqNullSafe(event_type)


def count_event_type(event_type: str) -> Column:
    return F.count_if(is_event_type(event_type))


def count_each_event_type(event_types: Sequence[str] = EVENT_TYPES) -> list[Column]:
    return [
        count_event_type(event_type).alias(total_name(event_type))
        for event_type in event_types
    ]


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def round_to_long(value: Column) -> Column:
    """Round a double to a long, with ties away from zero. Return null for non-finite or out-of-range values.

    Spark's built-in ``round`` gives the same result but converts through a decimal, which is many times slower.
    """
    half_even = F.rint(value)
    rounded = F.when(
        F.abs(value - half_even) == 0.5, value + F.signum(value) / 2
    ).otherwise(half_even)
    # The cast returns null for every value outside the 64-bit range except 2^63 itself.
    return F.when(value < 2.0**63, rounded.try_cast("bigint"))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce_zero(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )

"""Data quality, skew and lateness profiling for delivered events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import coalesce_zero, sum_where
from clickweir.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    parse_timestamp,
    time_bucket_index,
    utc_date,
)
from clickweir.operators.conform import filter_not_null, filter_timed_events
from clickweir.operators.windows import WINDOW_SECONDS
from clickweir.schemas import EVENT_FIELDS, EVENT_TYPES
from clickweir.workspace import Workspace

# Thresholds reported by the delay profile, and allowed lateness values compared by the late drop profile, in seconds.
DELAY_THRESHOLDS = {
    "over_10_minutes": 10 * MINUTE,
    "over_1_hour": HOUR,
    "over_1_day": DAY,
}
LATENESS_THRESHOLDS = (10 * MINUTE, HOUR, 6 * HOUR, DAY, 3 * DAY)


def profile_columns(events: DataFrame) -> DataFrame:
    """Return the row, null, exact distinct, most frequent value and invalid counts for each event field.

    Negative durations, unknown event types and unparseable timestamps are invalid. Value counts for all fields are
    computed in one pass, so each distinct value is validated only once.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    row_count = F.col("rows")
    string_events = events.select(
        *(F.col(field).cast("string") for field in EVENT_FIELDS)
    )
    value_counts = (
        string_events.unpivot([], None, "column_name", "value")
        .groupBy(column_name, value)
        .agg(F.count("*").alias("rows"))
    )
    # A zero-count placeholder per field keeps every field in the report when the input is empty.
    placeholders = events.sparkSession.range(1).select(
        F.explode(F.lit(list(EVENT_FIELDS))).alias("column_name"),
        F.lit(0).alias("rows"),
    )
    is_invalid = (
        F.when(column_name == "session_duration", value.startswith("-"))
        .when(column_name == "event_type", ~value.isin(*EVENT_TYPES))
        .when(
            column_name == "event_time",
            value.isNotNull() & parse_timestamp(value).isNull(),
        )
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(column_name)
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_where(value.isNull(), row_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            coalesce_zero(F.max(F.when(value.isNotNull(), row_count))).alias(
                "top_count"
            ),
            sum_where(is_invalid, row_count).alias("invalid_count"),
        )
    )


def profile_delays(events: DataFrame) -> DataFrame:
    """Per landing date, count future-dated events and events over each delay threshold, and report the maximum delay.

    This shows what a lateness threshold would drop. Events without a valid timestamp have no delay and are excluded.
    """
    delay_micros = micros_between("event_time", "landed_at")
    max_delay_micros = F.max(delay_micros)
    max_delay_seconds = (
        max_delay_micros - F.pmod(max_delay_micros, MICROS_PER_SECOND)
    ) / MICROS_PER_SECOND
    return (
        filter_timed_events(events)
        .groupBy(utc_date("landed_at").alias("landed_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(delay_micros < 0).alias("early_count"),
            *(
                F.count_if(delay_micros > seconds * MICROS_PER_SECOND).alias(name)
                for name, seconds in DELAY_THRESHOLDS.items()
            ),
            max_delay_seconds.cast("bigint").alias("max_delay_seconds"),
        )
    )


def profile_late_drops(
    sightings: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """For each lateness threshold in seconds, count the timestamped sightings that the watermark would drop.

    Assuming one delivery per UTC date of ``landed_at``, a sighting is dropped if its window end trails the maximum
    event time of earlier deliveries by at least the threshold. Unlike per-row delay, this shows the impact of clock
    skew that produces future timestamps.
    """
    window_end = F.timestamp_seconds(
        (time_bucket_index("seen_at", WINDOW_SECONDS) + 1) * WINDOW_SECONDS
    )
    window_stats = Workspace(sightings.sparkSession, "lateness").store(
        filter_not_null(sightings, "seen_at")
        .groupBy(
            utc_date("landed_at").alias("landed_date"), window_end.alias("window_end")
        )
        .agg(F.count("*").alias("rows"), F.max("seen_at").alias("latest"))
    )
    prior_dates_window = Window.orderBy("landed_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_times = (
        window_stats.groupBy("landed_date")
        .agg(F.max("latest").alias("latest"))
        .select("landed_date", F.max("latest").over(prior_dates_window).alias("clock"))
    )
    is_dropped = (
        micros_between("window_end", "clock")
        >= F.col("limit_seconds") * MICROS_PER_SECOND
    )
    return (
        window_stats.join(F.broadcast(prior_max_times), "landed_date")
        .withColumn(
            "limit_seconds", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .groupBy("limit_seconds")
        .agg(
            F.sum("rows").alias("sighting_count"),
            sum_where(is_dropped, "rows").alias("dropped_count"),
        )
        .withColumn("dropped_share", F.col("dropped_count") / F.col("sighting_count"))
    )

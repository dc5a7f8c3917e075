"""Site-wide traffic subtotals and spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import coalesce_zero
from clickweir.functions.times import HOUR, utc_date
from clickweir.operators.conform import filter_timed_events
from clickweir.operators.windows import WINDOW_SECONDS, window_counts


def compute_subtotals(events: DataFrame) -> DataFrame:
    """Compute event counts, exact distinct users and total duration over a cube of UTC date and event type.

    ``grain`` distinguishes subtotal rows from rows with a null event type. Events are pre-aggregated per user, so the
    cube expands only the aggregated rows into its four grouping sets.
    """
    by_date = F.grouping("event_date") == 0
    by_type = F.grouping("event_type") == 0
    grain = (
        F.when(by_date & by_type, "date_type")
        .when(by_date, "date")
        .when(by_type, "type")
        .otherwise("all")
    )
    return (
        filter_timed_events(events)
        .groupBy(utc_date("event_time").alias("event_date"), "event_type", "user_id")
        .agg(F.count("*").alias("events"), F.sum("session_duration").alias("duration"))
        .cube("event_date", "event_type")
        .agg(
            grain.alias("grain"),
            F.sum("events").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum("duration").alias("total_duration"),
        )
        .select(
            "grain",
            "event_date",
            "event_type",
            "event_count",
            "user_count",
            "total_duration",
        )
    )


def detect_spikes(
    events: DataFrame, factor: int = 3, min_events: int = 10
) -> DataFrame:
    """Return windows where an event type has at least ``min_events`` and over ``factor`` times its prior hour's rate."""
    prior_hour_window = (
        Window.partitionBy("event_type")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-HOUR, -1)
    )
    count = F.col("total_count")
    windows_per_hour = HOUR // WINDOW_SECONDS
    return (
        window_counts(filter_timed_events(events), "event_time", "event_type")
        .withColumnRenamed("event_time", "window_start")
        .withColumn("prior_count", coalesce_zero(F.sum(count).over(prior_hour_window)))
        .filter(
            (count >= min_events)
            & (count * windows_per_hour > F.col("prior_count") * factor)
        )
    )

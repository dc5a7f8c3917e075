"""Audience metrics: active users, cohort retention and top users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.times import utc_date
from clickweir.operators.conform import filter_not_null, filter_timed_events
from clickweir.operators.ranking import top_n_per_group
from clickweir.operators.totals import user_type_counts
from clickweir.operators.windows import rolling_distinct_counts
from clickweir.schemas import EVENT_TYPES


def _get_user_active_days(events: DataFrame) -> DataFrame:
    """Return one row per non-null user and UTC date, which bounds per-user windows by the number of dates."""
    timed_events = filter_timed_events(filter_not_null(events, "user_id"))
    return timed_events.select(
        "user_id", utc_date("event_time").alias("event_date")
    ).distinct()


def count_active_users(events: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return exact counts of daily, new and trailing-window active users for each date with activity."""
    active_days = _get_user_active_days(events).select(
        "user_id", F.unix_date("event_date").alias("step")
    )
    return (
        rolling_distinct_counts(active_days, "user_id", trailing_days)
        .filter(F.col("members") > 0)
        .select(
            F.date_from_unix_date("step").alias("event_date"),
            F.col("members").alias("daily_users"),
            F.col("new_members").alias("new_users"),
            F.col("trailing_members").alias("weekly_users"),
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention, with users assigned to cohorts by their first active date."""
    return (
        _get_user_active_days(events)
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def rank_most_active_users(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top non-null users by event count for each known event type, with their share of that type."""
    counts = user_type_counts(
        filter_not_null(events, "user_id").filter(
            F.col("event_type").isin(*EVENT_TYPES)
        )
    )
    type_totals = counts.groupBy("event_type").agg(
        F.sum("event_count").alias("type_count")
    )
    return (
        top_n_per_group(
            counts, ["event_type"], [F.desc("event_count"), "user_id"], top_n
        )
        .join(F.broadcast(type_totals), "event_type")
        .withColumn("share", F.col("event_count") / F.col("type_count"))
        .select("event_type", "place", "user_id", "event_count", "share")
    )

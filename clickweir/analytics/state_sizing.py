"""Measure per-user streaming state growth and the error from counting sessions without per-session state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import sum_where
from clickweir.functions.times import utc_date
from clickweir.schemas import SESSION_KEYS


def compute_state_growth(events: DataFrame) -> DataFrame:
    """Return row and user counts per ingestion date, with cumulative key counts for each type of non-expiring state.

    A key enters state on the date it is first ingested. A single pass finds that date for every key type, and the
    running totals are then computed over one row per date.
    """
    key_type = (
        F.when(F.grouping("landed_date") == 0, "user_days")
        .when(F.grouping("event_type") == 0, "user_type_keys")
        .when(F.grouping("session_id") == 0, "user_session_keys")
        .otherwise("user_keys")
    )
    dimensions = ("landed_date", "event_type", "session_id")
    state_key_types = ("user_keys", "user_type_keys", "user_session_keys")
    is_user_day = F.col("kind") == "user_days"
    return (
        events.withColumn("landed_date", utc_date("landed_at"))
        .groupingSets(
            [["user_id"], *(["user_id", dimension] for dimension in dimensions)],
            "user_id",
            *dimensions,
        )
        .agg(
            key_type.alias("kind"),
            F.min("landed_at").alias("first_landed_at"),
            F.count("*").alias("rows"),
        )
        .groupBy(utc_date("first_landed_at").alias("landed_date"))
        .agg(
            sum_where(is_user_day, "rows").alias("input_rows"),
            F.count_if(is_user_day).alias("touched_users"),
            *(
                F.count_if(F.col("kind") == name).alias(name)
                for name in state_key_types
            ),
        )
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("landed_date"))
                for name in state_key_types
            }
        )
    )


def compute_session_overcount(events: DataFrame) -> DataFrame:
    """Compare each user's exact session count with the sum of their distinct session counts per daily batch.

    Summing requires no per-session state, but counts a session once for every batch it spans.
    """
    is_batch = F.col("is_batch")
    return (
        events.select(*SESSION_KEYS, utc_date("landed_at").alias("batch"))
        .distinct()
        .groupingSets(
            [["user_id", "batch"], list(SESSION_KEYS)], *SESSION_KEYS, "batch"
        )
        .agg(
            (F.grouping("batch") == 0).alias("is_batch"), F.count("*").alias("sessions")
        )
        .groupBy("user_id")
        .agg(
            F.count_if(is_batch).alias("active_batches"),
            sum_where(is_batch, "sessions").alias("summed_sessions"),
            F.count_if(~is_batch).alias("exact_sessions"),
        )
        .withColumn("overcount", F.col("summed_sessions") - F.col("exact_sessions"))
    )

"""Audits of the tables that streaming jobs write and depend on: state logs, snapshots, counts and the session index.

A user has at most one version per micro-batch, so after deduplication per-user windows stay small regardless of
event volume.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import STATE_TOTAL_COLUMNS, coalesce_zero
from clickweir.functions.times import utc_date
from clickweir.operators.conform import filter_not_null, parse_event_times
from clickweir.operators.windows import floor_to_window
from clickweir.schemas import SESSION_KEYS


def build_version_history(state_log: DataFrame) -> DataFrame:
    """Return each user's state versions with the superseding batch id and the deltas from the previous version."""
    user_window = Window.partitionBy("user_id").orderBy("batch_id")
    total_to_delta = {
        "total_pageviews": "added_pageviews",
        "total_duration": "added_duration",
    }
    deltas = (
        (F.col(total) - F.lag(total, default=0).over(user_window)).alias(name)
        for total, name in total_to_delta.items()
    )
    return (
        state_log.select("user_id", "batch_id", *total_to_delta)
        .distinct()
        .select(
            "user_id",
            "batch_id",
            F.lead("batch_id").over(user_window).alias("next_batch_id"),
            *total_to_delta,
            *deltas,
        )
    )


def audit_batches(state_log: DataFrame) -> DataFrame:
    """Count duplicate rows from retries, new users and users whose totals decreased in each batch of a state log."""
    user_window = Window.partitionBy("user_id").orderBy("batch_id")
    has_decreased = functools.reduce(
        operator.or_,
        (
            F.col(total) < F.lag(total).over(user_window)
            for total in STATE_TOTAL_COLUMNS
        ),
    )
    return (
        state_log.groupBy("user_id", "batch_id", *STATE_TOTAL_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "is_new": F.lag("batch_id").over(user_window).isNull(),
                "fell": has_decreased,
            }
        )
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.count("*").alias("user_count"),
            F.sum(F.col("copies") - 1).alias("extra_copies"),
            F.count_if("is_new").alias("new_users"),
            F.count_if("fell").alias("fallen_users"),
        )
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the users ``added``, ``changed`` or ``removed`` between consecutive snapshots, with their metric deltas."""
    run_date, previous_date, next_date, totals = map(
        F.col, ("run_date", "previous_date", "next_date", "totals")
    )
    # There is one row per run date, so both this unpartitioned window and the broadcast stay small.
    run_window = Window.orderBy(run_date)
    adjacent_dates = {
        "previous_date": F.lag(run_date).over(run_window),
        "next_date": F.lead(run_date).over(run_window),
    }
    run_dates = snapshots.select(run_date).distinct().withColumns(adjacent_dates)

    # Each row yields a transition from the previous run, plus a removal if the user is missing from the next run.
    user_window = Window.partitionBy("user_id").orderBy(run_date)
    incoming_transition = run_date, previous_date, "totals_before", totals
    removal_transition = "gone_on", run_date, totals, F.lit(None)
    transitions = (
        snapshots.select(
            run_date, "user_id", F.struct(*STATE_TOTAL_COLUMNS).alias("totals")
        )
        .join(F.broadcast(run_dates), "run_date")
        .withColumns(
            {
                "totals_before": F.when(
                    F.lag(run_date).over(user_window) == previous_date,
                    F.lag(totals).over(user_window),
                ),
                "gone_on": F.when(
                    ~F.lead(run_date).over(user_window).eqNullSafe(next_date), next_date
                ),
            }
        )
        .select("user_id", F.stack(F.lit(2), *incoming_transition, *removal_transition))
        .toDF("user_id", "run_date", "previous_date", "earlier", "later")
    )

    old_totals = F.col("earlier")
    new_totals = F.col("later")
    status = (
        F.when(old_totals.isNull(), "added")
        .when(new_totals.isNull(), "removed")
        .otherwise("changed")
    )
    deltas = (
        (
            coalesce_zero(new_totals[f"total_{name}"])
            - coalesce_zero(old_totals[f"total_{name}"])
        ).alias(f"added_{name}")
        for name in ("pageviews", "duration", "purchases")
    )
    changes = filter_not_null(transitions, "run_date", "previous_date").filter(
        ~old_totals.eqNullSafe(new_totals)
    )
    return changes.select(
        run_date, "user_id", previous_date, status.alias("status"), *deltas
    )


def reconcile_counts(
    stored_counts: DataFrame, sightings: DataFrame, time_column: str = "seen_at"
) -> DataFrame:
    """Return the keys whose stored window counts are ``missing``, ``extra`` or ``different`` compared with the source.

    Both inputs are unioned and aggregated together, so recounting and matching take a single shuffle.
    """
    stored_count = F.col("stored_count")
    source_count = F.col("source_count")
    source_rows = floor_to_window(sightings, time_column).select(
        F.col(time_column).alias("event_time"), "animal", F.lit(1).alias("source_count")
    )
    status = (
        F.when(stored_count.isNull(), "missing")
        .when(source_count.isNull(), "extra")
        .otherwise("different")
    )
    return (
        source_rows.unionByName(stored_counts, allowMissingColumns=True)
        .groupBy("event_time", "animal")
        .agg(
            F.max("total_count").alias("stored_count"),
            F.sum(source_count).alias("source_count"),
        )
        .filter(~stored_count.eqNullSafe(source_count))
        .select(
            "event_time", "animal", status.alias("status"), stored_count, source_count
        )
    )


def find_session_index_gaps(session_index: DataFrame, events: DataFrame) -> DataFrame:
    """Return the sessions for which the session date index and the events disagree, each with a ``status``.

    ``unlisted`` sessions have events but no indexed date, and ``unseen`` sessions have an indexed date but no events.
    ``misdated`` sessions are indexed entirely before or entirely after the UTC dates of their events. Both inputs are
    unioned and compared in a single aggregation.
    """
    observed_dates = parse_event_times(filter_not_null(events, *SESSION_KEYS)).select(
        *SESSION_KEYS,
        utc_date("event_time").alias("seen_on"),
        F.lit(True).alias("is_event"),
    )
    indexed_dates = filter_not_null(session_index, *SESSION_KEYS, "event_date").select(
        *SESSION_KEYS, "event_date"
    )
    is_disjoint = (F.col("last_listed") < F.col("first_seen")) | (
        F.col("first_listed") > F.col("last_seen")
    )
    status = F.when(F.col("first_listed").isNull(), "unlisted").when(
        F.col("event_count") == 0, "unseen"
    )
    return (
        observed_dates.unionByName(indexed_dates, allowMissingColumns=True)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count("is_event").alias("event_count"),
            F.min("seen_on").alias("first_seen"),
            F.max("seen_on").alias("last_seen"),
            F.min("event_date").alias("first_listed"),
            F.max("event_date").alias("last_listed"),
        )
        .withColumn("status", status.when(is_disjoint, "misdated"))
        .filter(F.col("status").isNotNull())
    )

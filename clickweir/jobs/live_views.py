"""Live views: reports that stay exact with late and out-of-order streaming events.

Streaming ranking, distinct counts, sessionization and outer joins require a watermark, which drops late events. A live
view avoids this by maintaining a simple streaming aggregate at the coarsest grain that supports the report and
upserting the changed rows. The report is then a batch query over that much smaller table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.measures import count_event_type, is_event_type
from clickweir.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    time_bucket_index,
)
from clickweir.operators.conform import (
    filter_not_null,
    filter_page_views,
    filter_session_events,
    filter_timed_events,
)
from clickweir.operators.joins import forward_interval_join
from clickweir.operators.ranking import top_n_per_group
from clickweir.operators.sequences import merge_intervals
from clickweir.operators.throttle import throttle
from clickweir.operators.totals import user_type_counts
from clickweir.operators.windows import (
    WINDOW,
    WINDOW_SECONDS,
    rolling_distinct_counts,
    window_counts,
)
from clickweir.schemas import SESSION_KEYS, USER_ACTION_FIELDS, sighting_schema
from clickweir.sinks.keyed_table import KeyedTable
from clickweir.sources.files import event_stream, parquet_stream
from clickweir.streaming.runner import AVAILABLE_NOW, Schedule, run_stream

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _make_event_source(*fields: str) -> Callable[..., DataFrame]:
    """Return a stream factory that reads and requires only the given event fields."""
    return functools.partial(event_stream, fields=fields)


@dataclass(frozen=True)
class LiveView:
    """A batch report backed by a streaming aggregate.

    keys: the grouping columns of ``aggregate``.
    aggregate: aggregates source rows to one row per key.
    open_source: opens the source stream, given ``(spark, source, source_format, files_per_batch)``.
    report: builds the report from the stored aggregates.
    worth_storing: filters a micro-batch's changed rows to those the report may need.
    """

    keys: Sequence[str]
    aggregate: Transform
    open_source: Callable[..., DataFrame]
    report: Transform = _identity
    worth_storing: Transform = _identity

    def refresh(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        checkpoint: str,
        *,
        source_format: str = "parquet",
        files_per_batch: int | None = 10,
        schedule: Schedule = AVAILABLE_NOW,
    ) -> DataFrame:
        """Incrementally update the table at ``output`` from the files under ``source`` and return the report."""
        updates = self.aggregate(
            self.open_source(spark, source, source_format, files_per_batch)
        )
        table = KeyedTable(spark, output, self.keys, updates.schema)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert_batch(self.worth_storing(batch_df), batch_id)

        run_stream(
            updates,
            upsert_batch,
            mode="update",
            checkpoint=checkpoint,
            schedule=schedule,
        )
        return self.report(table.read())

    def compute(self, rows: DataFrame) -> DataFrame:
        """Compute the report in batch mode, to rebuild or validate the streaming result."""
        return self.report(self.aggregate(rows))


def type_counts_per_user() -> LiveView:
    """Build a view of event counts per user and event type."""
    return LiveView(
        ["user_id", "event_type"],
        user_type_counts,
        _make_event_source("user_id", "event_type"),
    )


def counts_per_window(category: str = "event_type", window: str = WINDOW) -> LiveView:
    """Build a view of event counts per event-time window and ``category`` value."""

    def aggregate(events: DataFrame) -> DataFrame:
        return window_counts(
            filter_timed_events(events), "event_time", category, window
        )

    return LiveView(
        ["event_time", category], aggregate, _make_event_source("event_time", category)
    )


def sliding_activity(
    slide_seconds: int = WINDOW_SECONDS, slides_per_window: int = 6
) -> LiveView:
    """Build a view of event, exact distinct user and purchase counts per sliding window.

    The default is a one-hour window that slides every 10 minutes.
    """

    def aggregate(events: DataFrame) -> DataFrame:
        by_slide = filter_timed_events(events).groupBy(
            time_bucket_index("event_time", slide_seconds).alias("step"), "user_id"
        )
        return by_slide.agg(
            F.count("*").alias("event_count"),
            count_event_type("purchase").alias("purchases"),
        )

    def build_report(slide_counts: DataFrame) -> DataFrame:
        first_step = F.col("step") - (slides_per_window - 1)
        return rolling_distinct_counts(
            slide_counts, "user_id", slides_per_window, ["event_count", "purchases"]
        ).select(
            F.timestamp_seconds(first_step * slide_seconds).alias("window_start"),
            "event_count",
            F.col("trailing_members").alias("user_count"),
            "purchases",
        )

    return LiveView(
        ["step", "user_id"],
        aggregate,
        _make_event_source(*USER_ACTION_FIELDS),
        build_report,
    )


def visits(idle_seconds: int = 30 * MINUTE) -> LiveView:
    """Build a view that sessionizes each user's events into visits, splitting on gaps longer than ``idle_seconds``.

    Events are pre-aggregated into time buckets of ``idle_seconds``. A bucket cannot contain a longer gap, so its first
    and last timestamps are enough to find visit boundaries. A late event updates one bucket and may merge two visits.
    """

    def aggregate(events: DataFrame) -> DataFrame:
        return (
            filter_timed_events(filter_not_null(events, "user_id"))
            .groupBy(
                "user_id", time_bucket_index("event_time", idle_seconds).alias("block")
            )
            .agg(
                F.min("event_time").alias("visit_start"),
                F.max("event_time").alias("visit_end"),
                F.count("*").alias("event_count"),
                count_event_type("purchase").alias("purchases"),
            )
        )

    def build_report(buckets: DataFrame) -> DataFrame:
        sum_columns = ["event_count", "purchases"]
        return merge_intervals(
            buckets, ["user_id"], "visit_start", "visit_end", idle_seconds, sum_columns
        )

    return LiveView(
        ["user_id", "block"],
        aggregate,
        _make_event_source(*USER_ACTION_FIELDS),
        build_report,
    )


def click_purchase_matches(within_seconds: int = 30 * MINUTE) -> LiveView:
    """Build a view that left-joins each ad click to same-session purchases in the next ``within_seconds``."""

    def aggregate(events: DataFrame) -> DataFrame:
        return (
            filter_session_events(
                events.filter(F.col("event_type").isin("ad_click", "purchase"))
            )
            .groupBy(*SESSION_KEYS, "event_time")
            .agg(
                F.max(is_event_type("ad_click")).alias("clicked"),
                F.max(is_event_type("purchase")).alias("purchased"),
            )
        )

    def build_report(event_flags: DataFrame) -> DataFrame:
        clicks = event_flags.filter("clicked").select(
            *SESSION_KEYS, F.col("event_time").alias("click_time")
        )
        purchases = event_flags.filter("purchased").select(
            *SESSION_KEYS, F.col("event_time").alias("purchase_time")
        )
        return forward_interval_join(
            clicks,
            purchases,
            SESSION_KEYS,
            "click_time",
            "purchase_time",
            within_seconds,
        )

    return LiveView(
        [*SESSION_KEYS, "event_time"],
        aggregate,
        _make_event_source("session_id", *USER_ACTION_FIELDS),
        build_report,
    )


def billable_clicks(within_seconds: int = 10 * MINUTE) -> LiveView:
    """Build a view of each user's billable ad clicks, at least ``within_seconds`` apart, with suppressed click counts.

    A late click can change which subsequent clicks are billed, so the stream keeps a count per user and timestamp.
    """

    def aggregate(events: DataFrame) -> DataFrame:
        clicks = filter_timed_events(
            filter_not_null(events, "user_id").filter(F.col("event_type") == "ad_click")
        )
        return clicks.groupBy("user_id", "event_time").agg(F.count("*").alias("clicks"))

    def build_report(click_counts: DataFrame) -> DataFrame:
        billed_clicks = throttle(
            click_counts, ["user_id"], "event_time", within_seconds
        ).toDF("user_id", "click_time")
        return (
            forward_interval_join(
                billed_clicks,
                click_counts,
                ["user_id"],
                "click_time",
                "event_time",
                within_seconds,
            )
            .filter(
                micros_between("click_time", "event_time")
                < within_seconds * MICROS_PER_SECOND
            )
            .groupBy("user_id", "click_time")
            .agg((F.sum("clicks") - 1).alias("suppressed_clicks"))
        )

    return LiveView(
        ["user_id", "event_time"],
        aggregate,
        _make_event_source(*USER_ACTION_FIELDS),
        build_report,
    )


def trending_pages(places: int = 10) -> LiveView:
    """Build a view of the top ``places`` pages per hour by view count, breaking ties by ascending page ID.

    Counts only increase, so a page in the final top N was also in the top N of the micro-batch that last updated it.
    Storing only each batch's top N is therefore enough, and keeps the table small regardless of page cardinality.
    """

    def aggregate(events: DataFrame) -> DataFrame:
        page_views = filter_timed_events(filter_page_views(events))
        by_hour = page_views.groupBy(
            floor_time("event_time", HOUR).alias("hour_start"), "pageview_id"
        )
        return by_hour.agg(F.count("*").alias("view_count"))

    def select_top_pages(counts: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            counts, ["hour_start"], [F.desc("view_count"), "pageview_id"], places
        )
        return ranked.select("hour_start", "place", "pageview_id", "view_count")

    open_source = _make_event_source("pageview_id", "event_type", "event_time")
    return LiveView(
        ["hour_start", "pageview_id"],
        aggregate,
        open_source,
        report=select_top_pages,
        worth_storing=select_top_pages,
    )


def burst_alerts(min_events: int = 30, min_ad_clicks: int = 10) -> LiveView:
    """Build a view with one alert per user and window that reaches the event or ad click threshold.

    Alerts are updated as their counts increase.
    """

    def aggregate(events: DataFrame) -> DataFrame:
        return (
            filter_timed_events(filter_not_null(events, "user_id"))
            .groupBy(
                "user_id",
                floor_time("event_time", WINDOW_SECONDS).alias("window_start"),
            )
            .agg(
                F.count("*").alias("event_count"),
                count_event_type("ad_click").alias("ad_clicks"),
            )
            .filter(
                (F.col("event_count") >= min_events)
                | (F.col("ad_clicks") >= min_ad_clicks)
            )
        )

    return LiveView(
        ["user_id", "window_start"], aggregate, _make_event_source(*USER_ACTION_FIELDS)
    )


def estimated_sessions(sketch_bits: int = 12) -> LiveView:
    """Build a view of each user's exact event count and approximate session count, with bounded state per user.

    The estimate uses a HyperLogLog sketch with ``2 ** sketch_bits`` registers. It is nearly exact at the low session
    counts typical of most users. At higher cardinalities, the standard error is about 1.6% for the default size.
    """

    def aggregate(events: DataFrame) -> DataFrame:
        # Sketches skip null and empty values, so hash the IDs first to count each of those as a session.
        approx_sessions = F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64("session_id"), sketch_bits)
        )
        return events.groupBy("user_id").agg(
            F.count("*").alias("total_pageviews"),
            approx_sessions.alias("approx_sessions"),
        )

    return LiveView(["user_id"], aggregate, _make_event_source(*SESSION_KEYS))


def sighting_rollups(time_column: str = "seen_at") -> LiveView:
    """Build a view of hourly and daily (UTC) sightings per animal, with each period's peak window (earliest on ties)."""

    def open_source(
        spark: SparkSession,
        source: str,
        source_format: str,
        files_per_batch: int | None,
    ) -> DataFrame:
        if source_format != "parquet":
            raise ValueError("sightings are delivered as Parquet only")
        return parquet_stream(
            spark, source, sighting_schema(time_column), files_per_batch
        )

    def aggregate(sightings: DataFrame) -> DataFrame:
        return window_counts(sightings, time_column, "animal")

    def build_report(counts: DataFrame) -> DataFrame:
        periods = (
            F.struct(
                F.lit(grain).alias("grain"),
                floor_time("event_time", seconds).alias("period_start"),
            )
            for grain, seconds in (("hour", HOUR), ("day", DAY))
        )
        return (
            counts.select("*", F.inline(F.array(*periods)))
            .groupBy("grain", "period_start", "animal")
            .agg(
                F.sum("total_count").alias("total_count"),
                F.count("*").alias("active_windows"),
                F.max("total_count").alias("peak_count"),
                F.min_by(
                    "event_time", F.struct(-F.col("total_count"), "event_time")
                ).alias("peak_start"),
            )
        )

    return LiveView(["event_time", "animal"], aggregate, open_source, build_report)

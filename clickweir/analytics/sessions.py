"""Session analytics and last-click purchase attribution.

Sessions are keyed by user id and session id. Events missing either key or a valid timestamp belong to no session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import count_event_type, is_event_type
from clickweir.functions.times import DAY, MICROS_PER_SECOND, micros_between
from clickweir.operators.conform import (
    filter_not_null,
    filter_session_events,
    filter_timed_events,
)
from clickweir.operators.hot_keys import apply_with_skew_split
from clickweir.operators.sequences import (
    forward_fill,
    max_funnel_stage,
    hourly_peak_concurrency,
)
from clickweir.schemas import SESSION_KEYS

PURCHASE_FUNNEL = ("page_view", "ad_click", "form_submit", "purchase")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's start and end times, activity totals, entry and exit pages, and purchase flag.

    Timestamp ties are broken by page id.
    """
    has_page = F.col("pageview_id").isNotNull()
    page_stats = (
        filter_session_events(events)
        .groupBy(*SESSION_KEYS, "pageview_id")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("events"),
            F.sum("session_duration").alias("duration"),
            F.bool_or(is_event_type("purchase")).alias("purchased"),
        )
    )
    return page_stats.groupBy(*SESSION_KEYS).agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("events").alias("event_count"),
        F.count("pageview_id").alias("page_count"),
        F.sum("duration").alias("total_duration"),
        F.min(F.when(has_page, F.struct("first", "pageview_id")))["pageview_id"].alias(
            "entry_page"
        ),
        F.max(F.when(has_page, F.struct("last", "pageview_id")))["pageview_id"].alias(
            "exit_page"
        ),
        F.bool_or("purchased").alias("purchased"),
    )


def compute_funnel(
    events: DataFrame, stages: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the sessions that reach each funnel stage in order, with the conversion rate from the previous stage.

    Stages must be distinct event types and occur at strictly increasing times. Other events may occur between them.
    """
    if len(set(stages)) != len(stages):
        raise ValueError("the stages of a funnel must be different event types")

    def compute_max_stage(funnel_events: DataFrame, hot: bool) -> DataFrame:
        events_with_stage = filter_timed_events(funnel_events).withColumn(
            "stage", F.array_position(F.lit(list(stages)), F.col("event_type"))
        )
        return max_funnel_stage(
            events_with_stage, SESSION_KEYS, "event_time", "stage", len(stages), hot=hot
        )

    stage_counts = F.array(
        *(F.count_if(F.col("reached") > index) for index in range(len(stages)))
    )
    index, counts = F.col("index"), F.col("counts")
    return (
        apply_with_skew_split(
            filter_not_null(events, *SESSION_KEYS).filter(
                F.col("event_type").isin(*stages)
            ),
            SESSION_KEYS,
            compute_max_stage,
        )
        .agg(stage_counts.alias("counts"))
        .select(counts, F.posexplode(F.lit(list(stages))).alias("index", "event_type"))
        .select(
            (index + 1).alias("stage"),
            "event_type",
            counts[index].alias("session_count"),
            F.try_divide(counts[index], F.get(counts, index - 1)).alias("conversion"),
        )
    )


def attribute_purchases(
    events: DataFrame, lookback_seconds: int = 7 * DAY
) -> DataFrame:
    """Attribute purchases to the user's latest ad click in the lookback window, inclusive at both ends.

    Returns one row per non-null user and purchase timestamp. The click may come from any session. Ties between
    clicks with the same timestamp are broken by the smallest page id.
    """
    is_click = is_event_type("ad_click")
    click = F.col("click")
    click_page = F.min(F.when(is_click, F.col("pageview_id"))).alias("page")
    activity_by_timestamp = (
        filter_timed_events(
            filter_not_null(events, "user_id").filter(
                F.col("event_type").isin("ad_click", "purchase")
            )
        )
        .groupBy("user_id", "event_time")
        .agg(
            count_event_type("purchase").alias("purchase_rows"),
            F.when(
                F.bool_or(is_click),
                F.struct(F.col("event_time").alias("time"), click_page),
            ).alias("click"),
        )
    )
    is_within_lookback = (
        micros_between(click["time"], "event_time")
        <= lookback_seconds * MICROS_PER_SECOND
    )
    return (
        forward_fill(activity_by_timestamp, ["user_id"], "event_time", "click")
        .filter(F.col("purchase_rows") > 0)
        .select(
            "user_id",
            F.col("event_time").alias("purchase_time"),
            "purchase_rows",
            F.when(is_within_lookback, click["time"]).alias("click_time"),
            F.when(is_within_lookback, click["page"]).alias("click_page"),
        )
    )


def compute_session_concurrency(events: DataFrame) -> DataFrame:
    """Return the session start count and peak concurrency at those starts, for each UTC hour in which sessions start."""
    by_session = filter_session_events(events).groupBy(*SESSION_KEYS)
    intervals = by_session.agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end")
    )
    return hourly_peak_concurrency(intervals, "start", "end").toDF(
        "hour_start", "started_sessions", "peak_sessions"
    )

"""Forecast a day's hourly event counts per event type from historical daily seasonality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import is_event_type, coalesce_zero, sum_where
from clickweir.functions.times import DAY, HOUR, floor_time, time_bucket_index
from clickweir.ingest.landing import landed_before, utc_start_of_day
from clickweir.operators.conform import filter_timed_events
from clickweir.schemas import EVENT_TYPES
from clickweir.workspace import Workspace

HOURS_PER_DAY = 24


def forecast_day(history: DataFrame, day: dt.date) -> DataFrame:
    """Return ``(hour_start, event_type, forecast)`` for each hour of ``day`` and known type, using all earlier days.

    Each hour's traffic is its weighted median across days, so one-off spikes do not distort the seasonal profile. Days
    are weighted by traffic, capped at that of the second busiest day, which downweights days whose only events come
    from clock skew. Traffic is then split by each event type's overall share, so rare types inherit the seasonality of
    common ones. After the initial aggregation, all steps operate on one row per hour and event type.
    """
    return _forecast_from_seasonality(
        _count_hourly_events(history, day, events=F.lit(True)), day
    )


def backtest_forecast(events: DataFrame, day: dt.date) -> DataFrame:
    """Compare each hour's ``actual_count`` on ``day`` with a ``forecast`` from events that landed earlier, in one pass."""
    counts = _count_hourly_events(
        events,
        day + dt.timedelta(1),
        events=landed_before(day),
        actual_count=F.lit(True),
    )
    forecast = _forecast_from_seasonality(
        counts.filter(F.col("hour_start") < utc_start_of_day(day)), day
    )
    joined = forecast.join(counts, ["hour_start", "event_type"], "left")
    return joined.select(
        "hour_start",
        "event_type",
        coalesce_zero("actual_count").alias("actual_count"),
        "forecast",
    )


def _count_hourly_events(
    df: DataFrame, end_day: dt.date, **conditions: Column
) -> DataFrame:
    """Count the events matching each of ``conditions``, per known event type and UTC hour before ``end_day``."""
    timed_events = filter_timed_events(
        df.filter(F.col("event_type").isin(*EVENT_TYPES))
    )
    counts = (
        timed_events.filter(F.col("event_time") < utc_start_of_day(end_day))
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), "event_type")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return Workspace(df.sparkSession, "forecast").store(counts)


def _forecast_from_seasonality(counts: DataFrame, day: dt.date) -> DataFrame:
    """Forecast ``day`` from historical ``events`` counts per hour and event type."""
    hour_of_day = F.pmod(time_bucket_index("hour_start", HOUR), HOURS_PER_DAY)
    hours = range(HOURS_PER_DAY)
    daily_counts = (
        counts.filter(F.col("events") > 0)
        .groupBy(time_bucket_index("hour_start", DAY))
        .agg(
            F.sum("events").alias("total"),
            F.array(
                *(sum_where(hour_of_day == hour, "events") for hour in hours)
            ).alias("by_hour"),
            *(
                sum_where(is_event_type(event_type), "events").alias(event_type)
                for event_type in EVENT_TYPES
            ),
        )
    )
    weight = F.least(
        "total",
        daily_counts.orderBy(F.desc("total")).limit(2).agg(F.min("total")).scalar(),
    )
    shares = (
        F.try_divide(F.sum(event_type), F.sum("total")) for event_type in EVENT_TYPES
    )
    return (
        daily_counts.withColumn("weight", weight)
        .agg(
            F.array(
                *(
                    F.percentile(F.col("by_hour")[hour], 0.5, F.col("weight"))
                    for hour in hours
                )
            ).alias("rhythm"),
            F.map_from_arrays(F.lit(list(EVENT_TYPES)), F.array(*shares)).alias(
                "shares"
            ),
        )
        .select(F.posexplode("rhythm").alias("hour", "traffic"), "shares")
        .select("hour", "traffic", F.explode("shares").alias("event_type", "share"))
        .select(
            F.timestamp_seconds(
                F.unix_seconds(utc_start_of_day(day)) + F.col("hour") * HOUR
            ).alias("hour_start"),
            "event_type",
            F.coalesce(F.col("traffic") * F.col("share"), F.lit(0.0)).alias("forecast"),
        )
    )

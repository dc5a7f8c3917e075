"""Models run over the stored events. Predictive models train only on data that landed before the holdout period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.ingest.landing import landed_before, get_last_landing_date
from clickweir.models import (
    forecast,
    propensity,
    recommend,
    reviewed_robots,
    robots,
    segments,
)
from clickweir.sources.tables import read_table, web_events

HOLDOUT_DAYS = 4


def _holdout_start_date(events: DataFrame) -> dt.date:
    return get_last_landing_date(events) - dt.timedelta(HOLDOUT_DAYS - 1)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing user's predicted purchase probability and actual outcome for the four-day holdout."""
    events = web_events(spark, data_dir)
    cutoff = _holdout_start_date(events)
    scores = propensity.score_purchase_propensity(
        events.filter(landed_before(cutoff)), cutoff, HOLDOUT_DAYS
    )
    buyers = (
        events.filter(~landed_before(cutoff) & (F.col("event_type") == "purchase"))
        .groupBy("user_id")
        .count()
    )
    purchased = F.col("count").isNotNull().alias("purchased")
    return scores.join(buyers, "user_id", "left").select(
        "user_id", "past_purchases", purchased, "score"
    )


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen pages per user, excluding the four-day holdout from training."""
    events = web_events(spark, data_dir)
    return recommend.recommend_pages(
        events.filter(landed_before(_holdout_start_date(events)))
    )


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly forecast per event type on the last landing date, training on data that landed earlier."""
    events = web_events(spark, data_dir)
    return forecast.backtest_forecast(events, get_last_landing_date(events))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments by their event type distribution."""
    return segments.segment_users(web_events(spark, data_dir))


def automated_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user for crawler or ad-click bot behaviour."""
    return robots.score_users(web_events(spark, data_dir))


def reviewed_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each screened user's bot probability, training on the reviews of users outside the holdout set."""
    reviews = read_table(spark, data_dir, "user_reviews")
    training_reviews = reviews.join(reviews.filter("held_out"), "user_id", "left_anti")
    return reviewed_robots.score_by_reviews(
        read_table(spark, data_dir, "screened_events"), training_reviews
    )

"""Score each user's propensity to purchase in the next few days.

A logistic regression is trained with a cutoff one horizon before the end of the history: features come from activity
before the cutoff, and labels from purchases after it. Users are then scored on features from the full history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import sum_where, total_name
from clickweir.functions.times import utc_date
from clickweir.operators.conform import filter_not_null
from clickweir.operators.totals import activity_totals
from clickweir.schemas import EVENT_TYPES
from clickweir.workspace import Workspace

HORIZON_DAYS = 4
RECENCY_HALF_LIFE_DAYS = 3

# Pseudocount for additive smoothing of a user's event type shares, which limits the influence of a single event.
PRIOR_EVENTS_PER_TYPE = 1.0

# L2 penalty as an equivalent number of users: it stabilises fits on small samples and is negligible on large ones.
PENALTY_USERS = 10.0


def score_purchase_propensity(
    history: DataFrame, today: dt.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate each known user's probability of purchasing within ``horizon_days`` days, starting ``today``.

    Returns ``(user_id, past_purchases, score)``. ``history`` holds the events that landed before ``today``. If it does
    not provide training examples of both classes, every user gets the smoothed purchase rate of its last horizon.
    """
    workspace = Workspace(history.sparkSession, "propensity")
    events_with_age = filter_not_null(history, "user_id").withColumn(
        "age", F.datediff(F.lit(today), utc_date("landed_at"))
    )
    daily_activity, history_stats = workspace.store_measured(
        activity_totals(events_with_age, ["user_id", "age"]), days=F.max("age")
    )
    history_days = history_stats["days"] or 1

    label = F.bool_or(
        (F.col("age") <= horizon_days) & (F.col("total_purchases") > 0)
    ).cast("double")
    train_features = F.array(*_build_features(horizon_days, history_days))
    users = daily_activity.groupBy("user_id").agg(
        train_features.alias("features"),
        label.alias("label"),
        F.max("age").alias("age"),
    )
    active_before_cutoff = F.col("age") > horizon_days
    users, label_stats = workspace.store_measured(
        users.drop("user_id"),
        base_rate=(F.sum("label") + 0.5) / (F.count("*") + 1),
        examples=F.count_if(active_before_cutoff),
        buyers=F.count_if(active_before_cutoff & (F.col("label") > 0)),
    )

    score = F.lit(label_stats["base_rate"]).cast("double")
    if 0 < label_stats["buyers"] < label_stats["examples"]:
        train_examples = users.filter(active_before_cutoff).select(
            array_to_vector("features").alias("features"), "label"
        )
        model = LogisticRegression(
            regParam=PENALTY_USERS / label_stats["examples"]
        ).fit(train_examples)
        scoring_terms = zip(
            model.coefficients.toArray().tolist(), _build_features(0, history_days)
        )
        score = 1 / (
            1
            + F.exp(
                -sum(
                    (weight * feature for weight, feature in scoring_terms),
                    F.lit(model.intercept),
                )
            )
        )
    past_purchases = F.sum("total_purchases").alias("past_purchases")
    return daily_activity.groupBy("user_id").agg(
        past_purchases, F.round(score, 8).alias("score")
    )


def _build_features(days_back: int, history_days: int) -> list[Column]:
    """Build aggregate expressions that compute a user's features from daily activity as of ``days_back`` days ago.

    Counts are normalised per observed day, so features are comparable between scoring and the shorter training window.
    """
    age = F.col("age") - days_back
    is_observed = age > 0
    observed_days = max(history_days - days_back, 1)
    event_count = sum_where(is_observed, "total_pageviews")
    total_prior_events = PRIOR_EVENTS_PER_TYPE * len(EVENT_TYPES)
    type_shares = (
        (sum_where(is_observed, total_name(event_type)) + PRIOR_EVENTS_PER_TYPE)
        / (event_count + total_prior_events)
        for event_type in EVENT_TYPES
    )
    return [
        F.log1p(event_count / observed_days),
        F.count_if(is_observed) / observed_days,
        sum_where(is_observed, F.pow(0.5, age / RECENCY_HALF_LIFE_DAYS)),
        F.log1p(sum_where(is_observed, "total_purchases") / observed_days),
        *map(F.log, type_shares),
    ]

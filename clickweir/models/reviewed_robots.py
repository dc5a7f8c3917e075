"""Supervised robot detection, trained on manually reviewed users. It catches robots that event rate alone misses."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import is_event_type
from clickweir.functions.times import HOUR, MINUTE, time_bucket_index
from clickweir.operators.conform import filter_not_null, parse_event_times
from clickweir.schemas import EVENT_TYPES
from clickweir.workspace import Workspace

TREES, TREE_DEPTH, USERS_PER_LEAF = 40, 6, 3
NIGHT_HOURS = 6


def score_by_reviews(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, event_count, score)`` per known user, scoring the probability of being labelled automated.

    ``reviews`` has ``user_id`` and ``automated``. Users are labelled by majority vote; ties are left out of training.
    Unless both classes are present, every user gets the share of robots among the labels, or 0.5 if there are none.
    """
    mean_votes = reviews.groupBy("user_id").agg(
        F.avg(F.col("automated").cast("double")).alias("opinion")
    )
    labels = mean_votes.filter(F.col("opinion") != 0.5).select(
        "user_id", F.round("opinion").alias("label")
    )
    workspace = Workspace(events.sparkSession, "reviewed-robots")
    users, metrics = workspace.store_measured(
        _build_behaviour_features(events).join(labels, "user_id", "left"),
        share=F.avg("label"),
    )
    if metrics["share"] in (None, 0, 1):
        return users.select(
            "user_id",
            "event_count",
            F.coalesce(F.lit(metrics["share"]), F.lit(0.5)).alias("score"),
        )
    users = users.withColumn("features", array_to_vector(F.col("traits")))
    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, minInstancesPerNode=USERS_PER_LEAF, seed=0
    )
    # Save and reload the model: a freshly fitted one references its session, so it cannot be serialised for tasks.
    classifier.fit(filter_not_null(users, "label")).save(workspace.path("forest"))
    predictions = RandomForestClassificationModel.load(
        workspace.path("forest")
    ).transform(users)
    return predictions.select(
        "user_id",
        "event_count",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )


def _build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build each user's feature array (``traits``), with -1 for missing values.

    All features are fixed-size aggregates, so a heavy user needs no extra state.
    """
    duration = F.col("session_duration")
    event_count = F.count("*")
    log_duration = F.when(duration >= 0, F.log1p(duration))
    features = [
        F.log(event_count),
        F.avg(log_duration),
        F.stddev(log_duration),
        F.approx_count_distinct("pageview_id") / event_count,
        F.try_divide(
            F.count("event_time"),
            F.approx_count_distinct(time_bucket_index("event_time", MINUTE)),
        ),
        F.avg(
            (F.pmod(time_bucket_index("event_time", HOUR), 24) < NIGHT_HOURS).cast(
                "double"
            )
        ),
        *(
            F.avg(is_event_type(event_type).cast("double"))
            for event_type in EVENT_TYPES
        ),
    ]
    imputed_features = F.array(
        *(F.coalesce(feature, F.lit(-1.0)) for feature in features)
    )
    by_user = parse_event_times(filter_not_null(events, "user_id")).groupBy("user_id")
    return by_user.agg(
        event_count.alias("event_count"), imputed_features.alias("traits")
    )

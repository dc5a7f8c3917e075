"""Behaviour segments, learned by k-means from each user's mix of event types."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import count_event_type
from clickweir.operators.conform import filter_not_null
from clickweir.schemas import EVENT_TYPES
from clickweir.workspace import Workspace

NUM_SEGMENTS = 5

# K-means finds only a local optimum, so it is started from each of these seeds and the best fit is kept.
SEEDS = (1, 2, 3)


def segment_users(events: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Each known user's ``segment``, and the ``distance`` from their mix to the mean mix of that segment's users.

    A mix is the known types' shares of the user's events of those types. Equal mixes share a segment.
    """
    workspace = Workspace(events.sparkSession, "segments")
    shares = (
        (count_event_type(name) / F.count("*")).alias(name) for name in EVENT_TYPES
    )
    typed = filter_not_null(events, "user_id").filter(
        F.col("event_type").isin(*EVENT_TYPES)
    )
    users = workspace.store(
        typed.groupBy("user_id").agg(F.count("*").alias("event_count"), *shares)
    )

    distances = F.array(
        *(
            _squared_distance(map(F.lit, centre))
            for centre in _fit_centroids(users, segments, workspace)
        )
    )
    distances = distances.cast("array<double>")
    assigned = users.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
    one_row_per_segment = assigned.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in EVENT_TYPES)
    )
    distance = F.sqrt(_squared_distance(F.col(f"mean_{name}") for name in EVENT_TYPES))
    return assigned.join(F.broadcast(one_row_per_segment), "segment").select(
        "user_id", "event_count", "segment", distance.alias("distance")
    )


def _fit_centroids(
    users: DataFrame, segments: int, workspace: Workspace
) -> list[tuple[float, ...]]:
    """At most ``segments`` centres, fitted to the distinct mixes weighted by their users, of which there are few."""
    mixes = (
        users.groupBy(*EVENT_TYPES)
        .agg(F.count("*").alias("users"))
        .sortWithinPartitions(*EVENT_TYPES)
    )
    mixes, counted = workspace.store_measured(mixes, mixes=F.count("*"))
    if counted["mixes"] <= segments:
        return sorted(
            map(tuple, mixes.select(*EVENT_TYPES).take(segments)), reverse=True
        )

    points = mixes.select(
        array_to_vector(F.array(*EVENT_TYPES)).alias("features"), "users"
    )
    starts = [
        KMeans(
            k=segments,
            weightCol="users",
            seed=seed,
            initSteps=segments,
            maxIter=100,
            tol=1e-3,
        )
        for seed in SEEDS
    ]
    # A fit is a long series of short jobs, so the starts run side by side.
    with ThreadPoolExecutor(len(starts)) as pool:
        fits = list(
            pool.map(
                inheritable_thread_target(users.sparkSession)(
                    lambda start: start.fit(points)
                ),
                starts,
            )
        )
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return sorted(
        (tuple(centre.tolist()) for centre in best.clusterCenters()), reverse=True
    )


def _squared_distance(point: Iterable[Column]) -> Column:
    gaps = [F.col(name) - coordinate for name, coordinate in zip(EVENT_TYPES, point)]
    return sum((gap * gap for gap in gaps), F.lit(0.0))

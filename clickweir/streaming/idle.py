"""Aggregates that are emitted and evicted from state after a per-key idle timeout in processing time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_until_idle(
    stream_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    idle_seconds: float,
) -> DataFrame:
    """Return an append-mode stream with one row per key and closed session.

    A session closes when no row for the key has been processed for ``idle_seconds``; a later row starts a new session
    with empty state. Each row contains the keys, ``agg_exprs`` over the session, ``active_since`` and ``expired_at``.

    This uses session windows over the micro-batch timestamp, so rows are partially aggregated before the shuffle and
    Spark evicts the state. One heartbeat row per micro-batch advances the watermark while the source is idle.
    """
    heartbeat_df = (
        stream_df.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    session_window = F.session_window(
        "_processed_at", f"{int(idle_seconds * 1000)} milliseconds"
    )
    return (
        stream_df.withColumn("_is_tick", F.lit(False))
        .unionByName(
            heartbeat_df.select(F.lit(True).alias("_is_tick")), allowMissingColumns=True
        )
        .withColumn("_processed_at", F.current_timestamp())
        .withWatermark("_processed_at", "0 seconds")
        .groupBy(*keys, "_is_tick", session_window)
        # Filter heartbeats on an aggregate, since a filter on the grouping key would be pushed below the watermark.
        .agg(*agg_exprs, F.max("_is_tick").alias("_of_ticks"))
        .filter(~F.col("_of_ticks"))
        .withColumns(
            {
                "active_since": F.col("session_window.start"),
                "expired_at": F.col("session_window.end"),
            }
        )
        .drop("_is_tick", "_of_ticks", "session_window")
    )

"""Null-safe joins and time range joins, which Spark's plain equi-join does not cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    time_bucket_index,
)
from clickweir.workspace import Workspace

# A range join bucket with more left rows than this is salted, and its right rows are replicated for each salt value.
ROWS_PER_SALT_BUCKET = 5_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    joined = left.join(
        right.withColumnsRenamed(aliases),
        [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys],
        how,
    )
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def forward_interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    seconds: int,
) -> DataFrame:
    """Left-join on ``keys`` where ``right_time`` is between ``left_time`` and ``seconds`` later, inclusive.

    Timestamps are bucketed by that interval and the bucket is added to the join key, with each right row replicated
    to its own bucket and the previous one. This spreads a hot key across buckets and avoids comparing rows that are
    far apart in time. Skewed buckets are also salted.
    """
    bucket_keys = [*keys, "_block"]
    right_bucket = time_bucket_index(right_time, seconds)
    right_df = right.withColumn(
        "_block", F.explode(F.array(right_bucket, right_bucket - 1))
    )
    left_df = left.withColumn("_block", time_bucket_index(left_time, seconds))
    salt_counts = left_df.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT_BUCKET).alias("_lanes")
    )
    # Materialize so that Spark knows the table's size and broadcasts it only if it is small.
    skewed = Workspace(left.sparkSession, "crowded-blocks").store(
        salt_counts.filter(F.col("_lanes") > 1)
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    left_df = left_df.join(skewed, bucket_keys, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    right_df = right_df.join(skewed, bucket_keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    keys_match = [
        F.col(f"asking.{key}") == F.col(f"offered.{key}")
        for key in (*bucket_keys, "_lane")
    ]
    in_range = micros_between(left_time, right_time).between(
        0, seconds * MICROS_PER_SECOND
    )
    return (
        left_df.alias("asking")
        .join(right_df.alias("offered"), [*keys_match, in_range], "left")
        .select(
            *(f"asking.{name}" for name in left.columns),
            *(f"offered.{name}" for name in right.columns if name not in keys),
        )
    )

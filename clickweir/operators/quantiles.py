"""Exact medians of integers, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import coalesce_zero

# Values are bucketed by all but their lowest 16 bits. A bucket holds at most 65,536 distinct values, and 32-bit values
# fall into at most that many buckets.
BUCKET_BITS = 16


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Return the ``median`` of each non-null key that has values, averaging the middle two for an even count.

    Equal values are pre-aggregated before the shuffle. Per-bucket counts then identify the buckets that contain the
    middle ranks, and only those are sorted.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
        # A non-nullable bucket avoids an inferred filter on one side of the join below, so both reuse this aggregate.
        .withColumn("band", F.shiftright(coalesce_zero(value_col), bucket_bits))
    )
    key_window = Window.partitionBy(*keys)
    total = F.sum("rows").over(key_window)
    median_buckets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "below": F.sum("rows").over(key_window.orderBy("band")) - F.col("rows"),
                "lower_rank": F.shiftright(total + 1, 1),
                "upper_rank": F.shiftright(total, 1) + 1,
            }
        )
        .filter(_contains_rank("lower_rank") | _contains_rank("upper_rank"))
        .drop("rows")
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    lower, upper = (
        F.max(F.when(_contains_rank(rank), F.col(value_col).cast("double")))
        for rank in ("lower_rank", "upper_rank")
    )
    return (
        value_counts.join(median_buckets, [*keys, "band"])
        .withColumn(
            "below", F.col("below") + F.sum("rows").over(bucket_window) - F.col("rows")
        )
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )


def _contains_rank(rank_col: str) -> Column:
    """Check whether the 1-based rank in ``rank_col`` is in this row's range, ``below + 1`` to ``below + rows``."""
    return (F.col(rank_col) - F.col("below")).between(1, F.col("rows"))

"""Select the latest or top-ranked rows of each group without shuffling whole groups to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.workspace import Workspace


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Rows sharing a key and version must be identical."""
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    latest_values = (F.max_by(name, version_col).alias(name) for name in value_cols)
    return df.groupBy(*keys).agg(F.max(version_col).alias(version_col), *latest_values)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark optimizes this pattern into a group limit on both sides of the shuffle, so each task emits at most ``n``
    rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def with_global_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Add a 0-based row index in the given order, using a distributed sort rather than an unpartitioned window."""
    # The sort's partition bounds come from sampling, so materialize the result before anything relies on them.
    sorted_df = workspace.store(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_index = F.sum("_rows").over(Window.orderBy("_part")) - 1
    offsets = partition_stats.select(
        "_part", (last_index - F.col("_last_id")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(index_col)
    )

"""Skew handling that spreads hot keys, such as a crawler's session or the home page, across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with at least HOT_KEY_ROWS rows is hot. A filter or broadcast holds at most MAX_HOT_KEYS; see fallbacks below.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 5_000


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``transform(df, hot)`` separately to the rows of regular keys and hot keys, and union the results.

    A regular key can be processed in one task after a single shuffle, while a hot key needs a more expensive plan.
    Detecting hot keys reads only the key columns and shuffles one count per key. If there are none, the hot-key plan
    is not built. If there are more than ``MAX_HOT_KEYS``, it is used for all rows.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key_hash")).agg(F.count("*").alias("rows"))
    hot_keys = (
        key_counts.filter(F.col("rows") >= hot_key_rows)
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_KEYS + 1)
    )
    if not 0 < len(hot_keys) <= MAX_HOT_KEYS:
        return transform(df, bool(hot_keys))
    is_hot = key_hash.isin([key.key_hash for key in hot_keys])
    return transform(df.filter(~is_hot), False).unionByName(
        transform(df.filter(is_hot), True)
    )


def with_key_total(
    df: DataFrame, keys: Sequence[str], output_col: str, agg_expr: Column, *, hot: bool
) -> DataFrame:
    """Add an aggregate over non-null ``keys`` as ``output_col``, for use in an ``apply_with_skew_split`` transform."""
    if not hot:
        return df.withColumn(output_col, agg_expr.over(Window.partitionBy(*keys)))
    return with_group_totals(df, keys, agg_expr.alias(output_col), size="_rows").drop(
        "_rows"
    )


def skew_aware_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    demand: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key, without shuffling all of a hot key's rows to one task.

    The ``demand`` column of ``lookup`` estimates how many rows of ``df`` have that key. Rows of the hottest keys get
    their values from a size-limited broadcast and are then salted by a hash of their content, so duplicate rows
    should be merged beforehand. All other rows use a shuffle join, where adaptive query execution splits any
    oversized partitions.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    value_struct = F.struct(*value_cols)
    hot_lookup = (
        lookup.filter(F.col(demand) >= hot_key_rows)
        .orderBy(F.desc(demand), *keys)
        .limit(MAX_HOT_KEYS)
    )
    # The lookup's salt is always 0, but a literal would be optimized out of the shuffle key.
    regular_lookup = lookup.select(
        *keys, F.least(demand, F.lit(0)).alias("_salt"), value_struct.alias("_ordinary")
    )
    return (
        df.join(
            F.broadcast(hot_lookup.select(*keys, value_struct.alias("_hot"))),
            list(keys),
            "left",
        )
        .withColumn(
            "_salt",
            F.when(F.col("_hot").isNull(), 0).otherwise(F.xxhash64(*df.columns)),
        )
        .join(regular_lookup, [*keys, "_salt"], "left")
        .select(
            *df.columns,
            *(
                F.coalesce(f"_hot.{name}", f"_ordinary.{name}").alias(name)
                for name in value_cols
            ),
        )
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, size: str = "group_size"
) -> DataFrame:
    """Add each group's row count as ``size``, plus ``agg_exprs``. Acts as a skew-safe window over non-null ``keys``."""
    return skew_aware_lookup_join(
        df,
        df.groupBy(*keys).agg(F.count("*").alias(size), *agg_exprs),
        keys,
        demand=size,
    )

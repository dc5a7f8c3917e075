"""Greedily select each key's timestamps at least a given interval apart. Each selection depends on the previous one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import MICROS_PER_SECOND
from clickweir.operators.hot_keys import HOT_KEY_ROWS, apply_with_skew_split
from clickweir.operators.sequences import forward_fill
from clickweir.workspace import Workspace


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Keep each key's first timestamp, then each next one that is at least ``seconds`` after the last one kept.

    Returns ``(*keys, time_col)``. Keys and timestamps must be non-null, and timestamps must be unique per key.
    """
    pause = seconds * MICROS_PER_SECOND

    def apply_throttle(subset_df: DataFrame, hot: bool) -> DataFrame:
        return (_throttle_by_pointer_doubling if hot else _throttle_single_pass)(
            subset_df, list(keys), pause
        )

    throttled = apply_with_skew_split(
        df.select(*keys, F.unix_micros(time_col).alias("at")),
        keys,
        apply_throttle,
        hot_key_rows,
    )
    return throttled.select(*keys, F.timestamp_micros("at").alias(time_col))


def _throttle_single_pass(times: DataFrame, keys: list[str], pause: int) -> DataFrame:
    def append_if_eligible(acc: Column, ts: Column) -> Column:
        return F.when(ts < F.try_element_at(acc, F.lit(-1)) + pause, acc).otherwise(
            F.array_append(acc, ts)
        )

    selected = F.aggregate(
        F.sort_array(F.collect_list("at")),
        F.array().cast("array<bigint>"),
        append_if_eligible,
    )
    return (
        times.groupBy(*keys)
        .agg(selected.alias("picks"))
        .select(*keys, F.explode("picks").alias("at"))
    )


def _throttle_by_pointer_doubling(
    times: DataFrame, keys: list[str], pause: int
) -> DataFrame:
    """Throttle without sending a whole key to one task. Each round doubles the selected rows and pointer distance."""
    workspace = Workspace(times.sparkSession, "throttle")
    selected = workspace.store(times.groupBy(*keys).agg(F.min("at").alias("at")))
    pointers = workspace.store(_next_eligible_times(times, keys, pause))
    while not pointers.isEmpty():
        stale_tables = selected, pointers
        selected = workspace.store(
            selected.union(selected.join(pointers, [*keys, "at"]).select(*keys, "to"))
        )
        two_hop = pointers.withColumnRenamed("to", "via").join(
            pointers.withColumnRenamed("at", "via"), [*keys, "via"]
        )
        pointers = workspace.store(two_hop.drop("via"))
        for table in stale_tables:
            workspace.release(table)
    return selected


def _next_eligible_times(times: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Return ``(*keys, at, to)``, mapping each timestamp to the key's first timestamp at least ``pause`` later."""
    ts = F.col("at")
    event_and_due = F.stack(
        F.lit(2),
        ts,
        ts,
        F.lit(False),
        ts + pause,
        F.lit(None).cast("bigint"),
        F.lit(True),
    )
    # Negating time turns the forward fill into a backward fill, which finds the first timestamp at or after a marker.
    markers = (
        times.select(*keys, event_and_due.alias("mark", "to", "is_due"))
        .groupBy(*keys, F.timestamp_micros(-F.col("mark")).alias("mirrored"))
        .agg(F.max("to").alias("to"), F.max("is_due").alias("is_due"))
    )
    filled = forward_fill(markers, keys, "mirrored", "to").filter(
        F.col("is_due") & F.col("to").isNotNull()
    )
    return filled.select(*keys, (-F.unix_micros("mirrored") - pause).alias("at"), "to")

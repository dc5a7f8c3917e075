"""Operators that process each key's rows in time order.

A window partitioned only by key would send a crawler's session, or a shared guest account, to a single task. These
operators split each key's timeline into short slices, do the row-level work within each slice, and combine only a
few rows per slice at the key level. Oversized slices are split recursively. A task's row count for one key is
therefore bounded by the size or number of slices, not by the key's share of the data. Slicing never affects the
result.

Slicing costs extra shuffles. Pass ``hot=False`` to skip it for keys that ``apply_with_skew_split`` finds are not hot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickweir.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
)

SLICE_SECONDS = 5 * MINUTE

# A slice with more than MAX_SLICE_ROWS rows for one key is split into SUBSLICES_PER_SPLIT shorter slices.
MAX_SLICE_ROWS = 5_000_000
SUBSLICES_PER_SPLIT = 256


def _slice_start(
    df: DataFrame, keys: Sequence[str], time_col: str, slice_seconds: int
) -> Column:
    """Return each row's slice start in epoch microseconds. Only the starts of oversized slices are collected."""
    micros = F.unix_micros(time_col)
    length = slice_seconds * MICROS_PER_SECOND
    start = micros - F.pmod(micros, length)
    while length > 1:
        slice_counts = df.groupBy(*keys, start.alias("_slice")).agg(
            F.count("*").alias("_rows")
        )
        oversized = (
            slice_counts.filter(F.col("_rows") > MAX_SLICE_ROWS)
            .select("_slice")
            .collect()
        )
        if not oversized:
            break
        length = math.ceil(length / SUBSLICES_PER_SPLIT)
        start = F.when(
            start.isin({ts for (ts,) in oversized}), micros - (micros - start) % length
        ).otherwise(start)
    return start


def collapse_consecutive_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    num_lags: int = 1,
    slice_seconds: int = SLICE_SECONDS,
    *,
    hot: bool = True,
) -> DataFrame:
    """Return one row per run of equal non-null values within a key, with rows ordered by time and then value.

    Each row has the run's first ``time_col``, the preceding runs' values in ``previous_1`` to ``previous_<num_lags>``,
    and ``is_last``. Duplicate input rows do not affect the result.
    """
    df = df.select(*keys, time_col, value_col)
    if hot:
        # Deduplicate first, since identical rows would all fall into the same slice.
        return _collapse_duplicates_by_slice(
            df.distinct(), keys, time_col, value_col, num_lags, slice_seconds
        )
    key_window = Window.partitionBy(*keys).orderBy(time_col, value_col)
    lag_cols = (
        F.lag(value_col, lag).over(key_window).alias(f"previous_{lag}")
        for lag in range(1, num_lags + 1)
    )
    return (
        df.withColumn(
            "_repeat", F.col(value_col).eqNullSafe(F.lag(value_col).over(key_window))
        )
        .filter(~F.col("_repeat"))
        .select(
            *keys,
            time_col,
            value_col,
            *lag_cols,
            F.lead(value_col).over(key_window).isNull().alias("is_last"),
        )
    )


def _collapse_duplicates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    num_lags: int,
    slice_seconds: int,
) -> DataFrame:
    current = F.col(value_col)
    position = F.col("_position")
    lags = range(1, num_lags + 1)

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col, value_col)
    runs = (
        df.withColumn("_slice", _slice_start(df, keys, time_col, slice_seconds))
        .withColumn("_repeat", current.eqNullSafe(F.lag(current).over(slice_window)))
        .filter(~F.col("_repeat"))
        .withColumns(
            {
                "_position": F.row_number().over(slice_window),
                "_near_end": F.lead(current, num_lags).over(slice_window).isNull(),
                **{
                    f"_local_{lag}": F.lag(current, lag).over(slice_window)
                    for lag in lags
                },
            }
        )
    )

    # Only runs at a slice boundary can depend on or affect another slice. They get a null ``_inner_slice``, which
    # puts them in one window partition per key. Interior runs stay partitioned by slice and keep their local lags.
    at_start = position <= num_lags
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(
        time_col, value_col
    )
    lag_cols = (
        F.when(at_start, F.lag(current, lag).over(boundary_window))
        .otherwise(F.col(f"_local_{lag}"))
        .alias(f"previous_{lag}")
        for lag in lags
    )
    is_last = (
        F.col("_inner_slice").isNull() & F.lead(current).over(boundary_window).isNull()
    )
    return (
        runs.withColumn(
            "_inner_slice", F.when(~at_start & ~F.col("_near_end"), F.col("_slice"))
        )
        .withColumn(
            "_repeat",
            (position == 1) & current.eqNullSafe(F.lag(current).over(boundary_window)),
        )
        .filter(~F.col("_repeat"))
        .select(*keys, time_col, value_col, *lag_cols, is_last.alias("is_last"))
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the key's last non-null value. Times must be non-null and unique per key."""
    sliced = df.withColumn("_slice", _slice_start(df, keys, time_col, slice_seconds))
    last_non_null = F.last(value_col, ignorenulls=True)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Selecting the whole row makes both uses of ``df`` need the same columns, so they share one scan and shuffle.
    last_valid_row = F.max_by(
        F.struct(*df.drop(*keys).columns),
        F.when(F.col(value_col).isNotNull(), F.col(time_col)),
    )
    seed_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(last_valid_row[value_col].alias(value_col))
        .withColumn(value_col, last_non_null.over(preceding_window))
        .filter(F.col(value_col).isNotNull())
    )
    # Seed each slice with the value carried over from earlier slices. Seed rows have a null time, so they sort first.
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(value_col, last_non_null.over(slice_window))
        .filter(F.col(time_col).isNotNull())
        .drop("_slice")
    )


def max_funnel_stage(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    stage_col: str,
    num_stages: int,
    slice_seconds: int = SLICE_SECONDS,
    *,
    hot: bool = True,
) -> DataFrame:
    """Return ``reached`` per key: the largest n such that stages 1 to n occur at strictly increasing times.

    Each slice is reduced to a small transition table that maps every possible entry stage to an exit stage. The
    tables are then applied in slice order to get the final stage.
    """
    if not hot:
        return _compute_stage_transitions(
            df, keys, time_col, stage_col, num_stages, [0]
        ).select(*keys, F.col("exits")[0].alias("reached"))
    # Within a slice, the first stage needs only its earliest row and the last stage only its latest.
    is_last = F.col(stage_col) == num_stages
    is_middle = F.col(stage_col).between(2, num_stages - 1)
    candidates = df.groupBy(
        *keys,
        _slice_start(df, keys, time_col, slice_seconds).alias("_slice"),
        stage_col,
        F.when(is_middle, F.col(time_col)),
    ).agg(F.when(is_last, F.max(time_col)).otherwise(F.min(time_col)).alias(time_col))
    transitions = _compute_stage_transitions(
        candidates,
        [*keys, "_slice"],
        time_col,
        stage_col,
        num_stages,
        range(num_stages + 1),
    )
    timeline = F.sort_array(F.collect_list(F.struct("_slice", "exits")))
    final_stage = F.aggregate(
        timeline, F.lit(0), lambda stage, transition: transition["exits"][stage]
    )
    return transitions.groupBy(*keys).agg(final_stage.alias("reached"))


def _compute_stage_transitions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    stage_col: str,
    num_stages: int,
    entry_stages: Sequence[int],
) -> DataFrame:
    """Return ``exits`` per key: an array with the stage reached from each of ``entry_stages``."""

    def first_reached_at(entry: int, offset: int) -> Column:
        """Return the earliest time at which a key starting at stage ``entry`` reaches stage ``entry + offset``."""
        is_match = F.col(stage_col) == entry + offset
        if offset > 1:
            is_match &= F.col(time_col) > F.col(f"_passed_{entry}_{offset - 1}")
        return F.min(F.when(is_match, F.col(time_col))).over(Window.partitionBy(*keys))

    def get_exit_stage(entry: int) -> Column:
        reached = (
            F.col(f"_passed_{entry}_{offset}").isNotNull()
            for offset in range(1, num_stages - entry + 1)
        )
        return F.max(sum((flag.cast("int") for flag in reached), F.lit(entry)))

    events = df.select(*keys, stage_col, time_col)
    for offset in range(1, num_stages + 1):
        pending = (entry for entry in entry_stages if entry + offset <= num_stages)
        events = events.withColumns(
            {
                f"_passed_{entry}_{offset}": first_reached_at(entry, offset)
                for entry in pending
            }
        )
    return events.groupBy(*keys).agg(
        F.array(*map(get_exit_stage, entry_stages)).alias("exits")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's non-overlapping intervals wherever the gap between two is at most ``gap_seconds``."""
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    exceeds_gap = (
        micros_between(F.lag(end_col).over(key_window), start_col)
        > gap_seconds * MICROS_PER_SECOND
    )
    return (
        intervals.withColumn("_long_pause", exceeds_gap)
        .withColumn("_pauses", F.count_if("_long_pause").over(key_window))
        .groupBy(*keys, "_pauses")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_pauses")
    )


def hourly_peak_concurrency(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return, per ``hour_start``, how many intervals ``started`` and the ``peak`` concurrency at any of those starts.

    Intervals include both endpoints, and hours with no starts are omitted. The running count of open intervals is
    computed hierarchically: within each minute, then across the minutes of each hour, then across hours.
    """
    opens, closes = F.col("opens"), F.col("closes")
    endpoints = F.array(
        F.struct(
            F.col(start_col).alias("time"),
            F.lit(1).alias("opens"),
            F.lit(0).alias("closes"),
        ),
        F.struct(
            F.col(end_col).alias("time"),
            F.lit(0).alias("opens"),
            F.lit(1).alias("closes"),
        ),
    )
    # Summarize each period by its start count, its net change, and its peak relative to its initial concurrency.
    period_stats = (
        intervals.select(F.inline(endpoints))
        .groupBy("time")
        .agg(F.sum(opens).alias("started"), F.sum(opens - closes).alias("change"))
        .withColumn("peak", F.when(F.col("started") > 0, F.col("started")))
    )

    def adjust_peak(window: WindowSpec) -> Column:
        return F.col("peak") + F.sum("change").over(window) - F.col("change")

    for seconds in (MINUTE, HOUR):
        period_stats = (
            period_stats.withColumn("period", floor_time("time", seconds))
            .withColumn(
                "peak", adjust_peak(Window.partitionBy("period").orderBy("time"))
            )
            .groupBy("period")
            .agg(
                F.sum("started").alias("started"),
                F.sum("change").alias("change"),
                F.max("peak").alias("peak"),
            )
            .withColumnRenamed("period", "time")
        )
    hourly_stats = period_stats.withColumn("peak", adjust_peak(Window.orderBy("time")))
    return hourly_stats.filter(F.col("started") > 0).select(
        F.col("time").alias("hour_start"), "started", "peak"
    )

"""Event-time windows, aligned to the epoch, with an inclusive start and an exclusive end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import sum_where
from clickweir.functions.times import DAY, MINUTE

# Default window duration, as a Spark interval string and in seconds.
WINDOW = "10 minutes"
WINDOW_SECONDS = 10 * MINUTE

# Timestamps in a watermarked stream's state are shifted forward by 2,000 years, rounded up to whole windows.
WATERMARK_SHIFT_DAYS = 730_485
_SENTINEL_TIMESTAMP = f"timestamp_seconds({-WATERMARK_SHIFT_DAYS * DAY})"


def floor_to_window(
    df: DataFrame, time_col: str = "event_time", duration: str = WINDOW
) -> DataFrame:
    """Replace ``time_col`` with the start of its window. Rows with a null timestamp have no window and are dropped."""
    return df.withColumn(time_col, F.window(time_col, duration).start)


def window_counts(
    df: DataFrame,
    time_col: str,
    category_col: str,
    duration: str = WINDOW,
    lateness: str | None = None,
) -> DataFrame:
    """Count rows per window and category in a batch or stream, returning ``(event_time, <category_col>, total_count)``.

    A stream accepts arbitrarily late rows unless ``lateness`` sets a watermark delay. In that case a window closes
    and its state is evicted once the watermark passes its end; rows that arrive for it afterwards are not counted.
    """
    start = F.col("window.start")
    if lateness is not None:
        # Spark's watermark starts at 1970 and would close all earlier windows at once, so shift timestamps forward.
        shift = (
            -df.sparkSession.range(1)
            .select(
                F.unix_micros(F.window(F.expr(_SENTINEL_TIMESTAMP), duration).start)
            )
            .first()[0]
        )
        df = df.withColumn(
            time_col, F.timestamp_micros(F.unix_micros(time_col) + shift)
        ).withWatermark(time_col, lateness)
        start = F.timestamp_micros(F.unix_micros(start) - shift)
    counts = df.groupBy(F.window(time_col, duration).alias("window"), category_col).agg(
        F.count("*").alias("total_count")
    )
    return counts.select(start.alias("event_time"), category_col, "total_count")


def rolling_distinct_counts(
    df: DataFrame, member_col: str, window_size: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact distinct counts over a sliding window of ``window_size`` steps, without replicating members.

    ``df`` has one row per ``member_col`` and integer ``step``. Each window counts a member at its first step within
    that window, which depends only on the gap to the member's previous step. Members are therefore pre-aggregated
    by step and gap, and only those few counts are exploded across windows.

    The result has a row for every step that ends a non-empty window: ``members`` present at that step, how many of
    them are ``new_members``, ``trailing_members`` over the window, and the window's total for each of ``sum_cols``.
    Null members contribute only to the sums.
    """
    step = F.col("step")
    gap = F.col("gap")
    offset = F.col("ahead")
    steps_since_previous = step - F.lag(step).over(
        Window.partitionBy(member_col).orderBy(step)
    )
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    return (
        df.withColumn("gap", steps_since_previous)
        .groupBy(
            step, F.when(gap > window_size, window_size).otherwise(gap).alias("gap")
        )
        .agg(F.count(member_col).alias("members"), *sum_exprs)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(window_size - 1))))
        .groupBy((step + offset).alias("step"))
        .agg(
            sum_where(offset == 0, "members").alias("members"),
            sum_where((offset == 0) & gap.isNull(), "members").alias("new_members"),
            sum_where(gap.isNull() | (gap + offset >= window_size), "members").alias(
                "trailing_members"
            ),
            *sum_exprs,
        )
    )

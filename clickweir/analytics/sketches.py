"""Approximate analytics using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.times import utc_date
from clickweir.operators.conform import filter_not_null, filter_timed_events
from clickweir.sinks.dated_table import event_date_filter
from clickweir.sinks.folders import read_folders, overwrite_date_partitions

# 2^15 HyperLogLog registers: at most 32 KiB per sketch, and a standard error of about 0.6%.
USER_SKETCH_BITS = 15

# A KLL sketch of this size has a rank error below 0.1 percentage points with high probability.
QUANTILE_SKETCH_SIZE = 4096


def store_user_sketches(events: DataFrame, table_path: str, delivery: str) -> DataFrame:
    """Merge a delivery into the HLL sketches of non-null users per UTC date and event type, and return the full table.

    Per-delivery sketches are stored in ``<table_path>/_deliveries``, and the affected date partitions are rebuilt
    from their union. Late-arriving rows are therefore added to their event date, and reloading a delivery is idempotent.
    """
    # HLL sketches ignore empty strings, so hash first to count an empty user id like any other.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), USER_SKETCH_BITS)
    sketches = (
        filter_timed_events(filter_not_null(events, "user_id"))
        .groupBy(utc_date("event_time").alias("event_date"), "event_type")
        .agg(F.count("*").alias("event_count"), user_sketch.alias("users"))
    )
    spark = events.sparkSession
    deliveries_path = f"{table_path}/_deliveries"
    overwrite_date_partitions(sketches, deliveries_path, delivery=delivery)
    delivery_sketches = read_folders(
        spark, [deliveries_path], sketches.withColumn("delivery", F.lit("")).schema
    )
    affected_sketches = delivery_sketches.filter(
        event_date_filter(delivery_sketches.filter(F.col("delivery") == delivery))
    )
    merge_aggs = F.sum("event_count").alias("event_count"), F.hll_union_agg(
        "users"
    ).alias("users")
    overwrite_date_partitions(
        affected_sketches.groupBy("event_date", "event_type").agg(*merge_aggs),
        table_path,
    )
    return read_folders(spark, [table_path], sketches.schema)


def estimate_active_users(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-window distinct users per date and event type using only the stored sketches."""
    is_same_day = F.col("ahead") == 0
    return (
        sketches.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("event_date", "ahead").alias("event_date"), "event_type")
        .agg(
            F.max(F.when(is_same_day, F.col("event_count"))).alias("event_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "approx_daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(
                "approx_weekly_users"
            ),
        )
        .filter(F.col("event_count").isNotNull())
    )


def estimate_duration_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles and count non-null durations per event type. Estimates are observed values."""
    sketch = F.kll_sketch_agg_bigint("session_duration", QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        filter_not_null(events, "session_duration")
        .groupBy("event_type")
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percent", "approx_duration"))
        .select("event_type", "percent", "value_count", "approx_duration")
    )


def find_heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "pageview_id"),
    inverse_support: int = 100,
) -> DataFrame:
    """Return the values that occur in at least ``1 / inverse_support`` of each column's non-null rows, with counts.

    A frequent-items sketch with ``2 * inverse_support`` counters finds a superset of the heavy hitters. A second pass
    counts those candidates and groups all other values into one bucket. Neither pass shuffles the full key set, and
    memory is bounded by the number of counters.
    """
    # Nulls can occupy one counter in the sketch, but never displace more than that.
    candidates = events.freqItems(list(columns), support=0.5 / inverse_support).first()
    candidate_exprs = (
        F.when(F.col(name).isin(values), F.col(name))
        for name, values in zip(columns, candidates)
    )
    entries = (
        F.struct(
            F.lit(name).alias("key_column"),
            value.alias("key_value"),
            F.col(name).isNotNull().alias("filled"),
        )
        for name, value in zip(columns, candidate_exprs)
    )
    row_count = F.col("approx_count")
    return (
        events.select(F.inline(F.array(*entries)))
        .groupBy("key_column", "key_value")
        .agg(F.count_if("filled").alias("approx_count"))
        .withColumn("total", F.sum(row_count).over(Window.partitionBy("key_column")))
        .filter(
            F.col("key_value").isNotNull()
            & (row_count * inverse_support >= F.col("total"))
        )
        .drop("total")
    )

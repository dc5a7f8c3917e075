"""Fan-out from a single read of the event stream to multiple count tables."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.measures import coalesce_zero
from clickweir.functions.times import floor_time
from clickweir.operators.conform import filter_not_null, parse_event_times
from clickweir.operators.windows import WINDOW_SECONDS
from clickweir.schemas import USER_ACTION_FIELDS
from clickweir.sinks.folders import computed_once
from clickweir.sinks.keyed_table import KeyedTable
from clickweir.sources.files import event_stream
from clickweir.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    require_checkpoint,
    run_stream,
)

# Grouping keys for each output table.
OUTPUT_KEYS = {
    "user_totals": ("user_id",),
    "user_type_counts": ("user_id", "event_type"),
    "window_counts": ("window_start", "event_type"),
}
_DIMENSIONS = ("user_id", "event_type", "window_start")


def keep_count_tables(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> dict[str, KeyedTable]:
    """Maintain event counts per user, per user and type, and per window and type, reading each file once.

    One aggregation per micro-batch computes all three grouping sets, and each table adds its own counts. Tables track
    the batches they have applied, so after a failure between writes the retry updates only the tables that are
    behind. Events without a valid timestamp are excluded from the window counts only.
    """
    events = parse_event_times(
        event_stream(spark, source, source_format, files_per_batch, USER_ACTION_FIELDS)
    )
    events = events.withColumn(
        "window_start", floor_time("event_time", WINDOW_SECONDS)
    ).select(*_DIMENSIONS)
    tables = {
        name: KeyedTable(
            spark,
            f"{output}/{name}",
            keys,
            events.select(*keys).schema.add("event_count", "long"),
        )
        for name, keys in OUTPUT_KEYS.items()
    }
    if not all(table.is_empty() for table in tables.values()):
        require_checkpoint(spark, checkpoint, output)

    def add_counts(batch_df: DataFrame, batch_id: int) -> None:
        grouping_flags = F.array(
            *(F.grouping(name) == 0 for name in _DIMENSIONS)
        ).alias("grouped_by")
        grouping_sets = [list(keys) for keys in OUTPUT_KEYS.values()]
        counts = batch_df.groupingSets(grouping_sets, *_DIMENSIONS).agg(
            grouping_flags, F.count("*").alias("event_count")
        )
        with computed_once(counts):
            for table in tables.values():
                table_counts = counts.filter(
                    F.col("grouped_by")
                    == F.lit([name in table.keys for name in _DIMENSIONS])
                )
                table.add_batch(
                    (
                        filter_not_null(table_counts, "window_start")
                        if "window_start" in table.keys
                        else table_counts
                    ),
                    batch_id,
                )

    run_stream(
        events, add_counts, mode="append", checkpoint=checkpoint, schedule=schedule
    )
    return tables


def reconcile(tables: Mapping[str, KeyedTable]) -> DataFrame:
    """Return each table's row count and total event count, to check that all have processed the same input."""
    metrics = [
        F.count("*").alias("row_count"),
        coalesce_zero(F.sum("event_count")).alias("event_count"),
    ]
    summaries = (
        table.read().agg(F.lit(name).alias("output_name"), *metrics)
        for name, table in tables.items()
    )
    return functools.reduce(DataFrame.unionByName, summaries)

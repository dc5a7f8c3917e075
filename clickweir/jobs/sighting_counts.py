"""Streaming jobs that count camera sightings per window and animal, each with a different write strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickweir.operators.windows import WINDOW, window_counts
from clickweir.schemas import sighting_schema
from clickweir.sinks.catalog_table import CatalogTable
from clickweir.sinks.keyed_table import KeyedTable
from clickweir.sinks.merge_history import record_merges
from clickweir.sources.files import parquet_stream
from clickweir.streaming.runner import (
    AVAILABLE_NOW,
    Every,
    Schedule,
    append_to_parquet,
    run_stream,
)

# Trigger schedule for running these jobs continuously.
CONTINUOUS_SCHEDULE = Every("10 seconds")

COUNT_KEYS = ("event_time", "animal")

# ID of the merge that seeds a new table with its initial counts.
INITIAL_COUNTS = "opening"


def open_count_table(
    spark: SparkSession, root: str, opening: DataFrame | None = None
) -> KeyedTable:
    """Open the count table at ``root``. A new table is seeded from ``opening``, if provided."""
    schema = StructType.fromDDL(
        "event_time timestamp, animal string, total_count bigint"
    )
    table = KeyedTable(spark, root, COUNT_KEYS, schema)
    if opening is not None and not table.merges():
        table.upsert(opening, INITIAL_COUNTS)
    return table


def upsert_sighting_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    opening: DataFrame | None = None,
    time_column: str = "seen_at",
    window: str = WINDOW,
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> KeyedTable:
    """Upsert the stream's running counts into a keyed table. Existing rows are never deleted.

    The counts are cumulative over all input read under ``checkpoint``, so they overwrite stored values rather than
    increment them.
    """
    sightings = parquet_stream(
        spark, source, sighting_schema(time_column), files_per_batch
    )
    table = open_count_table(spark, output, opening)
    counts = window_counts(sightings, time_column, "animal", window)
    run_stream(
        counts,
        table.upsert_batch,
        mode="update",
        checkpoint=checkpoint,
        schedule=schedule,
    )
    return table


def merge_sighting_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    time_column: str = "seen_at",
    window: str = WINDOW,
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the stream's running counts into an existing catalog table whose format supports MERGE."""
    sightings = parquet_stream(
        spark, source, sighting_schema(time_column), files_per_batch
    )
    target = CatalogTable(table, COUNT_KEYS)
    counts = window_counts(sightings, time_column, "animal", window)
    run_stream(
        counts,
        target.upsert_batch,
        mode="update",
        checkpoint=checkpoint,
        schedule=schedule,
    )
    return spark.table(table)


def add_sighting_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    opening: DataFrame | None = None,
    time_column: str = "seen_at",
    window: str = WINDOW,
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> KeyedTable:
    """Increment the counts in a keyed table by each micro-batch's counts, exactly once.

    The stream is stateless, so it can keep updating a table whose previous checkpoint was lost. In that case,
    ``source`` must contain only sightings that have not been counted yet.
    """
    sightings = parquet_stream(
        spark, source, sighting_schema(time_column), files_per_batch
    )
    table = open_count_table(spark, output, opening)

    def increment_counts(batch_df: DataFrame, batch_id: int) -> None:
        table.add_batch(
            window_counts(batch_df, time_column, "animal", window), batch_id
        )

    run_stream(
        sightings,
        increment_counts,
        mode="append",
        checkpoint=checkpoint,
        schedule=schedule,
    )
    return table


def record_count_merges(spark: SparkSession, output: str) -> DataFrame:
    """Update a count table's merge history with each merge's inserts, updates and resulting totals."""
    return record_merges(open_count_table(spark, output), "total_count")


def append_closed_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    lateness: str = "10 minutes",
    time_column: str = "seen_at",
    window: str = WINDOW,
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each window's counts to a Parquet directory once it closes, keeping state only for open windows.

    A window closes when the watermark reaches its end, after a sighting at least ``lateness`` past the end is read.
    Later arrivals for that window are dropped to keep state bounded. The watermark is stored in the checkpoint.
    """
    sightings = parquet_stream(
        spark, source, sighting_schema(time_column), files_per_batch
    )
    counts = window_counts(sightings, time_column, "animal", window, lateness)
    return append_to_parquet(counts, output, checkpoint=checkpoint, schedule=schedule)

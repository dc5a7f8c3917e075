"""Row-level streaming jobs for window assignment and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweir import storage
from clickweir.operators.conform import conform_events, filter_timed_events
from clickweir.operators.windows import WINDOW, floor_to_window
from clickweir.schemas import EVENT_FIELDS
from clickweir.sinks.folders import (
    consume_batch,
    is_complete,
    read_folders,
    write_folder,
)
from clickweir.sources.files import event_stream
from clickweir.streaming.first_seen import deduplicate_stream
from clickweir.streaming.runner import (
    AVAILABLE_NOW,
    Every,
    Schedule,
    append_to_parquet,
    require_checkpoint,
    run_stream,
)

# Schedule for short live runs of ``append_windowed_events``.
SHORT_RUN_SCHEDULE = Every("1 second", wait_seconds=10)


def assign_event_windows(events: DataFrame, window: str = WINDOW) -> DataFrame:
    """Floor event times to the window start, dropping events with invalid timestamps. Raise on a schema mismatch."""
    return floor_to_window(
        filter_timed_events(conform_events(events)), "event_time", window
    )


def append_windowed_events(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    window: str = WINDOW,
    source_format: str = "csv",
    files_per_batch: int | None = 2,
    check_headers: bool = False,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append each event to a Parquet folder exactly once, with its timestamp floored to the window start.

    CSV fields are mapped by position. With ``check_headers``, a file with a mismatched header fails the job instead.
    """
    events = event_stream(
        spark, source, source_format, files_per_batch, check_headers=check_headers
    )
    return append_to_parquet(
        assign_event_windows(events, window),
        output,
        checkpoint=checkpoint,
        schedule=schedule,
    )


def append_distinct_events(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append the first occurrence of each event to the output, dropping duplicates no matter how late they arrive.

    Events have no ID, so all six fields form the deduplication key. The output is partitioned by ``batch_id``. Retries
    skip completed partitions, so downstream streaming jobs do not reprocess them as new files.
    """
    events = event_stream(spark, source, source_format, files_per_batch)
    if storage.list_children(spark, output):
        require_checkpoint(spark, checkpoint, output)
    storage.make_folder(spark, output)

    def write_partition(batch_df: DataFrame, batch_id: int) -> None:
        partition_path = f"{output}/batch_id={batch_id}"
        if is_complete(spark, partition_path):
            consume_batch(batch_df)
        else:
            write_folder(batch_df, partition_path)

    run_stream(
        deduplicate_stream(events),
        write_partition,
        mode="update",
        checkpoint=checkpoint,
        schedule=schedule,
    )
    return read_folders(spark, [output], events.schema).select(*EVENT_FIELDS)

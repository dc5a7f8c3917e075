"""Compaction of small delivered files into one typed event table, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import utc_date
from clickweir.operators.conform import parse_event_times
from clickweir.sinks.folders import read_folders, overwrite_date_partitions

ROWS_PER_FILE = 10_000_000


def load_by_event_date(
    events: DataFrame,
    table_path: str,
    delivery: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Load ``events`` partitioned by UTC event date (null for invalid timestamps), and return the table.

    Each ``delivery`` is stored separately within a date partition, so late rows are added alongside existing ones
    and reloading a delivery creates no duplicates.
    """
    dated_events = parse_event_times(events).withColumn(
        "event_date", utc_date("event_time")
    )
    overwrite_date_partitions(
        dated_events, table_path, delivery=delivery, rows_per_file=rows_per_file
    )
    return read_folders(events.sparkSession, [table_path], dated_events.schema)


def summarize_dates(table: DataFrame) -> DataFrame:
    """Summarize a loaded table by date: row count, total duration, time range, and source and stored file counts."""
    file_pair_stats = table.groupBy(
        "event_date", "file_id", F.col("_metadata.file_name").alias("stored_file")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("session_duration").alias("total_duration"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return file_pair_stats.groupBy("event_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total_duration").alias("total_duration"),
        F.count_distinct("file_id").alias("source_files"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.count_distinct("stored_file").alias("stored_files"),
    )

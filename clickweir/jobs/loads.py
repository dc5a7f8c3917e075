"""Batch jobs that validate a directory of delivered files or load it into a table. Each returns a summary DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics import sketches
from clickweir.ingest import csv_lines, date_table
from clickweir.ingest.backfill import DailyFigures
from clickweir.sinks.folders import validate_name, write_folder
from clickweir.sources.files import read_events
from clickweir.sources.lines import read_lines


def audit_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Report the header validity, malformed line count and time range of each CSV file."""
    return csv_lines.audit_files(read_lines(spark, source))


def load_csv_files(
    spark: SparkSession, source: str, output: str, *, delivery: str
) -> DataFrame:
    """Load valid CSV lines as typed rows and quarantine invalid lines with a reason.

    Returns the number of quarantined lines per reason.
    """
    quarantined = csv_lines.load_or_quarantine(
        read_lines(spark, source), output, delivery
    ).quarantined
    return quarantined.groupBy("reason").agg(F.count("*").alias("lines"))


def load_csv_by_header(
    spark: SparkSession, source: str, output: str, *, delivery: str
) -> DataFrame:
    """Load CSV files with reordered or extra columns, resolving fields by header name.

    Returns the rejected files with their missing or duplicate columns. This report is saved to ``<output>/_refused``.
    """
    events, rejected_files = csv_lines.read_by_header(read_lines(spark, source))
    write_folder(events, f"{output}/delivery={validate_name(delivery)}")
    return csv_lines.report_rejected_files(
        rejected_files, f"{output}/_refused/delivery={delivery}"
    )


def load_event_table(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    delivery: str,
    source_format: str = "parquet",
    rows_per_file: int = date_table.ROWS_PER_FILE,
) -> DataFrame:
    """Compact small event files into a typed table partitioned by event date.

    Late events are added to their date's partition alongside earlier deliveries. Returns the row count per date.
    """
    table = date_table.load_by_event_date(
        read_events(spark, source, source_format), output, delivery, rows_per_file
    )
    return table.groupBy("event_date").agg(F.count("*").alias("row_count"))


def backfill_daily_figures(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    delivery: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Backfill the daily metrics table from one delivery, updating only the affected dates.

    Returns the updated metrics.
    """
    return DailyFigures(spark, output).apply(
        read_events(spark, source, source_format), delivery
    )


def sketch_active_users(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    delivery: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Store user sketches per date and event type, which roll up to longer periods without rereading events.

    Late events count toward their event date. Returns daily and seven-day active user estimates for all stored dates.
    """
    user_sketches = sketches.store_user_sketches(
        read_events(spark, source, source_format), output, delivery
    )
    return sketches.estimate_active_users(user_sketches)

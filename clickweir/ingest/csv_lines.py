"""Parsing, validation and auditing of raw CSV lines, given as ``(file_id, line_no, line_text)``.

Line 1 of each file is its header. All other non-blank lines are data lines.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.csv_fields import (
    field_at,
    is_blank,
    parse_integer,
    split_fields,
)
from clickweir.functions.evaluation import evaluate_once
from clickweir.functions.times import parse_timestamp
from clickweir.operators.conform import parse_event_times
from clickweir.schemas import EVENT_FIELDS, EVENT_HEADER
from clickweir.sinks.folders import validate_name, read_folders, write_folder
from clickweir.workspace import Workspace

logger = logging.getLogger(__name__)

# A parsed header is a file ID and six integers, so broadcasting this many takes at most a few hundred megabytes.
MAX_BROADCAST_HEADERS = 1_000_000

_LINEAGE_COLUMNS = ("file_id", "line_no")


class ValidationResult(NamedTuple):
    """The typed rows that were loaded, and the quarantined lines with their rejection ``reason``."""

    loaded: DataFrame
    quarantined: DataFrame


class HeaderReadResult(NamedTuple):
    """The events from accepted files, and the rejected files with their ``missing`` or ``repeated`` columns."""

    events: DataFrame
    refused: DataFrame


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into the six event fields by position, and add ``parsed_time``.

    An empty, missing or malformed field becomes null without affecting the other fields on the line.
    """
    parsed = _split_data_lines(lines).select(
        *_LINEAGE_COLUMNS, *_extract_event_fields()
    )
    return parsed.withColumn("parsed_time", parse_timestamp("event_time"))


def load_or_quarantine(
    lines: DataFrame, output: str, delivery: str
) -> ValidationResult:
    """Write valid lines as typed rows, and quarantine invalid lines unchanged with the first failure reason.

    The reasons are ``field_count``, ``bad_duration`` and ``bad_time``. A single write produces the ``outcome=loaded``
    and ``outcome=quarantined`` partitions under ``<output>/delivery=<delivery>``. Each line is therefore read once,
    written to exactly one partition, and not duplicated if the delivery is reloaded.
    """
    reason = (
        F.when(F.col("field_count") != len(EVENT_FIELDS), "field_count")
        .when(F.col("session_duration").isNull(), "bad_duration")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    is_valid = F.col("reason").isNull()
    parsed = _split_data_lines(lines).select(
        *_LINEAGE_COLUMNS,
        "line_text",
        F.size("fields").alias("field_count"),
        *_extract_event_fields(),
    )
    classified = (
        parse_event_times(parsed)
        .withColumn("reason", reason)
        .select(
            *_LINEAGE_COLUMNS,
            *(F.when(is_valid, F.col(name)).alias(name) for name in EVENT_FIELDS),
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            "reason",
            F.when(is_valid, "loaded").otherwise("quarantined").alias("outcome"),
        )
    )
    delivery_path = f"{output}/delivery={validate_name(delivery)}"
    write_folder(classified, delivery_path, partition_by=["outcome"])
    written = read_folders(lines.sparkSession, [delivery_path], classified.schema)
    return ValidationResult(
        written.filter(F.col("outcome") == "loaded").select(
            *_LINEAGE_COLUMNS, *EVENT_FIELDS
        ),
        written.filter(F.col("outcome") == "quarantined").select(
            *_LINEAGE_COLUMNS, "line_text", "reason"
        ),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report per file whether the header is standard, the line counts by category and the valid timestamp range."""
    is_header = F.col("line_no") == 1
    text = F.col("line_text")
    field_count = F.array_size("fields")
    return (
        lines.withColumn("fields", F.when(_is_data_line(), split_fields(text)))
        .withColumn("time", field_at(F.col("fields"), EVENT_FIELDS.index("event_time")))
        .withColumn("time", evaluate_once(parse_timestamp("time")))
        .groupBy("file_id")
        .agg(
            F.bool_or(is_header & (text == EVENT_HEADER)).alias("header_ok"),
            F.count("fields").alias("data_lines"),
            F.count_if(~is_header & is_blank(text)).alias("blank_lines"),
            F.count_if(field_count < len(EVENT_FIELDS)).alias("short_lines"),
            F.count_if(field_count > len(EVENT_FIELDS)).alias("long_lines"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def read_by_header(
    lines: DataFrame, max_broadcast_headers: int = MAX_BROADCAST_HEADERS
) -> HeaderReadResult:
    """Parse data lines using the column positions in each file's header.

    Name matching ignores ASCII case and surrounding spaces, and extra columns are skipped. A file is rejected
    unless its header contains each of the six event fields exactly once.
    """
    workspace = Workspace(lines.sparkSession, "layouts")
    headers, metrics = workspace.store_measured(
        _parse_headers(lines), files=F.count("*")
    )
    is_valid = (F.size("missing") == 0) & (F.size("repeated") == 0)
    valid_headers = headers.filter(is_valid).select("file_id", "positions")
    # Above the threshold both sides are shuffled, and AQE splits the skewed partitions of very large files.
    valid_headers = (
        F.broadcast(valid_headers)
        if metrics["files"] <= max_broadcast_headers
        else valid_headers
    )
    positions = [F.col("positions")[index] for index in range(len(EVENT_FIELDS))]
    events = (
        _split_data_lines(lines)
        .join(valid_headers, "file_id")
        .select(*_LINEAGE_COLUMNS, *_extract_event_fields(positions))
    )
    return HeaderReadResult(
        parse_event_times(events), headers.filter(~is_valid).drop("positions")
    )


def report_rejected_files(rejected_files: DataFrame, report_path: str) -> DataFrame:
    """Write the rejected file list to ``report_path``, log the count, and return the stored report."""
    write_folder(rejected_files, report_path)
    report = read_folders(
        rejected_files.sparkSession, [report_path], rejected_files.schema
    )
    if count := report.count():
        logger.warning(
            "%d CSV file(s) lack or repeat a column. They are listed in %s",
            count,
            report_path,
        )
    return report


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the event field positions in each header, along with any missing or duplicate fields."""
    header_names = F.col("names")
    required_fields = F.lit(list(EVENT_FIELDS))

    def count_occurrences(field: Column) -> Column:
        return F.size(header_names) - F.size(F.array_remove(header_names, field))

    header = F.translate("line_text", string.ascii_uppercase, string.ascii_lowercase)
    return (
        lines.filter(F.col("line_no") == 1)
        .withColumn(
            "names", F.transform(split_fields(header), lambda name: F.trim(name))
        )
        .select(
            "file_id",
            F.transform(
                required_fields,
                lambda field: (F.array_position(header_names, field) - 1).cast("int"),
            ).alias("positions"),
            F.filter(
                required_fields, lambda field: count_occurrences(field) == 0
            ).alias("missing"),
            F.filter(required_fields, lambda field: count_occurrences(field) > 1).alias(
                "repeated"
            ),
        )
    )


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & ~is_blank("line_text")


def _split_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(_is_data_line()).withColumn(
        "fields", split_fields(F.col("line_text"))
    )


def _extract_event_fields(
    positions: Sequence[Column | int] = range(len(EVENT_FIELDS)),
) -> list[Column]:
    raw_fields = {
        name: field_at(F.col("fields"), position)
        for name, position in zip(EVENT_FIELDS, positions)
    }
    return [
        (parse_integer(text) if name == "session_duration" else text).alias(name)
        for name, text in raw_fields.items()
    ]

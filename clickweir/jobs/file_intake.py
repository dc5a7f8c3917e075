"""Parquet ingestion with schema validation. Loads valid files and records rejected ones without failing the job."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from clickweir import storage
from clickweir.schemas import EVENT_FIELDS, EVENT_SCHEMA, find_column_errors
from clickweir.sinks.folders import is_complete, read_folders, write_folder
from clickweir.sources.files import file_name_stream
from clickweir.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    require_checkpoint,
    run_stream,
)

NOT_PARQUET = "not_parquet"

_LOADED_SCHEMA = StructType([*EVENT_SCHEMA, StructField("source_file", StringType())])
_REJECTED_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("source_file", "bad_column", "reason")
    ]
)


@dataclass(frozen=True)
class Intake:
    """The Parquet tables ``<root>/events`` and ``<root>/refused``, each partitioned by micro-batch."""

    spark: SparkSession
    root: str

    def events(self) -> DataFrame:
        """Return the six event fields and ``source_file`` for every loaded row."""
        return read_folders(self.spark, [f"{self.root}/events"], _LOADED_SCHEMA).select(
            *_LOADED_SCHEMA.names
        )

    def refused(self) -> DataFrame:
        """Return ``source_file, bad_column, reason`` for each rejected file, reporting its first invalid column."""
        return read_folders(
            self.spark, [f"{self.root}/refused"], _REJECTED_SCHEMA
        ).select(*_REJECTED_SCHEMA.names)


def take_in_event_files(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> Intake:
    """Validate each incoming Parquet file's schema, then load it or record its rejection, exactly once.

    The whole file is rejected if an event field is missing or has an incompatible type, or if it is not Parquet.
    Column order, extra columns and row values are not checked.
    """
    if any(
        storage.list_children(spark, f"{output}/{table}")
        for table in ("events", "refused")
    ):
        require_checkpoint(spark, checkpoint, output)
    for table in ("events", "refused"):
        storage.make_folder(spark, f"{output}/{table}")

    def process_batch(files: DataFrame, batch_id: int) -> None:
        dfs_by_table = {"events": [], "refused": []}
        for paths in _group_files_by_schema(files):
            df = _try_read_parquet(spark, paths)
            errors = (
                {None: NOT_PARQUET}
                if df is None
                else find_column_errors(df.schema, EVENT_SCHEMA)
            )
            if errors:
                error_columns = (
                    F.lit(value).cast("string") for value in next(iter(errors.items()))
                )
                rejected_files = files.filter(F.col("path").isin(paths)).select(
                    "source_file", *error_columns
                )
                dfs_by_table["refused"].append(
                    rejected_files.toDF(*_REJECTED_SCHEMA.names)
                )
            else:
                dfs_by_table["events"].append(_cast_to_event_schema(df))
        for table, dfs in dfs_by_table.items():
            partition_path = f"{output}/{table}/batch_id={batch_id}"
            if dfs and not is_complete(spark, partition_path):
                write_folder(functools.reduce(DataFrame.union, dfs), partition_path)

    incoming_files = file_name_stream(spark, source, files_per_batch)
    run_stream(
        incoming_files,
        process_batch,
        mode="append",
        checkpoint=checkpoint,
        schedule=schedule,
    )
    return Intake(spark, output)


def _group_files_by_schema(files: DataFrame) -> list[list[str]]:
    """Group a micro-batch's file paths by Parquet footer schema. Footers are read on the executors.

    A file that PyArrow cannot open, e.g. on storage that only Spark can access, gets its own group.
    """

    def read_schema_key(uri: str) -> str:
        try:
            footer = pq.read_metadata(uri)
        except (OSError, pa.ArrowException):
            return uri
        # Skip the first line of the schema string, which contains the object's memory address.
        return str(footer.schema).partition("\n")[2] + repr(
            sorted((footer.metadata or {}).items())
        )

    def read_schema_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema_keys = pa.array(
                map(read_schema_key, batch["source_file"].to_pylist()), pa.string()
            )
            yield pa.record_batch([batch["path"], schema_keys], ["path", "layout"])

    groups = (
        files.mapInArrow(read_schema_keys, "path string, layout string")
        .groupBy("layout")
        .agg(F.collect_list("path"))
    )
    return [paths for _, paths in groups.collect()]


def _try_read_parquet(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Read the files, inferring their shared schema. Return None if they are not Parquet."""
    try:
        return spark.read.parquet(
            *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        )
    except Py4JJavaError as error:
        # A transient storage error must fail the batch rather than permanently reject a valid file.
        if "is not a Parquet file" in str(error):
            return None
        raise


def _cast_to_event_schema(df: DataFrame) -> DataFrame:
    """Cast the event fields to their declared types. Timestamps become ISO 8601 strings with an offset."""
    fields = {
        name: F.col(name).cast(EVENT_SCHEMA[name].dataType) for name in EVENT_FIELDS
    }
    if isinstance(df.schema["event_time"].dataType, TimestampType):
        fields["event_time"] = F.date_format(
            "event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        )
    return df.select(*fields.values(), "_metadata.file_path").toDF(
        *_LOADED_SCHEMA.names
    )

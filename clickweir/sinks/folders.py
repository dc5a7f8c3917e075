"""Folder-level Parquet I/O. A folder is complete only once Spark has written its ``_SUCCESS`` marker."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir import storage

SAFE_NAME_PATTERN = re.compile(r"[\w.-]+")


def validate_name(name: str) -> str:
    """Validate that ``name`` can be embedded in a folder name without path traversal, and return it."""
    if not SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a name may hold only letters, digits, '_', '.' and '-', not {name!r}"
        )
    return name


def is_complete(spark: SparkSession, folder: str) -> bool:
    return storage.exists(spark, f"{folder}/_SUCCESS")


def write_folder(
    df: DataFrame,
    folder: str,
    *,
    files: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite a sink-managed folder with ``df``.

    ``files`` sets the number of output files with a repartition, which preserves upstream parallelism.
    """
    output_df = df if files is None else df.repartition(files)
    (
        output_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .partitionBy(*partition_by)
        .parquet(folder)
    )


def overwrite_date_partitions(
    df: DataFrame, path: str, *, delivery: str | None = None, rows_per_file: int = 0
) -> None:
    """Overwrite only the ``event_date`` partitions present in ``df``.

    If ``delivery`` is given, only its subpartition under each date is overwritten. Rebalancing writes a small
    partition as one file and splits a large one across tasks. ``rows_per_file`` caps each file; 0 means no limit.
    """
    subpartition_cols = (
        {} if delivery is None else {"delivery": F.lit(validate_name(delivery))}
    )
    (
        df.withColumns(subpartition_cols)
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("event_date", *subpartition_cols)
        .parquet(path)
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | None
) -> DataFrame:
    """Read ``folders`` as one DataFrame. If a schema is given, an empty list yields an empty DataFrame."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(
        *folders
    )


def input_folder_name() -> Column:
    """Return the parent folder name of each row's input file."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)


def consume_batch(batch: DataFrame) -> None:
    """Evaluate a micro-batch without writing output. Streaming state advances only if every row is computed."""
    batch.write.format("noop").mode("append").save()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[int]:
    """Cache a micro-batch for the duration of the context and yield its row count."""
    batch.persist()
    try:
        yield batch.count()
    finally:
        batch.unpersist()

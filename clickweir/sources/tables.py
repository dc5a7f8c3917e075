"""Readers for tables stored in a data folder, with one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered click events: the six event fields plus ``file_id`` and ``landed_at``."""
    return read_table(spark, data_dir, "web_events")

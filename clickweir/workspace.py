"""Scratch space on shared storage, so intermediate tables survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickweir import storage
from clickweir.session import is_local_mode


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory. It is only cleaned up if used as a workspace root."""
    return f"{shared_folder(spark)}/clickweir-{label}-{uuid.uuid4().hex}"


class Workspace:
    """A unique temporary directory under the shared directory, deleted when the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = unique_path(spark, label)
        self._numbers = itertools.count()
        self._tables: dict[DataFrame, str] = {}
        storage.make_folder(spark, self.root)
        file_system, root_path = storage.resolve_path(spark, self.root)
        file_system.deleteOnExit(root_path)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def job_folders(self) -> tuple[str, str]:
        """Return the output and checkpoint paths for a single streaming job."""
        return self.path("output"), self.path("checkpoint")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and read it back in this workspace's session, to truncate lineage and get size stats."""
        table_path = self.path(f"table-{next(self._numbers)}")
        df.write.parquet(table_path)
        materialized_df = self.spark.read.schema(df.schema).parquet(table_path)
        self._tables[materialized_df] = table_path
        return materialized_df

    def store_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``store``, but also return table-level metrics observed during the write."""
        observation = Observation()
        materialized_df = self.store(
            df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        return materialized_df, observation.get

    def release(self, df: DataFrame) -> None:
        """Delete the files backing ``df`` if this workspace materialized it; otherwise do nothing."""
        if df in self._tables:
            file_system, table_path = storage.resolve_path(
                self.spark, self._tables.pop(df)
            )
            file_system.delete(table_path, True)

"""Helpers for any Hadoop-compatible file system. They operate on paths and metadata only, never on rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

# File systems with atomic folder renames. Object stores move a folder one file at a time.
_ATOMIC_MOVE_SCHEMES = frozenset({"file", "hdfs", "viewfs"})


class ContentSummary(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's Hadoop configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme for ``path``, such as ``file`` or ``hdfs``."""
    file_system, _ = resolve_path(spark, path)
    return file_system.getUri().getScheme()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # A live job creates thousands of folders a day. Fetch the paths as one string to avoid a Py4J call per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def get_content_summary(spark: SparkSession, path: str) -> ContentSummary:
    """Return the recursive file count and total size under ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return ContentSummary(summary.getFileCount(), summary.getLength())


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def supports_atomic_move(spark: SparkSession, path: str) -> bool:
    return get_scheme(spark, path) in _ATOMIC_MOVE_SCHEMES

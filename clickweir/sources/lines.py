"""Read text files as numbered lines, for auditing, validating and archiving CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.workspace import Workspace


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return ``(file_id, line_no, line_text)`` for each line in the files under ``source``. ``file_id`` is the path.

    Large files are read in parallel blocks. Each task numbers its own lines, and only the per-block line counts are
    shuffled by file to compute each block's offset.
    """
    block_keys = ["file_id", "block_start"]
    lines_df = Workspace(spark, "lines").store(
        spark.read.text(source, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*block_keys, (last_line_no - F.col("last_position")).alias("shift"))
    )
    line_no = F.col("position") + F.col("shift")
    return lines_df.join(offsets_df, block_keys).select(
        "file_id", line_no.alias("line_no"), "line_text"
    )

"""Replay archived feeds through the streaming jobs to rebuild an output or test a change."""

from __future__ import annotations

import datetime as dt
import math
from collections import deque
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir import storage
from clickweir.functions.times import utc_date
from clickweir.schemas import EVENT_HEADER
from clickweir.streaming.runner import (
    AVAILABLE_NOW,
    STATE_PARTITIONS_KEY,
    PerDelivery,
    Schedule,
    ConfiguredSchedule,
)
from clickweir.workspace import Workspace

Output = TypeVar("Output")

# AQE cannot resize state partitions, and each one adds a state store to open and commit in every micro-batch.
INPUT_BYTES_PER_STATE_PARTITION = 256 * 2**20
MAX_STATE_PARTITIONS = 20_000

# Task overhead dominates when a state partition gets fewer bytes than this from each file.
FILE_BYTES_PER_STATE_PARTITION = 256 * 2**10

LINES_PER_CSV_PART = 100_000


class Replay:
    """Runs one job over all of ``source`` with a fresh output and checkpoint.

    Unlike a live feed, an archive has a known size that bounds its state. That size sets the state partition count,
    unless the session configures it. Set ``updates_only`` for jobs that update only the keys in each micro-batch rather
    than scanning all state; this also caps the count by average file size. Set ``rewrites_all`` for jobs that rewrite
    all state, one file per partition per micro-batch; the size-based count then caps even the session's setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        size: storage.ContentSummary | None = None,
        *,
        updates_only: bool = False,
        rewrites_all: bool = False,
    ):
        self._spark = spark
        self._source = source
        self.output, self.checkpoint = Workspace(spark, "replay").job_folders()
        size = size or storage.get_content_summary(spark, source)
        partitions_by_total_size = min(
            math.ceil(size.bytes / INPUT_BYTES_PER_STATE_PARTITION),
            MAX_STATE_PARTITIONS,
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism, partitions_by_total_size
        )
        self._settings = {STATE_PARTITIONS_KEY: str(num_partitions)}
        partitions_by_file_size = math.ceil(
            size.bytes / max(size.files, 1) / FILE_BYTES_PER_STATE_PARTITION
        )
        if updates_only:
            self._max_state_partitions = max(partitions_by_file_size, 2)
        else:
            self._max_state_partitions = num_partitions if rewrites_all else None

    def run(
        self,
        job: Callable[..., Output],
        schedule: Schedule = AVAILABLE_NOW,
        **job_kwargs,
    ) -> Output:
        """Run ``job`` and return its output. Subsequent calls resume from the same checkpoint."""
        configured_schedule = ConfiguredSchedule(
            schedule, self._settings, self._max_state_partitions
        )
        return job(
            self._spark,
            self._source,
            self.output,
            self.checkpoint,
            schedule=configured_schedule,
            **job_kwargs,
        )


def replay(
    spark: SparkSession, job: Callable[..., Output], source: str, **job_kwargs
) -> Output:
    """Run a streaming job once over all of ``source``, with a fresh output and checkpoint, and return its output."""
    return Replay(spark, source).run(job, **job_kwargs)


class DailyReplay:
    """Replays an archived feed through one job, one UTC date of ``landed_at`` at a time.

    The feed is partitioned by date in one pass, without a shuffle. Each iteration moves all of the next date's files
    into ``landing`` and yields that date. If a loop exits early, another loop can resume where it stopped.
    """

    _PREFIX = "landed_date="

    def __init__(self, feed_df: DataFrame, *, rewrites_all: bool = False):
        self._spark = feed_df.sparkSession
        workspace = Workspace(self._spark, "deliveries")
        self._waiting = workspace.path("waiting")
        self.landing = workspace.path("landing")
        dated_df = feed_df.withColumn("landed_date", utc_date("landed_at")).drop(
            "landed_at"
        )
        dated_df.write.partitionBy("landed_date").parquet(self._waiting)
        storage.make_folder(self._spark, self.landing)
        self.dates = [
            dt.date.fromisoformat(name.removeprefix(self._PREFIX))
            for name in storage.list_children(self._spark, self._waiting)
            if name.startswith(self._PREFIX)
        ]
        self._undelivered = deque(self.dates)
        size = storage.get_content_summary(self._spark, self._waiting)
        self._replay = Replay(
            self._spark, self.landing, size, rewrites_all=rewrites_all
        )

    def __iter__(self) -> DailyReplay:
        return self

    def __next__(self) -> dt.date:
        if not self._undelivered:
            raise StopIteration
        date = self._undelivered.popleft()
        storage.move(
            self._spark,
            f"{self._waiting}/{self._PREFIX}{date}",
            f"{self.landing}/{date}",
        )
        return date

    def run(
        self,
        job: Callable[..., Output],
        deliveries: Iterable[dt.date] | None = None,
        **job_kwargs,
    ) -> Output:
        """Run ``job`` with one micro-batch per date in ``deliveries``, a slice of this iterator (default: the rest)."""
        dates = self if deliveries is None else deliveries
        schedule = PerDelivery(
            dates, storage.supports_atomic_move(self._spark, self.landing)
        )
        return self._replay.run(job, schedule, files_per_batch=None, **job_kwargs)

    def date_of(self, batch_id: Column) -> Column:
        """Map a micro-batch ID from ``run`` to its delivery date."""
        return F.get(F.lit(self.dates).cast("array<date>"), batch_id.cast("int"))

    def catch_up(self, job: Callable[..., Output], **job_kwargs) -> Output:
        """Run ``job`` on the files delivered since its last run, then stop it."""
        return self._replay.run(job, files_per_batch=None, **job_kwargs)


def unpack_csv_files(
    lines_df: DataFrame, lines_per_part: int = LINES_PER_CSV_PART
) -> str:
    """Write an archive of ``(file_id, line_no, line_text)`` back out as CSV files, and return their folder.

    Large files are split into parts so that multiple tasks can process them. Readers skip the first non-blank line of
    every file, so the standard header is added to any part that does not start with a non-blank line 1.
    """
    folder = Workspace(lines_df.sparkSession, "csv").path("files")
    line_no = F.col("line_no")
    text = F.col("line_text")
    is_first_in_part = (
        F.row_number().over(Window.partitionBy("file").orderBy(line_no)) == 1
    )
    content = (
        F.when((line_no == 1) & ~text.rlike(r"[^\x00-\x20]"), F.lit(EVENT_HEADER))
        .when(
            is_first_in_part & (line_no != 1),
            F.concat(F.lit(f"{EVENT_HEADER}\n"), text),
        )
        .otherwise(text)
    )
    (
        lines_df.withColumn(
            "file", F.concat_ws("-", "file_id", F.floor((line_no - 1) / lines_per_part))
        )
        .select("file", line_no, content.alias("value"))
        .sortWithinPartitions("file", line_no)
        .drop("line_no")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder

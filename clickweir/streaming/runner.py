"""Run checkpointed streaming queries, control when they stop, and propagate failures to the caller."""

from __future__ import annotations

import functools
import logging
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickweir import storage
from clickweir.session import is_local_mode

logger = logging.getLogger(__name__)

BatchSink = Callable[[DataFrame, int], object]
QueryStarter = Callable[..., StreamingQuery]

STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Most state here never expires, so use RocksDB to keep it on disk rather than on the heap, upload only each
# micro-batch's changelog, and disable row count tracking to avoid an extra lookup per write.
_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk the default checkpoint file manager spawns several processes per rename, and Hadoop already
# writes a checksum alongside every file.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()


class LostCheckpointError(RuntimeError):
    """Raised when an output contains micro-batches that the checkpoint has no record of."""


class Schedule(Protocol):
    """Controls when micro-batches are triggered and when the query stops."""

    def run(self, start: QueryStarter) -> None:
        """Run the query returned by ``start``, which takes optional config and ``DataStreamWriter.trigger`` kwargs."""


@dataclass(frozen=True)
class AvailableNow:
    """Process all currently available files, then stop."""

    def run(self, start: QueryStarter) -> None:
        with _stop_on_exit(start(availableNow=True)) as query:
            query.awaitTermination()


AVAILABLE_NOW = AvailableNow()


@dataclass(frozen=True)
class Every:
    """Poll for new files at a fixed interval, for ``wait_seconds`` or, if that is None, until interrupted.

    A micro-batch still running at the timeout is aborted and retried on the next run.
    """

    interval: str
    wait_seconds: float | None = None

    def run(self, start: QueryStarter) -> None:
        with _stop_on_exit(start(processingTime=self.interval)) as query:
            query.awaitTermination(self.wait_seconds)


@dataclass(frozen=True)
class PerDelivery:
    """Process all available data after each step of ``deliveries``, an iterable that adds files to the source.

    If each delivery is ``atomic``, a single query handles them all. Otherwise the query stays stopped while files
    arrive, so it never reads a partial delivery.
    """

    deliveries: Iterable
    atomic: bool = False

    def run(self, start: QueryStarter) -> None:
        if not self.atomic:
            AVAILABLE_NOW.run(start)
            for _ in self.deliveries:
                AVAILABLE_NOW.run(start)
            return
        with _stop_on_exit(start(processingTime="0 seconds")) as query:
            query.processAllAvailable()
            for _ in self.deliveries:
                # The first call may return on a file listing that began before the files arrived; the second cannot.
                query.processAllAvailable()
                query.processAllAvailable()


@dataclass(frozen=True)
class ConfiguredSchedule:
    """Wraps a schedule so its queries use ``settings`` as defaults for any config the session has not set.

    A new checkpoint is capped at ``max_state_partitions``, regardless of ``settings`` or the session config.
    """

    schedule: Schedule
    settings: Mapping[str, str]
    max_state_partitions: int | None = None

    def run(self, start: QueryStarter) -> None:
        self.schedule.run(
            functools.partial(start, self.settings, self.max_state_partitions)
        )


def run_stream(
    stream_df: DataFrame,
    sink: BatchSink,
    *,
    mode: str,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> None:
    """Call ``sink(batch_df, batch_id)`` for each micro-batch of ``stream_df`` in the given output mode.

    Progress and state are stored in ``checkpoint``, from which a later call resumes. An incomplete micro-batch is
    retried with the same id and rows. An exception in the sink stops the query and propagates to the caller.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        sink(batch_df, batch_id)
        logger.info(
            "Micro-batch %d of %s took %.1f s",
            batch_id,
            checkpoint,
            time.monotonic() - start_time,
        )

    _run_query(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(mode).foreachBatch(write_batch),
        checkpoint,
        schedule,
    )


def append_to_parquet(
    stream_df: DataFrame,
    output_path: str,
    *,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append ``stream_df`` to a Parquet directory with exactly-once semantics and return the directory's contents."""
    spark = stream_df.sparkSession
    if storage.list_children(spark, f"{output_path}/_spark_metadata"):
        require_checkpoint(spark, checkpoint, output_path)
    _run_query(
        spark,
        stream_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path),
        checkpoint,
        schedule,
    )
    return spark.read.schema(stream_df.schema).parquet(output_path)


def require_checkpoint(spark: SparkSession, checkpoint: str, output_path: str) -> None:
    """Raise ``LostCheckpointError`` if ``checkpoint`` is new. Call this when ``output_path`` already has data.

    A new checkpoint would reprocess all files with batch ids restarting at 0. An additive sink would double-count
    them, and a sink that deduplicates by batch id would mistake new micro-batches for retries.
    """
    if not storage.list_children(spark, f"{checkpoint}/offsets"):
        raise LostCheckpointError(
            f"{output_path} was not written from {checkpoint}; a new checkpoint needs a new output"
        )


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, schedule: Schedule
) -> None:
    defaults = _default_settings(spark, checkpoint)

    def start(
        settings: Mapping[str, str] | None = None,
        max_partitions: int | None = None,
        **trigger_kwargs,
    ) -> StreamingQuery:
        # A query copies the session config on start, but its sources read from the original session while they
        # initialize on the query thread. The temporary config is only needed until initialization completes.
        with _temporary_conf_defaults(
            spark, defaults | dict(settings or {})
        ), _temporary_conf_cap(spark, STATE_PARTITIONS_KEY, max_partitions):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger_kwargs)
                .start()
            )
            while query.isActive and query.status["message"].startswith("Initializing"):
                time.sleep(0.01)
            return query

    schedule.run(start)


def _default_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = dict(_STATE_SETTINGS)
    if storage.get_scheme(spark, checkpoint) == "file":
        settings |= _MOUNTED_DISK_SETTINGS
    if is_local_mode(spark):
        # AQE cannot coalesce state partitions, and committing the default 200 takes seconds per micro-batch.
        settings[STATE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    return settings


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def _temporary_conf_cap(
    spark: SparkSession, key: str, limit: int | None
) -> Iterator[None]:
    original_value = spark.conf.get(key, None)
    if limit is None or int(spark.conf.get(key)) <= limit:
        yield
        return
    spark.conf.set(key, limit)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


@contextmanager
def _stop_on_exit(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()

"""Jobs that maintain activity totals in Parquet tables partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.times import utc_date
from clickweir.operators.conform import filter_not_null, filter_timed_events
from clickweir.operators.totals import activity_totals
from clickweir.schemas import ACTIVITY_FIELDS, SESSION_KEYS
from clickweir.sinks.dated_table import DatePartitionedTable
from clickweir.sources.files import event_stream
from clickweir.streaming.runner import AVAILABLE_NOW, Schedule, run_stream


def keep_daily_activity(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> DatePartitionedTable:
    """Maintain activity totals per user and UTC event date.

    A late event updates its own date partition, no matter how old. Events without a valid timestamp have no date
    and are excluded.
    """
    events = filter_timed_events(
        event_stream(
            spark,
            source,
            source_format,
            files_per_batch,
            [*ACTIVITY_FIELDS, "event_time"],
        )
    )
    totals = activity_totals(
        events.withColumn("event_date", utc_date("event_time")),
        ["event_date", "user_id"],
    )
    table = DatePartitionedTable(spark, output, ["user_id"], totals.schema)
    run_stream(
        totals,
        table.upsert_batch,
        mode="update",
        checkpoint=checkpoint,
        schedule=schedule,
    )
    table.publish()
    return table


def keep_session_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    register: DataFrame,
    source_format: str = "parquet",
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> DatePartitionedTable:
    """Maintain activity totals per session, written to every date partition listed for it in a static lookup table.

    The lookup table ``register`` has ``user_id``, ``session_id`` and ``event_date``. Sessions with no matching date
    or a null ID go to the null date partition. A session's dates must not change once it has been written.
    """
    # The lookup table grows with the number of sessions, so it is not broadcast. Cache it partitioned and sorted by
    # the join keys so that micro-batches do not shuffle or sort it again.
    valid_dates = filter_not_null(
        register.select(*SESSION_KEYS, "event_date"), *SESSION_KEYS, "event_date"
    )
    session_dates = (
        valid_dates.distinct()
        .repartition(*SESSION_KEYS)
        .sortWithinPartitions(*SESSION_KEYS)
        .persist()
    )
    try:
        # Materialize the cache so the planner knows its partitioning and sort order.
        session_dates.count()
        events = event_stream(
            spark,
            source,
            source_format,
            files_per_batch,
            [*ACTIVITY_FIELDS, "session_id"],
        )
        totals = activity_totals(events, SESSION_KEYS)
        metric_columns = totals.drop(*SESSION_KEYS).columns
        dated_totals = totals.join(session_dates, list(SESSION_KEYS), "left").select(
            *SESSION_KEYS, "event_date", *metric_columns
        )
        table = DatePartitionedTable(spark, output, SESSION_KEYS, dated_totals.schema)
        run_stream(
            dated_totals,
            table.upsert_batch,
            mode="update",
            checkpoint=checkpoint,
            schedule=schedule,
        )
    finally:
        session_dates.unpersist()
    table.publish()
    return table

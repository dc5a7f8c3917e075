"""Jobs that maintain user profiles: exact distinct session counts, counts by event type, and first and last activity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.measures import is_event_type, coalesce_zero, sum_where
from clickweir.operators.conform import (
    filter_not_null,
    filter_timed_events,
    parse_event_times,
)
from clickweir.schemas import ACTIVITY_FIELDS
from clickweir.sinks.folders import computed_once, read_folders, write_folder
from clickweir.sinks.keyed_table import KeyedTable
from clickweir.sources.files import event_stream
from clickweir.streaming.first_seen import is_first_batch, with_batch_timestamp
from clickweir.streaming.fold import StateSpec, run_stateful_aggregation
from clickweir.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    require_checkpoint,
    run_stream,
)

# Output columns of per-user totals joined to counts by event type.
JOINED_COLUMNS = (
    "user_id",
    "total_sessions",
    "total_pageviews",
    "total_duration",
    "ad_clicks",
    "event_type",
    "event_count",
)


def _stream_profile_changes(events: DataFrame) -> DataFrame:
    """Return an update-mode stream of running totals per user and type, plus one ``is_session`` row per new session.

    Streaming queries support neither distinct counts nor joins between two aggregates, and collecting a user's sessions
    into a set would grow one row without bound. Grouping sets instead keep one state row per (user, event type) and
    one per (user, session).
    """
    grouping_sets = [["user_id", "event_type"], ["user_id", "session_id"]]
    return (
        with_batch_timestamp(events)
        .groupingSets(grouping_sets, "user_id", "event_type", "session_id")
        .agg(
            (F.grouping("event_type") == 1).alias("is_session"),
            is_first_batch().alias("is_new"),
            F.count("*").alias("event_count"),
            coalesce_zero(F.sum("session_duration")).alias("duration"),
        )
        .filter(~F.col("is_session") | F.col("is_new"))
        .drop("session_id", "is_new")
    )


class UserProfiles:
    """Exact per-user totals maintained by a single streaming aggregate.

    A user's session count is incremented in the micro-batch where a session first appears. Totals by event type and
    session counts are stored in separate tables and combined on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        by_type_schema = StructType.fromDDL(
            "user_id string, event_type string, event_count bigint, duration bigint"
        )
        self.by_type = KeyedTable(
            spark, f"{root}/by_type", ["user_id", "event_type"], by_type_schema
        )
        sessions_schema = StructType.fromDDL("user_id string, total_sessions bigint")
        self.sessions = KeyedTable(
            spark, f"{root}/sessions", ["user_id"], sessions_schema
        )

    def follow(
        self, events: DataFrame, checkpoint: str, schedule: Schedule = AVAILABLE_NOW
    ) -> None:
        """Incrementally update both tables from the ``events`` stream."""
        if not self.by_type.is_empty():
            require_checkpoint(events.sparkSession, checkpoint, self.root)
        run_stream(
            _stream_profile_changes(events),
            self._merge_batch,
            mode="update",
            checkpoint=checkpoint,
            schedule=schedule,
        )

    def totals(self) -> DataFrame:
        """Return total sessions, events, duration and ad clicks per user.

        Null user IDs are grouped as one user, and a user's null session IDs count as one session.
        """
        combined = self.by_type.read().unionByName(
            self.sessions.read(), allowMissingColumns=True
        )
        return combined.groupBy("user_id").agg(
            F.sum("total_sessions").alias("total_sessions"),
            F.sum("event_count").alias("total_pageviews"),
            F.sum("duration").alias("total_duration"),
            sum_where(is_event_type("ad_click"), "event_count").alias("ad_clicks"),
        )

    def _merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            self.by_type.upsert_batch(batch_df.filter(~F.col("is_session")), batch_id)
            new_sessions = (
                batch_df.filter("is_session")
                .groupBy("user_id")
                .agg(F.count("*").alias("total_sessions"))
            )
            self.sessions.add_batch(new_sessions, batch_id)


def keep_user_profiles(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> UserProfiles:
    """Maintain exact session, event, duration and ad click totals per user, regardless of event time."""
    profiles = UserProfiles(spark, output)
    events = event_stream(
        spark, source, source_format, files_per_batch, [*ACTIVITY_FIELDS, "session_id"]
    )
    profiles.follow(events, checkpoint, schedule)
    return profiles


def open_joined_updates_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of ``JOINED_COLUMNS`` and per-type ``duration``. It can be read while the publishing job runs."""
    keys = ("user_id", "event_type")
    schema_ddl = ", ".join(
        f"{name} {'string' if name in keys else 'bigint'}"
        for name in (*JOINED_COLUMNS, "duration")
    )
    return KeyedTable(spark, f"{output}/updates", keys, StructType.fromDDL(schema_ddl))


def publish_joined_updates(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> KeyedTable:
    """Join per-user totals to counts by event type and upsert the rows changed by each micro-batch.

    The target is a keyed table at ``<output>/updates``, where every user's current rows can be read while the job
    runs. Events with a null user ID or without a valid timestamp are dropped.
    """
    events = filter_timed_events(
        filter_not_null(
            event_stream(spark, source, source_format, files_per_batch), "user_id"
        )
    )
    table = open_joined_updates_table(spark, output)
    if not table.is_empty():
        require_checkpoint(spark, checkpoint, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            table.upsert_batch(
                _rebuild_joined_rows(
                    batch_df, table.look_up(batch_df.select("user_id"))
                ),
                batch_id,
            )

    run_stream(
        _stream_profile_changes(events),
        upsert_batch,
        mode="update",
        checkpoint=checkpoint,
        schedule=schedule,
    )
    return table


def _rebuild_joined_rows(updates: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Recompute all joined rows for the affected users from ``updates`` and their ``existing_rows``."""
    user_window = Window.partitionBy("user_id")
    total_sessions = coalesce_zero(
        F.max("total_sessions").over(user_window)
    ) + coalesce_zero(F.max("new_sessions").over(user_window))
    totals = {
        "total_pageviews": F.sum("event_count").over(user_window),
        "total_duration": F.sum("duration").over(user_window),
        "ad_clicks": F.sum(
            F.when(is_event_type("ad_click"), F.col("event_count")).otherwise(0)
        ).over(user_window),
    }
    # Pre-aggregate new sessions so they add only one row per user to the union, regardless of session count.
    new_sessions = (
        updates.filter("is_session")
        .groupBy("user_id")
        .agg(F.count("*").alias("new_sessions"))
    )
    return (
        updates.filter(~F.col("is_session"))
        .unionByName(new_sessions, allowMissingColumns=True)
        .unionByName(existing_rows, allowMissingColumns=True)
        .withColumn("total_sessions", total_sessions)
        .filter(F.col("event_count").isNotNull())
        .groupBy("user_id", "event_type", "total_sessions")
        .agg(
            F.max("event_count").alias("event_count"),
            F.max_by("duration", "event_count").alias("duration"),
        )
        .withColumns(totals)
    )


def publish_totals_by_type(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Publish per-user totals joined to counts by event type, for events with a valid timestamp.

    During the run, ``publish_joined_updates`` upserts changed rows into ``<output>/updates``. A full snapshot is
    written to ``<output>/joined`` once, when the run ends.
    """
    stream_options = {
        "source_format": source_format,
        "files_per_batch": files_per_batch,
        "schedule": schedule,
    }
    updates_table = publish_joined_updates(
        spark, source, output, checkpoint, **stream_options
    )
    joined = updates_table.read().select(*JOINED_COLUMNS)
    snapshot_path = f"{output}/joined"
    write_folder(joined, snapshot_path)
    return read_folders(spark, [snapshot_path], joined.schema)


def build_activity_span_rule() -> StateSpec:
    """Build the state spec for each user's event count, max duration, first and last event time, and last event type.

    Ties on the latest timestamp are broken by the greatest event type, so the result is independent of arrival order.
    """

    def update_state(state: Column, batch_stats: Column) -> Mapping[str, Column]:
        previous_event = F.struct(
            state["last_time"].alias("event_time"),
            state["last_event_type"].alias("event_type"),
        )
        latest_event = F.greatest(previous_event, batch_stats["last"])
        return {
            "event_count": state["event_count"] + batch_stats["events"],
            "max_duration": F.greatest(state["max_duration"], batch_stats["longest"]),
            "first_time": F.least(state["first_time"], batch_stats["first"]),
            "last_time": latest_event["event_time"],
            "last_event_type": latest_event["event_type"],
        }

    return StateSpec(
        keys=["user_id"],
        start={
            "event_count": F.lit(0).cast("bigint"),
            "max_duration": F.lit(None).cast("bigint"),
            "first_time": F.lit(None).cast("timestamp"),
            "last_time": F.lit(None).cast("timestamp"),
            "last_event_type": F.lit(None).cast("string"),
        },
        digest={
            "events": F.count("*"),
            "longest": F.max("session_duration"),
            "first": F.min("event_time"),
            "last": F.max(
                F.when(
                    F.col("event_time").isNotNull(),
                    F.struct("event_time", "event_type"),
                )
            ),
        },
        update=update_state,
        mergeable=True,
    )


def keep_activity_spans(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    files_per_batch: int | None = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> KeyedTable:
    """Maintain each user's first and latest activity in a keyed table. A late event never overwrites a newer one."""
    events = event_stream(
        spark, source, source_format, files_per_batch, [*ACTIVITY_FIELDS, "event_time"]
    )
    return run_stateful_aggregation(
        parse_event_times(events),
        build_activity_span_rule(),
        output,
        checkpoint,
        schedule,
    )

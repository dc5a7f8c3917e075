"""Daily metrics that can be backfilled from late deliveries without rereading earlier events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.measures import coalesce_zero
from clickweir.functions.times import utc_date
from clickweir.operators.conform import filter_timed_events
from clickweir.operators.joins import null_safe_join
from clickweir.sinks.dated_table import event_date_filter
from clickweir.sinks.folders import read_folders, overwrite_date_partitions
from clickweir.sinks.keyed_table import KeyedTable

_GRAIN = ("event_date", "event_type")


class DailyFigures:
    """Event counts and exact distinct user counts per UTC date and event type, in a date-partitioned Parquet table.

    Distinct counts are not additive, so the underlying per-user counts are stored in ``<root>/_users``, which
    Parquet readers ignore.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        user_counts_schema = StructType.fromDDL(
            "event_date date, event_type string, user_id string, events bigint"
        )
        self._users = KeyedTable(
            spark, f"{root}/_users", [*_GRAIN, "user_id"], user_counts_schema
        )

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(
            "event_date date, event_type string, total_count bigint, total_users bigint"
        )
        return read_folders(self.spark, [self.root], schema).select(*schema.names)

    def apply(self, events: DataFrame, delivery: str) -> DataFrame:
        """Merge a delivery, overwriting only the affected date partitions. Idempotent per delivery name.

        Returns the metrics for those dates, with ``old_count`` as the event count excluding this delivery.
        """
        user_counts = (
            filter_timed_events(events)
            .groupBy(
                utc_date("event_time").alias("event_date"), "event_type", "user_id"
            )
            .agg(F.count("*").alias("events"))
            .sortWithinPartitions("event_date")
        )
        delivery_counts = self._users.rows_of([self._users.add(user_counts, delivery)])
        date_filter = event_date_filter(delivery_counts)
        metrics = F.sum("events").alias("total_count"), F.count("user_id").alias(
            "total_users"
        )
        overwrite_date_partitions(
            self._users.read().filter(date_filter).groupBy(*_GRAIN).agg(*metrics),
            self.root,
        )

        added_counts = delivery_counts.groupBy(*_GRAIN).agg(
            F.sum("events").alias("added")
        )
        return null_safe_join(
            self.read().filter(date_filter), added_counts, _GRAIN, "left"
        ).select(
            *_GRAIN,
            (F.col("total_count") - coalesce_zero("added")).alias("old_count"),
            "total_count",
            "total_users",
        )

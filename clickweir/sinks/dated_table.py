"""A plain Parquet table, partitioned by event date, that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir import storage
from clickweir.sinks.folders import overwrite_date_partitions
from clickweir.sinks.keyed_table import KeyedTable, Merge

# Publishing rewrites whole partitions. To limit write amplification, a running stream checks at this interval and
# publishes only once the pending changes reach this fraction of the rows in the affected partitions.
PUBLISH_CHECK_INTERVAL_MERGES = 10
PUBLISH_THRESHOLD_RATIO = 0.5

# 15 October 1582. Earlier dates can shift during Parquet predicate pushdown, so they are compared as epoch days.
_FIRST_GREGORIAN_DAY = -141_427


def event_date_filter(df: DataFrame) -> Column:
    """Build a predicate matching the event dates in ``df``, including null. It uses an IN list to allow pruning.

    The list is bounded by the calendar. It is collected as epoch days, as bad timestamps can overflow Python dates.
    """
    date = F.col("event_date")
    distinct_days = {
        day for (day,) in df.select(F.unix_date(date)).distinct().collect()
    }
    days = sorted(distinct_days - {None})
    if days and days[0] < _FIRST_GREGORIAN_DAY:
        predicate = F.unix_date(date).isin(days)
    else:
        predicate = date.isin([F.date_from_unix_date(F.lit(day)) for day in days])
    return predicate | date.isNull() if None in distinct_days else predicate


class DatePartitionedTable:
    """The partitions ``<root>/event_date=<date>``, readable by any Parquet reader.

    A micro-batch writes only its own rows, to a keyed table in ``<root>/_changes`` that other readers ignore.
    ``publish`` rewrites from there the dates touched since it last finished, and ``<root>/_published`` records how far
    it got. A partition is never rebuilt from itself, so a failure in the middle of replacing it loses nothing.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.changes = KeyedTable(
            spark, f"{root}/_changes", ["event_date", *keys], schema
        )
        self._published = f"{root}/_published"
        storage.make_folder(spark, root)

    def upsert_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch by event date and keys, publishing once enough changes are pending."""
        merge = self.changes.upsert_batch(batch, batch_id)
        if merge.version % PUBLISH_CHECK_INTERVAL_MERGES == 0:
            pending_df = self.changes.rows_of(self._pending())
            if (
                pending_df.count()
                >= PUBLISH_THRESHOLD_RATIO
                * self._partitions().filter(event_date_filter(pending_df)).count()
            ):
                self.publish()

    def publish(self) -> None:
        """Rewrite the partitions that have pending changes."""
        if pending := self._pending():
            overwrite_date_partitions(
                self.changes.read().filter(
                    event_date_filter(self.changes.rows_of(pending))
                ),
                self.root,
            )
            storage.make_folder(self.spark, f"{self._published}/{pending[-1].version}")

    def read(self) -> DataFrame:
        """Return the current snapshot, including unpublished changes."""
        return (self.changes.read() if self._pending() else self._partitions()).select(
            *self.schema.names
        )

    def _partitions(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.root)

    def _pending(self) -> list[Merge]:
        return self.changes.merges(
            after=max(
                map(int, storage.list_children(self.spark, self._published)), default=0
            )
        )

"""Scratch storage for the intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.workspace import Workspace

# Broadcast threshold: about 100 MB at a few integers per entry.
MAX_BROADCAST_ENTRIES = 2_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchWorkspace(Workspace):
    """A workspace that has Spark clean up a step's shuffle files as soon as its output is materialised.

    Relying on garbage collection would let the shuffle files of all steps accumulate on executor disks.
    """

    def store(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().store(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def store_for_join(self, df: DataFrame, entries: Column | None = None) -> DataFrame:
        """Materialise a narrow ``df`` and add a broadcast hint if it has few enough entries. Otherwise joins shuffle.

        ``entries`` gives the number of entries per row, which defaults to one.
        """
        stored_df, metrics = self.store_measured(
            df, entries=F.count("*") if entries is None else F.sum(entries)
        )
        return (
            F.broadcast(stored_df)
            if (metrics["entries"] or 0) <= MAX_BROADCAST_ENTRIES
            else stored_df
        )

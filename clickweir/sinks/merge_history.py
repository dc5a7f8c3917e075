"""Audit log for a keyed table: insert and update counts per merge, and the resulting table totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.measures import coalesce_zero
from clickweir.sinks.keyed_table import ADD, VERSION, KeyedTable, Merge

_HISTORY_SCHEMA = "version bigint, merge_id string, inserted_keys bigint, updated_keys bigint, table_rows bigint, table_total bigint"


def record_merges(table: KeyedTable, measure: str) -> DataFrame:
    """Write an audit record for each unrecorded merge and return the full history.

    Distinguishing inserts from updates requires a table scan. Running it here, once for all new merges, keeps it
    out of the micro-batches. A retried merge is committed once, so it gets one record. ``table_total`` is the sum of
    the integer column ``measure``.
    """
    history = KeyedTable(
        table.spark,
        f"{table.root}/_history",
        ["version"],
        StructType.fromDDL(_HISTORY_SCHEMA),
    )
    last_version = max((int(entry.merge_id) for entry in history.merges()), default=0)
    new_merges = table.merges(after=last_version)
    if new_merges:
        history.upsert(
            _compute_merge_metrics(table, measure, last_version, new_merges),
            str(new_merges[-1].version),
        )
    return history.read()


def _compute_merge_metrics(
    table: KeyedTable, measure: str, last_version: int, merges: list[Merge]
) -> DataFrame:
    version = F.col(VERSION)
    value = coalesce_zero(measure)
    changes_df = (
        table.read(as_of=last_version)
        .withColumn(VERSION, F.lit(last_version))
        .unionByName(table.rows_of(merges))
    )

    # A key has at most one row per merge. Its value is the sum of its rows from the latest replacement onwards.
    key_window = Window.partitionBy(*table.keys).orderBy(version)
    is_replacement = ~version.isin(
        [merge.version for merge in merges if merge.kind == ADD]
    )
    replaced_sum = F.last(
        F.when(is_replacement, F.col("_sum") - value), ignorenulls=True
    ).over(key_window)
    metrics_df = (
        changes_df.withColumn("_sum", F.sum(value).over(key_window))
        .withColumn("_after", F.col("_sum") - coalesce_zero(replaced_sum))
        .withColumn("_before", F.lag("_after").over(key_window))
        .groupBy(version.alias("version"))
        .agg(
            F.count_if(F.col("_before").isNull()).alias("inserted_keys"),
            F.count("_before").alias("updated_keys"),
            F.sum(F.col("_after") - coalesce_zero("_before")).alias("growth"),
        )
    )

    # From here on there is one row per merge, including empty merges.
    merge_structs = (
        F.struct(
            F.lit(merge.version).alias("version"),
            F.lit(merge.merge_id).alias("merge_id"),
        )
        for merge in merges
    )
    version_window = Window.orderBy("version")
    return (
        metrics_df.join(
            table.spark.range(1).select(F.inline(F.array(*merge_structs))),
            "version",
            "full",
        )
        .fillna(0)
        .withColumn("table_rows", F.sum("inserted_keys").over(version_window))
        .withColumn("table_total", F.sum("growth").over(version_window))
        .filter(F.col("version") > last_version)
    )

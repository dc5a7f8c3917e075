"""Stateful streaming aggregation with a user-defined update function.

Prefer ``run_stateful_aggregation``, which takes column expressions and runs entirely in the JVM. For logic that
expressions cannot represent, ``aggregate_with_python_state`` takes a Python function, at the cost of one call per
updated key per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from clickweir.operators.joins import null_safe_join
from clickweir.sinks.folders import computed_once
from clickweir.sinks.keyed_table import KeyedTable
from clickweir.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    require_checkpoint,
    run_stream,
)

ROWS_PER_DIGEST = 500_000

# Number of hash buckets for Python state. Changing it makes the state in existing checkpoints unreachable.
_KEY_GROUPS = 1024


@dataclass(frozen=True)
class StateSpec:
    """Defines how per-key state is initialized and updated from a stream.

    keys: the grouping columns; null is a valid key.
    start: the state fields, each mapped to its typed initial value.
    digest: named aggregates over a key's rows in one micro-batch. They are partially aggregated before the shuffle,
        so hot keys do not cause skew.
    update: takes the state and the batch aggregates as struct columns and returns the changed fields. Any
        expression is allowed; it need not be associative.
    mergeable: true if a single update with the aggregates of all rows is equivalent to one update per micro-batch.
    """

    keys: Sequence[str]
    start: Mapping[str, Column]
    digest: Mapping[str, Column]
    update: Callable[[Column, Column], Mapping[str, Column]]
    mergeable: bool = False


def run_stateful_aggregation(
    stream_df: DataFrame,
    spec: StateSpec,
    output_path: str,
    checkpoint: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> KeyedTable:
    """Apply ``spec`` to each micro-batch and upsert the full state of every key in the batch into ``output_path``.

    State never expires and is recovered on a restart from ``checkpoint``. A mergeable spec keeps its aggregates in
    Spark's state store, so the cost of a micro-batch depends only on the keys it updates. Otherwise the output table
    serves as the state, and each micro-batch looks up its keys there.
    """
    spark = stream_df.sparkSession
    initial_state = F.struct(*_alias_columns(spec.start))
    table = KeyedTable(
        spark,
        output_path,
        spec.keys,
        stream_df.select(*spec.keys, *_alias_columns(spec.start)).schema,
    )
    state = F.col("_record")
    updates = spec.update(state, F.col("_digest"))
    if unknown_fields := sorted(set(updates) - set(spec.start)):
        raise ValueError(
            f"the rule updates fields that have no starting value: {', '.join(unknown_fields)}"
        )
    if not table.is_empty():
        require_checkpoint(spark, checkpoint, output_path)
    state_cols = _alias_columns(
        {name: updates.get(name, state[name]) for name in spec.start}
    )

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*spec.keys).agg(
            F.struct(*_alias_columns(spec.digest)).alias("_digest")
        )

    def update_state(batch_df: DataFrame, batch_id: int) -> None:
        agg_df = aggregate_by_key(batch_df)
        with computed_once(agg_df):
            state_df = table.look_up(agg_df).select(
                *spec.keys, F.struct(*spec.start).alias("_record")
            )
            joined_df = null_safe_join(agg_df, state_df, spec.keys, "left").withColumn(
                "_record", F.coalesce(state, initial_state)
            )
            table.upsert_batch(
                joined_df.select(*spec.keys, *state_cols).sortWithinPartitions(
                    *spec.keys
                ),
                batch_id,
            )

    if spec.mergeable:
        updated_df = (
            aggregate_by_key(stream_df)
            .withColumn("_record", initial_state)
            .select(*spec.keys, *state_cols)
        )
        run_stream(
            updated_df,
            table.upsert_batch,
            mode="update",
            checkpoint=checkpoint,
            schedule=schedule,
        )
    else:
        run_stream(
            stream_df,
            update_state,
            mode="append",
            checkpoint=checkpoint,
            schedule=schedule,
        )
    return table


@dataclass(frozen=True)
class PythonStateSpec:
    """The equivalent of ``StateSpec`` for Python functions.

    keys: the grouping columns.
    state_schema, start: the state's schema and initial values.
    digest: pre-aggregates a pandas DataFrame spanning multiple keys into a few rows of ``digest_schema``, including
        the key columns. It runs before the shuffle, which keeps a hot key from overloading one task.
    update: takes the state and one partial aggregate for its key and returns the new state. Partial aggregates
        arrive in no particular order.
    """

    keys: Sequence[str]
    state_schema: StructType
    start: tuple
    digest_schema: StructType
    digest: Callable[[pd.DataFrame], pd.DataFrame]
    update: Callable[[tuple, Row], tuple]


def aggregate_with_python_state(
    stream_df: DataFrame, spec: PythonStateSpec
) -> DataFrame:
    """Return an update-mode stream of ``(*keys, *state)`` with one row per updated key per micro-batch.

    State is stored in the checkpoint, which must use RocksDB, and never expires. Spark's overhead for passing a group
    to Python far exceeds the cost of an update, so keys are bucketed by hash. Each key is an entry in its bucket's map
    state, and a micro-batch reads and writes only the entries for its own keys.
    """
    key_schema = StructType([spec.digest_schema[key] for key in spec.keys])
    output_schema = StructType(
        [*(stream_df.schema[key] for key in spec.keys), *spec.state_schema]
    )
    # The closures below are serialized to executors. Capture only the spec's fields so they don't need this package.
    initial_state = spec.start
    pre_aggregate = spec.digest
    update = spec.update
    state_schema = spec.state_schema
    partial_agg_row = Row(*spec.digest_schema.names)
    output_row = Row(*output_schema.names)

    def pre_aggregate_partition(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_PER_DIGEST:
                yield pre_aggregate(pd.concat(buffer))
                buffer = []
        if buffer:
            yield pre_aggregate(pd.concat(buffer))

    class BucketedStateProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.stored = handle.getMapState("record", key_schema, state_schema)

        def handleInputRows(
            self, key: tuple, rows: Iterator[Row], timerValues: object
        ) -> Iterator[Row]:
            updates = {}
            for row in rows:
                state_key = tuple(row[name] for name in key_schema.names)
                # Keys may contain lists or NaN, which don't work as dict keys, so index by their repr.
                key_repr = repr(state_key)
                state = (
                    updates[key_repr][1]
                    if key_repr in updates
                    else self.stored.getValue(state_key) or initial_state
                )
                updates[key_repr] = state_key, update(state, partial_agg_row(*row[:-1]))
            for state_key, state in updates.values():
                self.stored.updateValue(state_key, state)
                yield output_row(*state_key, *state)

    partial_agg_df = stream_df.mapInPandas(pre_aggregate_partition, spec.digest_schema)
    grouped = partial_agg_df.withColumn(
        "_group", F.pmod(F.xxhash64(*spec.keys), F.lit(_KEY_GROUPS))
    ).groupBy("_group")
    return grouped.transformWithState(
        BucketedStateProcessor(), output_schema, "Update", "None"
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]

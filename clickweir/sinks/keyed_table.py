"""Merge-on-read upserts for plain Parquet, which has no native MERGE.

Each merge writes only its own rows to a new versioned folder, and reads combine the folders by key. Write cost
therefore scales with the micro-batch rather than the table, and files that are being read are never rewritten.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickweir import storage
from clickweir.operators.joins import null_safe_join
from clickweir.operators.ranking import latest_per_key
from clickweir.sinks.folders import (
    SAFE_NAME_PATTERN,
    validate_name,
    consume_batch,
    is_complete,
    read_folders,
    write_folder,
)

# Merge kinds: UPSERT replaces a key's values, ADD increments them, and BASE is a full snapshot as of its version.
UPSERT, ADD, BASE = "upsert", "add", "base"
VERSION = "_version"

# Compaction rewrites the whole table. To limit write amplification, it is deferred until the merges since the last
# base snapshot reach this fraction of its size in bytes, or until there are this many folders to list.
COMPACTION_THRESHOLD_RATIO = 0.25
COMPACTION_THRESHOLD_FOLDERS = 1_000

# Lookups with up to this many distinct values of the leading key push an IN predicate down to Parquet.
MAX_PUSHDOWN_KEYS = 200

_FOLDER_NAME_PATTERN = re.compile(
    rf"v(\d+)_({UPSERT}|{ADD}|{BASE})_({SAFE_NAME_PATTERN.pattern})"
)


def batch_id_of(merge_id: Column) -> Column:
    """Extract the micro-batch ID from a streaming merge ID."""
    return F.substring_index(merge_id, ".", -1).cast("bigint")


@dataclass(frozen=True)
class Merge:
    """Metadata for one versioned folder of a keyed table."""

    version: int
    kind: str
    merge_id: str
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A table that is unique on ``keys``, with null treated as a regular key value.

    Merges are idempotent: a merge ID that is already committed is skipped. Keys must be unique within a merge, and
    concurrent writers are not supported. Every ``compact_after`` merges, if enough has changed, the table is
    compacted into a base snapshot to keep reads fast. This class never deletes data; a retention job can call
    ``superseded`` to find the folders that readers no longer need.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    schema: StructType | None = None
    compact_after: int = 30

    def upsert(self, df: DataFrame, merge_id: str) -> Merge:
        """Upsert ``df``, replacing rows with matching keys and inserting the rest."""
        return self._applied(merge_id) or self._write(df, UPSERT, merge_id)

    def add(self, df: DataFrame, merge_id: str) -> Merge:
        """Increment the stored values by those in ``df``, inserting any new keys."""
        return self._applied(merge_id) or self._write(df, ADD, merge_id)

    def upsert_batch(self, batch: DataFrame, batch_id: int) -> Merge:
        """Apply ``upsert`` as a ``foreachBatch`` sink."""
        return self._merge_batch(batch, batch_id, UPSERT)

    def add_batch(self, batch: DataFrame, batch_id: int) -> Merge:
        """Apply ``add`` as a ``foreachBatch`` sink."""
        return self._merge_batch(batch, batch_id, ADD)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot at version ``as_of``."""
        return self._combine(self._needed(as_of), self.rows_of)

    def is_empty(self) -> bool:
        return not self._needed()

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on its key columns, which must include the leading key.

        Rows are filtered before versions are combined. For small lookups, pushdown skips most non-matching rows.
        """
        join_keys = [key for key in self.keys if key in lookup_df.columns]
        keys_df = lookup_df.select(*join_keys)
        predicate = _key_pushdown_filter(lookup_df, self.keys[0])

        def scan(merges: list[Merge]) -> DataFrame:
            return null_safe_join(
                self.rows_of(merges).filter(predicate), keys_df, join_keys, "semi"
            )

        return self._combine(self._needed(), scan)

    def rows_of(self, merges: Sequence[Merge]) -> DataFrame:
        """Read the rows written by ``merges``, including the version column."""
        schema = self.schema and StructType(
            [*self.schema, StructField(VERSION, LongType())]
        )
        return read_folders(self.spark, [merge.folder for merge in merges], schema)

    def merges(self, after: int = 0) -> list[Merge]:
        """List the committed merges newer than version ``after``, oldest first."""
        candidates = [
            merge
            for merge in self._folders()
            if merge.version > after and merge.kind != BASE
        ]
        return [merge for merge in candidates if is_complete(self.spark, merge.folder)]

    def compact(self) -> None:
        """Write the current rows as a base snapshot, sorted to enable data skipping on the leading key."""
        active_merges = self._needed()
        if len(active_merges) > 1:
            version = active_merges[-1].version
            self._store(
                self.read(version).sortWithinPartitions(*self.keys),
                self._merge(version, BASE, "compacted"),
            )

    def superseded(self) -> list[str]:
        """List folders older than the latest base. The merge just before it is kept, as a retry may look up its ID."""
        min_active_version = min((merge.version for merge in self._needed()), default=0)
        return [
            merge.folder
            for merge in self._folders()
            if merge.version < min_active_version
        ]

    def _merge(self, version: int, kind: str, merge_id: str) -> Merge:
        return Merge(
            version,
            kind,
            merge_id,
            f"{self.root}/v{version:010d}_{kind}_{validate_name(merge_id)}",
        )

    def _folders(self) -> list[Merge]:
        """List all folders, committed or not, in creation order."""
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                storage.list_children(self.spark, self.root),
            ),
        )
        merges = [self._merge(int(match[1]), match[2], match[3]) for match in matches]
        return sorted(merges, key=lambda merge: (merge.version, merge.kind == BASE))

    def _needed(self, as_of: int | None = None) -> list[Merge]:
        """Return the latest base snapshot, if any, and the committed merges after it."""
        active_merges = []
        for merge in reversed(self._folders()):
            if (as_of is None or merge.version <= as_of) and is_complete(
                self.spark, merge.folder
            ):
                active_merges.append(merge)
                if merge.kind == BASE:
                    break
        return active_merges[::-1]

    def _applied(self, merge_id: str) -> Merge | None:
        attempts = (
            merge
            for merge in self._folders()
            if merge.merge_id == merge_id and merge.kind != BASE
        )
        return next(
            (merge for merge in attempts if is_complete(self.spark, merge.folder)), None
        )

    def _merge_batch(self, batch: DataFrame, batch_id: int, kind: str) -> Merge:
        # Batch IDs start at 0 for each checkpoint. The query ID, stored in the checkpoint, disambiguates them.
        query_id = (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        )
        merge_id = f"{query_id}.{batch_id}"
        existing_merge = self._applied(merge_id)
        if existing_merge:
            consume_batch(batch)
        return existing_merge or self._write(batch, kind, merge_id)

    def _write(self, df: DataFrame, kind: str, merge_id: str) -> Merge:
        # A failed write keeps its version number and is never read.
        merge = self._merge(
            max((merge.version for merge in self._folders()), default=0) + 1,
            kind,
            merge_id,
        )
        self._store(df, merge)
        if merge.version % self.compact_after == 0 and self._worth_compacting():
            self.compact()
        return merge

    def _worth_compacting(self) -> bool:
        base_size, *delta_sizes = (
            storage.get_content_summary(self.spark, merge.folder).bytes
            for merge in self._needed()
        )
        return (
            sum(delta_sizes) >= COMPACTION_THRESHOLD_RATIO * base_size
            or len(delta_sizes) >= COMPACTION_THRESHOLD_FOLDERS
        )

    def _store(self, df: DataFrame, merge: Merge) -> None:
        if self.schema:
            df = df.select(
                *(F.col(field.name).cast(field.dataType) for field in self.schema)
            )
        write_folder(
            df.withColumn(VERSION, F.lit(merge.version).cast("bigint")), merge.folder
        )

    def _combine(
        self, merges: list[Merge], scan: Callable[[list[Merge]], DataFrame]
    ) -> DataFrame:
        snapshot_df = scan(merges[:1])
        value_cols = [
            name for name in snapshot_df.columns if name not in (*self.keys, VERSION)
        ]
        for kind, group in itertools.groupby(merges[1:], key=lambda merge: merge.kind):
            union_df = snapshot_df.unionByName(scan(list(group)))
            if kind == ADD:
                sums = (F.sum(name).alias(name) for name in value_cols)
                merged_df = union_df.groupBy(*self.keys).agg(
                    F.max(VERSION).alias(VERSION), *sums
                )
            else:
                merged_df = latest_per_key(union_df, self.keys, VERSION)
            snapshot_df = merged_df.select(*snapshot_df.columns)
        return snapshot_df.drop(VERSION)


def _key_pushdown_filter(df: DataFrame, key: str) -> Column:
    """Build an IN predicate for the ``key`` values in ``df``. Match all rows if they are too many or unsupported."""
    if not isinstance(df.schema[key].dataType, (StringType, IntegralType)):
        return F.lit(True)
    values = {
        value for (value,) in df.select(key).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    }
    # Invalid UTF-8 strings do not round-trip through Python.
    if len(values) > MAX_PUSHDOWN_KEYS or any(
        "\ufffd" in str(value) for value in values
    ):
        return F.lit(True)
    predicate = F.col(key).isin(sorted(values - {None}))
    return predicate | F.col(key).isNull() if None in values else predicate

"""Assign rows to named shards with Maglev consistent hashing, using only DataFrame operations.

Each shard has its own preference list over the slots of a prime-sized lookup table, and the shards claim their most
preferred free slot in round-robin order. Slot counts therefore differ by at most one, and few slots are reassigned when
a shard is added or removed. See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Allow at least 100 slots per shard. Assignments are stable only while the table size is unchanged.
DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_003


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def fill_slots(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result depends on the shard names, not on their order or any data."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(
            f"between 1 and {slots} shards with different names are needed"
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = itertools.cycle(
        [(shard, _preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in itertools.islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the lookup table as a DataFrame of ``slot, shard``."""
    index_by_shard = {shard: str(index) for index, shard in enumerate(shards)}
    # A single literal is sent to the JVM in one call, and reading it needs no Python worker.
    shard_indices = F.split(
        F.lit(",".join(index_by_shard[shard] for shard in fill_slots(shards, slots))),
        ",",
    ).cast("array<int>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(shard_indices).alias("slot", "owner"))
        .select(
            F.col("slot").cast("long"),
            F.get(F.lit(list(shards)), "owner").alias("shard"),
        )
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle. Rows with equal keys, including nulls, get the same shard.

    The broadcast lookup table has ``slots`` rows regardless of the input size.
    """
    with_slot = df.withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(slots))).drop(
        "shard"
    )
    lookup = F.broadcast(build_lookup_table(df.sparkSession, shards, slots))
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"], "left").drop(
        lookup["slot"]
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write ``df`` to ``shard=<name>`` partitions under ``path``, which must not exist yet, and read it back.

    Large shards are written by multiple tasks. Empty shards get no partition directory.
    """
    sharded = assign_shards(df, shards, keys, slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def find_rows_to_move(
    sharded: DataFrame, shards: Sequence[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return the rows whose assignment changes when resharding to ``shards``, with the target as ``new_shard``."""
    lookup = build_lookup_table(sharded.sparkSession, shards, slots).withColumnRenamed(
        "shard", "new_shard"
    )
    return (
        sharded.drop("new_shard")
        .join(F.broadcast(lookup), "slot")
        .filter(F.col("shard") != F.col("new_shard"))
    )


def _preferences(shard: str, slots: int) -> Iterator[int]:
    """Generate a slot permutation with a start and step hashed from the shard name. A prime ``slots`` prevents repeats."""
    digest = hashlib.sha256(shard.encode()).digest()
    start = int.from_bytes(digest[:8], "big") % slots
    step = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    return ((start + rank * step) % slots for rank in range(slots))

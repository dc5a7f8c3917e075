"""Detection of redelivered files and duplicate events that would be double-counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import coalesce_zero
from clickweir.operators.conform import filter_not_null
from clickweir.operators.hot_keys import skew_aware_lookup_join, with_group_totals
from clickweir.operators.joins import null_safe_join
from clickweir.schemas import EVENT_FIELDS
from clickweir.workspace import Workspace

# Broadcasting the IDs of this many candidate files and their originals takes a few hundred megabytes.
MAX_BROADCAST_CANDIDATES = 5_000_000


def find_redelivered_files(
    events: DataFrame,
    row_hash: Column | None = None,
    max_broadcast_candidates: int = MAX_BROADCAST_CANDIDATES,
) -> DataFrame:
    """Return ``(file_id, original_file_id, row_count)`` for each file that duplicates an earlier one.

    Files are duplicates if they contain the same multiset of events, in any order. The original is the file that
    landed first, with ties broken by the smallest ID.

    One pass computes a fingerprint per file. Only files with matching fingerprints are then compared row by row, each
    against the earliest in its group. ``row_hash`` therefore affects the comparison cost, but never the result.
    """
    workspace = Workspace(events.sparkSession, "redelivery")
    row_hash = F.xxhash64(*EVENT_FIELDS) if row_hash is None else row_hash
    fingerprints = workspace.store(
        events.groupBy("file_id").agg(
            F.count("*").alias("row_count"),
            F.min("landed_at").alias("landed_at"),
            F.bit_xor(row_hash).alias("hash_xor"),
            # Pairs of identical rows cancel out in the XOR. Summing the high bits captures them without overflowing.
            F.sum(F.shiftright(row_hash, 40)).alias("hash_sum"),
        )
    )

    duplicates = None
    while True:
        candidates, candidate_metrics = workspace.store_measured(
            _find_duplicate_candidates(fingerprints), files=F.count("*")
        )
        file_ids = candidates.select(
            F.explode(F.array("file_id", "original_file_id")).alias("file_id")
        )
        # Above the threshold, rows from unrelated files are filtered out only after the first shuffle.
        can_broadcast = candidate_metrics["files"] <= max_broadcast_candidates
        events_to_compare = (
            events.join(F.broadcast(file_ids), "file_id", "semi")
            if can_broadcast
            else events
        )
        compared, comparison_metrics = workspace.store_measured(
            _compare_candidate_files(events_to_compare, candidates),
            different=F.count_if("differs"),
        )
        confirmed = compared.filter(~F.col("differs")).select(
            "file_id", "original_file_id", "row_count"
        )
        duplicates = (
            confirmed if duplicates is None else duplicates.unionByName(confirmed)
        )
        if not comparison_metrics["different"]:
            return duplicates
        # Files that matched the earliest only through a hash collision may still be duplicates of each other.
        fingerprints = compared.filter("differs").select(*fingerprints.columns)


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    original_file_id = F.min_by("file_id", F.struct("landed_at", "file_id")).alias(
        "original_file_id"
    )
    with_original = with_group_totals(
        fingerprints, ["row_count", "hash_xor", "hash_sum"], original_file_id
    )
    return with_original.filter(F.col("file_id") != F.col("original_file_id"))


def _compare_candidate_files(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare each candidate file with its original and add a ``differs`` flag.

    Both files have the same row count, so checking one direction is enough. Raw rows are never partitioned by file
    alone, so the comparison of a very large file is spread across many tasks.
    """
    event_counts = events.groupBy("file_id", *EVENT_FIELDS).agg(
        F.count("*").alias("times")
    )
    file_pairs = candidates.select("file_id", "original_file_id", "row_count")
    candidate_rows = filter_not_null(
        skew_aware_lookup_join(event_counts, file_pairs, ["file_id"], "row_count"),
        "original_file_id",
    )
    original_rows = event_counts.withColumnsRenamed(
        {"file_id": "original_file_id", "times": "original_times"}
    )
    mismatch_flags = (
        null_safe_join(
            candidate_rows, original_rows, ["original_file_id", *EVENT_FIELDS], "left"
        )
        .groupBy("file_id")
        .agg(
            F.bool_or(~F.col("times").eqNullSafe(F.col("original_times"))).alias(
                "differs"
            )
        )
    )
    return candidates.join(mismatch_flags, "file_id")


def count_duplicate_events(events: DataFrame) -> DataFrame:
    """Count delivered, distinct and duplicate rows per event type, and sum the duration added by duplicates."""
    duplicate_count = F.col("times") - 1
    return (
        events.groupBy(*EVENT_FIELDS)
        .agg(F.count("*").alias("times"))
        .groupBy("event_type")
        .agg(
            F.sum("times").alias("delivered_rows"),
            F.count("*").alias("distinct_events"),
            F.sum(duplicate_count).alias("resent_rows"),
            F.sum(duplicate_count * coalesce_zero("session_duration")).alias(
                "resent_duration"
            ),
        )
    )

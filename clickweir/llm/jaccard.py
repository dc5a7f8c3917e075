"""An exact Jaccard similarity self-join over word n-grams, using vertical partitioning.

Shingles are sorted globally by ascending frequency, and that order is partitioned into fragments. This splits each
document's shingle set into segments, one per fragment. The overlap of two documents is counted per fragment and summed
per pair. See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).

Overlap is only computed for candidate pairs. None of these pruning steps introduces false negatives:

1. Exact deduplication: documents with identical sets are joined through a single representative.
2. Exclusive shingle filter: a set is skipped if too many of its shingles occur in no other set.
3. Prefix and positional filters: two sets must share a prefix shingle early enough to reach the required overlap.
   Boilerplate shared by many documents sorts last, so it generates no candidates.
4. Bitmap filter: the 512-bit parity signatures of the two sets must not differ in too many bits.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.evaluation import evaluate_once
from clickweir.llm.scratch import ScratchWorkspace
from clickweir.llm.shingles import (
    SHINGLE_BITS,
    summarize_shingle_set,
    count_exclusive_shingles,
)
from clickweir.operators.components import connected_components
from clickweir.operators.hot_keys import skew_aware_lookup_join, with_group_totals

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Sets that share a shingle are compared in tiles of about TILE_SETS x TILE_SETS.
TILE_SETS = 1000

# Shingles are ordered by log2 frequency bucket, then by hash. Each bucket is split into four fragments.
_FRAGMENT_SHIFT = SHINGLE_BITS - 2
_PARITY_WORDS = [f"parity_{word}" for word in range(8)]

# With at most this many comparisons left per prefix entry, running them is cheaper than further pruning.
_FEW_COMPARISONS = 1000


class JaccardJoin:
    """Link pairs of ``docs`` whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A text that is null or has no words has an empty set and is never linked. Rows with the same id are deduplicated
    deterministically, and rows with a null id are ignored. Every step is materialized to shared storage, so losing an
    executor only reruns that executor's tasks.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        tile_sets: int = TILE_SETS,
    ):
        if not 0 < threshold <= 1 or words < 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._docs = docs
        self._words = words
        self._tile_sets = tile_sets
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )
        self._scratch = ScratchWorkspace(docs.sparkSession, "jaccard")
        texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
        self._members, total_shingles = self._classes(texts)
        self._segments = self._cut_into_segments(
            self._contenders(texts, total_shingles)
        )
        self._prefixes = self._scratch.store(self._prefix_entries())

    def members(self) -> DataFrame:
        """Return ``doc_id, n_shingles, representative``. The representative is the smallest id with the same set."""
        return self._members.select(
            "doc_id", F.col("size").alias("n_shingles"), "representative"
        )

    def links(self) -> DataFrame:
        """Return all links between representatives as ``left, right, similarity``, with the smaller id on the left.

        The number of links is quadratic in the size of a near-duplicate cluster. ``groups`` avoids enumerating them.
        """
        return self._verified(self._tile_pairs(self._undecided(self._prefixes)))

    def groups(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id``, labelling each connected component with its smallest id.

        Each set is first compared only with the leaders of its prefix shingles, which connects a near-duplicate cluster
        at linear cost. After that, only sets in different components need to be compared. A document without links is
        its own component.
        """
        entries = self._prefixes
        prev_comparisons = math.inf
        components = self._members.select(
            F.col("doc_id").alias("node"), F.col("doc_id").alias("component")
        ).limit(0)
        while True:
            components = self._merged(components, self._leader_pairs(entries))
            entries, remaining = self._scratch.store_measured(
                self._undecided(
                    _with_component(entries.drop("component"), "doc_id", components)
                ),
                entries=F.count("*"),
                comparisons=F.sum(
                    F.when(F.col("outsider"), F.col("sets")).cast("double")
                ),
            )
            if not remaining["entries"]:
                break
            if (
                not _FEW_COMPARISONS * remaining["entries"]
                < remaining["comparisons"]
                < prev_comparisons / 2
            ):
                components = self._merged(components, self._tile_pairs(entries))
                break
            prev_comparisons = remaining["comparisons"]
        labelled_df = _with_component(self.members(), "representative", components)
        return labelled_df.select(
            "doc_id", "n_shingles", F.col("component").alias("component_id")
        )

    def drop_near_duplicates(self) -> DataFrame:
        """Drop the rows of ``docs`` whose component contains a smaller id. All other rows are returned unchanged."""
        duplicates = self.groups().filter(F.col("doc_id") != F.col("component_id"))
        duplicates = self._scratch.store_for_join(
            duplicates.select(F.col("doc_id").alias("duplicate"))
        )
        return self._docs.join(
            duplicates, self._docs["doc_id"] == duplicates["duplicate"], "left_anti"
        )

    def _classes(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return each document's set digest, set size and representative, along with the total shingle count."""
        summaries = texts.select(
            "doc_id", summarize_shingle_set(self._words).alias("set")
        )
        deduplicated_df = (
            summaries.groupBy("doc_id")
            .agg(F.min("set").alias("set"))
            .select("doc_id", "set.*")
        )
        sets, totals = self._scratch.store_measured(
            deduplicated_df, shingles=F.sum("size")
        )
        representative = F.when(F.col("size") > 0, F.col("smallest")).otherwise(
            F.col("doc_id")
        )
        members = with_group_totals(
            sets, ["key", "check"], F.min("doc_id").alias("smallest")
        )
        members = members.select(
            "doc_id", "key", "size", representative.alias("representative")
        )
        return self._scratch.store(members), totals["shingles"] or 0

    def _contenders(self, texts: DataFrame, total_shingles: int) -> DataFrame:
        """Return ``doc_id, size, shingles`` for the representatives that could match a different set."""
        size = F.col("size")
        n_shared = size - F.coalesce("private", F.lit(0))
        candidates = self._scratch.store_for_join(
            self._members.filter(
                (F.col("doc_id") == F.col("representative"))
                & self._reaches(size, 2 * size + 1)
            )
            .join(
                count_exclusive_shingles(texts, self._words, total_shingles),
                "key",
                "left",
            )
            .filter(self._reaches(n_shared, size + n_shared))
            .select("doc_id", "key")
        )
        return self._scratch.store(
            texts.join(candidates, "doc_id")
            .select(
                "doc_id",
                "key",
                evaluate_once(
                    summarize_shingle_set(self._words, with_shingles=True)
                ).alias("set"),
            )
            .filter(F.col("key") == F.col("set.key"))
            .select("doc_id", "set.size", "set.shingles")
            .dropDuplicates(["doc_id"])
        )

    def _cut_into_segments(self, candidates: DataFrame) -> DataFrame:
        """Return, per set and fragment, the global sort keys of the shingles it shares with another candidate."""
        postings = candidates.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = (
            postings.groupBy("shingle")
            .agg(F.count("*").alias("frequency"))
            .filter(F.col("frequency") > 1)
        )
        sort_key = F.col("place")
        frequency_bucket = F.floor(F.log2("frequency"))
        bit_idx = (sort_key % (64 * len(_PARITY_WORDS))).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx % 64)
        parities = (
            F.bit_xor(
                F.when(F.shiftright(bit_idx, 6) == word_idx, bit_mask).otherwise(0)
            ).alias(name)
            for word_idx, name in enumerate(_PARITY_WORDS)
        )
        segments = self._scratch.store(
            skew_aware_lookup_join(
                postings, frequencies, ["shingle"], demand="frequency"
            )
            .filter(F.col("frequency").isNotNull())
            .select(
                "doc_id",
                "size",
                (F.shiftleft(frequency_bucket, SHINGLE_BITS) + F.col("shingle")).alias(
                    "place"
                ),
            )
            .repartition("doc_id")
            .groupBy(
                "doc_id",
                "size",
                F.shiftright(sort_key, _FRAGMENT_SHIFT).alias("fragment"),
            )
            .agg(F.collect_list(sort_key).alias("places"), *parities)
        )
        self._scratch.release(candidates)
        return segments

    def _prefix_entries(self) -> DataFrame:
        """Return one row per set and shared prefix shingle, with the shingle count ``remaining`` from that position."""
        size, n_shared = F.col("size"), F.col("shared")
        min_overlap = F.ceil(size * self._part / self._whole)
        prefix = F.slice(
            "places", 1, F.greatest(n_shared - min_overlap + 1, F.lit(0)).cast("int")
        )
        return (
            self._segments.groupBy("doc_id", "size")
            .agg(
                F.sort_array(F.flatten(F.collect_list("places"))).alias("places"),
                F.sum(F.size("places")).alias("shared"),
                (F.sum(F.col("fragment") * F.size("places")) / size).alias(
                    "commonness"
                ),
                *(F.bit_xor(name).alias(name) for name in _PARITY_WORDS),
            )
            .select("*", F.posexplode(prefix).alias("position", "place"))
            .withColumn("remaining", n_shared - F.col("position"))
            .withColumns({"component": F.col("doc_id"), "outsider": F.lit(True)})
            .drop("places", "position")
        )

    def _undecided(self, entries: DataFrame) -> DataFrame:
        """Keep entries whose shingle spans multiple components, flagging those outside the largest as ``outsider``."""
        shingle_stats = (
            entries.groupBy("place", "component")
            .count()
            .groupBy("place")
            .agg(
                F.sum("count").alias("sets"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
                F.max(F.struct("count", "component"))["component"].alias("largest"),
            )
        )
        return (
            skew_aware_lookup_join(
                entries.drop("sets", "outsiders"),
                shingle_stats,
                ["place"],
                demand="sets",
            )
            .filter(F.col("outsiders") > 0)
            .withColumn("outsider", F.col("component") != F.col("largest"))
            .drop("largest")
        )

    def _leader_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with its shingle's leader.

        The leader is the ``outsider`` entry with the most frequent shingles, which is typically the original document.
        """
        entries = entries.select("place", _build_index_entry().alias("a"))
        leader = F.max(F.when(F.col("a.outsider"), F.col("a"))).alias("b")
        return self._candidates(with_group_totals(entries, ["place"], leader))

    def _tile_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each shingle's ``outsider`` entries with all its entries, in tiles to spread hot keys across tasks."""

        def count_buckets(count_col: str) -> Column:
            return F.ceil(F.col(count_col) / self._tile_sets)

        def assign_bucket(count_col: str) -> Column:
            return F.pmod(F.xxhash64("doc_id"), count_buckets(count_col))

        def explode_buckets(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), count_buckets(count_col) - 1))

        join_keys = ["place", "row", "lane"]
        left_df = (
            entries.filter("outsider")
            .select(
                "place",
                assign_bucket("outsiders"),
                explode_buckets("sets"),
                _build_index_entry(),
            )
            .toDF(*join_keys, "a")
        )
        right_df = entries.select(
            "place",
            explode_buckets("outsiders"),
            assign_bucket("sets"),
            _build_index_entry(),
        ).toDF(*join_keys, "b")
        is_canonical_pair = ~F.col("b.outsider") | (
            F.col("a.doc_id") < F.col("b.doc_id")
        )
        return self._candidates(
            left_df.join(right_df, join_keys).filter(is_canonical_pair)
        )

    def _candidates(self, entry_pairs: DataFrame) -> DataFrame:
        """Return the distinct ``a, b`` id pairs that span two components and pass the positional and bitmap filters."""
        a, b = F.col("a"), F.col("b")
        hamming = sum(
            F.bit_count(a[name].bitwiseXOR(b[name])) for name in _PARITY_WORDS
        )
        max_overlap = F.least(
            a["remaining"],
            b["remaining"],
            F.shiftright(a["shared"] + b["shared"] - hamming, 1),
        )
        is_candidate = (a["component"] != b["component"]) & self._reaches(
            max_overlap, a["size"] + b["size"]
        )
        return (
            entry_pairs.filter(is_candidate)
            .select(a["doc_id"].alias("a"), b["doc_id"].alias("b"))
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the similarity threshold.

        A leader can appear in many pairs, so the join is salted to avoid skew, with its segments replicated per salt.
        """

        def get_segments(side: str) -> DataFrame:
            segments = self._segments.select("doc_id", "fragment", "size", "places")
            return segments.toDF(side, "fragment", f"size_{side}", f"places_{side}")

        salt = F.pmod(
            F.xxhash64("a"), F.ceil(F.col("partners") / self._tile_sets)
        ).alias("lane")
        pairs = self._scratch.store_for_join(
            with_group_totals(pairs, ["b"], size="partners").select("a", "b", salt)
        )
        overlap = F.col("overlap")
        total_size = F.col("sizes")
        return (
            pairs.join(get_segments("a"), "a")
            .join(
                pairs.select("b", "lane").distinct().join(get_segments("b"), "b"),
                ["b", "lane", "fragment"],
            )
            .groupBy("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
            .agg(
                F.sum(F.size(F.array_intersect("places_a", "places_b"))).alias(
                    "overlap"
                )
            )
            .filter(self._reaches(overlap, total_size))
            .select(
                F.least("a", "b").alias("left"),
                F.greatest("a", "b").alias("right"),
                (overlap / (total_size - overlap)).alias("similarity"),
            )
        )

    def _merged(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the candidate ``pairs`` and merge the resulting links into ``components``."""
        links, metrics = self._scratch.store_measured(
            self._verified(pairs).select("left", "right"), links=F.count("*")
        )
        return (
            connected_components(links.union(components))
            if metrics["links"]
            else components
        )

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and combined size meet the threshold, using integer arithmetic."""
        return self._whole * overlap >= self._part * (total_size - overlap)


def _build_index_entry() -> Column:
    return F.struct(
        "commonness",
        "doc_id",
        "component",
        "outsider",
        "size",
        "shared",
        "remaining",
        *_PARITY_WORDS,
    )


def _with_component(df: DataFrame, node: str, components: DataFrame) -> DataFrame:
    labelled_df = df.join(components.withColumnRenamed("node", node), node, "left")
    return labelled_df.withColumn("component", F.coalesce("component", node))

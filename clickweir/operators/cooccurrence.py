"""Exact top-N co-occurring items across baskets, without generating every item pair in long baskets.

Pairs in short baskets are counted directly, with a bounded number of pairs per row. Those counts give every item a
threshold (``bar``): the count of its Nth-ranked companion. Long baskets are searched only for candidates that could
still reach it, and their contribution to a pair is counted by intersecting the two items' bitmaps of long baskets.

The search orders long baskets by size and looks for a pair in the smallest basket that contains both items. From
there on, the pair can gain at most as many baskets as either item has remaining, which is the prefix and positional
filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Also, items of that basket
that appear in exactly the same larger baskets are tied as candidates, so only the first few in tie-break order can
rank in the top N. The longest basket thus yields one such group of candidates, the second longest two, and so on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import coalesce_zero, sum_where
from clickweir.operators.hot_keys import (
    HOT_KEY_ROWS,
    skew_aware_lookup_join,
    apply_with_skew_split,
    with_key_total,
)
from clickweir.operators.ranking import with_global_row_index, top_n_per_group
from clickweir.workspace import Workspace

MAX_SMALL_BASKET_ITEMS = 256
ITEMS_PER_SALT_BUCKET = 500

# Baskets with at least this many items produce many pairs per input byte, so they are repartitioned across more tasks.
MIN_ITEMS_TO_REPARTITION = 32
PAIRS_PER_TASK = 1_000_000

# Number of 64-bit words in one row of an item's bitmap, with one bit per long basket.
BITMAP_WORDS = 16


def top_cooccurring_items(
    df: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    top_n: int,
    min_shared: int,
    short_basket_items: int = MAX_SMALL_BASKET_ITEMS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return ``(item, place, companion, shared)`` for the ``top_n`` items that share the most baskets with each item.

    A pair must share at least ``min_shared`` baskets, and ties go to the smaller companion. Basket keys and items must
    not be null. ``short_basket_items`` and ``hot_key_rows`` tune the execution strategy and never change the result.
    """
    workspace = Workspace(df.sparkSession, "companions")
    baskets = _collect_baskets(
        df.select(*basket_keys, F.col(item_col).alias("item")),
        basket_keys,
        short_basket_items,
        hot_key_rows,
    )
    size = F.col("size")
    is_short = size <= short_basket_items
    needs_repartition = size.between(MIN_ITEMS_TO_REPARTITION, short_basket_items)
    baskets, metrics = workspace.store_measured(
        baskets, size=F.max(size), pairs=sum_where(needs_repartition, size * size / 2)
    )
    repartitioned = baskets.filter(needs_repartition).repartition(
        int(metrics["pairs"] // PAIRS_PER_TASK) + 1
    )

    pairs = _count_short_basket_pairs(
        baskets.filter(is_short & ~needs_repartition).union(repartitioned)
    )
    if (metrics["size"] or 0) > short_basket_items:
        long_members = baskets.filter(~is_short).select(
            *basket_keys, "size", F.col("items")[0].alias("item")
        )
        long_members = workspace.store(
            _with_remaining_baskets(long_members, basket_keys, hot_key_rows)
        )
        candidates = _contenders(
            workspace.store(pairs), long_members, basket_keys, top_n, min_shared
        )
        pairs = _add_long_basket_counts(
            candidates,
            workspace.store(
                _build_basket_bitmaps(long_members, basket_keys, workspace)
            ),
        )
    return _top_pairs_per_item(pairs, top_n, min_shared).select(
        "item", "place", "companion", "shared"
    )


def _top_pairs_per_item(pairs: DataFrame, top_n: int, min_shared: int) -> DataFrame:
    return top_n_per_group(
        pairs.filter(F.col("shared") >= min_shared),
        ["item"],
        [F.desc("shared"), "companion"],
        top_n,
    )


def _collect_baskets(
    df: DataFrame,
    basket_keys: Sequence[str],
    short_basket_items: int,
    hot_key_rows: int,
) -> DataFrame:
    """Collect the distinct ``items`` and ``size`` of each multi-item basket. Long baskets get one row per item."""

    def collect_items(subset: DataFrame, hot: bool) -> DataFrame:
        members = (subset if hot else subset.repartition(*basket_keys)).distinct()
        return (
            with_key_total(members, basket_keys, "size", F.count("*"), hot=hot)
            .filter(F.col("size") > 1)
            .groupBy(
                *basket_keys,
                "size",
                F.when(F.col("size") > short_basket_items, F.col("item")),
            )
            .agg(F.collect_list("item").alias("items"))
            .select(*basket_keys, "size", "items")
        )

    return apply_with_skew_split(df, basket_keys, collect_items, hot_key_rows)


def _count_short_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Return ``(item, companion, shared)`` counts in both directions, shuffling each pair in one direction only."""
    return (
        baskets.select(F.explode("items").alias("low"), "items")
        .select("low", F.explode("items").alias("high"))
        .filter(F.col("low") < F.col("high"))
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared"))
        .select(
            F.stack(F.lit(2), "low", "high", "high", "low").alias("item", "companion"),
            "shared",
        )
    )


def _with_remaining_baskets(
    members: DataFrame, basket_keys: Sequence[str], hot_key_rows: int
) -> DataFrame:
    """Add the count (``left``) and 128-bit ``signature`` of the item's baskets from this one to the largest.

    A hot item, with too many baskets to sort, gets its total count and a unique signature, so nothing is wrongly pruned.
    """
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), *basket_keys)
    running_window = largest_first.rowsBetween(Window.unboundedPreceding, 0)

    def add_pruning_columns(subset: DataFrame, hot: bool) -> DataFrame:
        if hot:
            item_signature = F.array(
                *(F.xxhash64(F.lit(seed), "item") for seed in (3, 4))
            )
            return with_key_total(
                subset, ["item"], "left", F.count("*"), hot=True
            ).withColumn("signature", item_signature)
        running_hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed), *basket_keys)).over(running_window)
            for seed in (1, 2)
        )
        return subset.withColumns(
            {
                "left": F.row_number().over(largest_first),
                "signature": F.array(*running_hashes),
            }
        )

    return apply_with_skew_split(members, ["item"], add_pruning_columns, hot_key_rows)


def _contenders(
    short_pairs: DataFrame,
    long_members: DataFrame,
    basket_keys: Sequence[str],
    top_n: int,
    min_shared: int,
) -> DataFrame:
    """Return every candidate pair that can rank in an item's top N, with its count of shared short baskets."""
    threshold = F.coalesce("bar", F.lit(min_shared))
    nth_pairs = _top_pairs_per_item(short_pairs, top_n, min_shared).filter(
        F.col("place") == top_n
    )
    item_stats = (
        long_members.groupBy("item")
        .agg(F.count("*").alias("long_baskets"))
        .join(nth_pairs.select("item", F.col("shared").alias("bar")), "item", "full")
    )
    short_candidates = short_pairs.join(item_stats, "item", "left").filter(
        F.col("shared") + coalesce_zero("long_baskets") >= threshold
    )

    # Salt a long basket's probe items into buckets (``lane``), and replicate its eligible companions to every bucket.
    num_buckets = F.ceil(F.col("size") / ITEMS_PER_SALT_BUCKET)
    probe_items = (
        long_members.join(item_stats, "item")
        .filter(F.col("left") >= threshold)
        .select(
            *basket_keys,
            "item",
            "bar",
            F.pmod(F.xxhash64("item"), num_buckets).alias("lane"),
        )
    )
    eligible = long_members.filter(F.col("left") >= min_shared)
    replicated_companions = top_n_per_group(
        eligible, [*basket_keys, "signature"], ["item"], top_n + 1
    ).select(
        *basket_keys,
        F.col("item").alias("companion"),
        "left",
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("lane"),
    )
    can_reach_threshold = (F.col("left") >= threshold) & (
        F.col("item") != F.col("companion")
    )
    long_candidates = probe_items.join(
        replicated_companions, [*basket_keys, "lane"]
    ).filter(can_reach_threshold)
    return (
        short_candidates.select("item", "companion", "shared")
        .unionByName(
            long_candidates.select("item", "companion", F.lit(0).alias("shared"))
        )
        .groupBy("item", "companion")
        .agg(F.max("shared").alias("shared"))
    )


def _build_basket_bitmaps(
    long_members: DataFrame, basket_keys: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Return ``(item, block, bits)`` bitmaps of the long baskets that contain each item, omitting empty blocks."""
    indexed_baskets = with_global_row_index(
        long_members.select(*basket_keys, "size").distinct(),
        basket_keys,
        "number",
        workspace,
    )
    basket_index = F.col("number")
    word_index = F.shiftright(basket_index, 6)
    bit_mask = F.expr("shiftleft(1L, CAST(number % 64 AS INT))")
    words = (
        F.bit_or(F.when(word_index % BITMAP_WORDS == i, bit_mask).otherwise(0))
        for i in range(BITMAP_WORDS)
    )
    return (
        skew_aware_lookup_join(
            long_members.select(*basket_keys, "item"),
            indexed_baskets,
            basket_keys,
            demand="size",
        )
        .groupBy("item", F.floor(word_index / BITMAP_WORDS).alias("block"))
        .agg(F.array(*words).alias("bits"))
    )


def _add_long_basket_counts(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add each pair's long-basket count to ``shared`` by intersecting the two items' bitmaps.

    A pair joins to one row per block of baskets, not one per basket. Adaptive execution handles skew from hot items.
    """
    intersection_size = sum(
        F.bit_count(F.col("bits")[i].bitwiseAND(F.col("its_bits")[i]))
        for i in range(BITMAP_WORDS)
    )
    return (
        pairs.join(bitmaps, "item", "left")
        .join(
            bitmaps.toDF("companion", "block", "its_bits"),
            ["companion", "block"],
            "left",
        )
        .groupBy("item", "companion")
        .agg(
            (F.max("shared") + coalesce_zero(F.sum(intersection_size))).alias("shared")
        )
    )

"""Item-to-item recommendations of unseen pages for each user.

A page's neighbours are all pages viewed within two steps of it, each weighted by its share of those co-occurrences. A
page's score for a user is the sum of its weights in the neighbour lists of the pages that the user has viewed. The
top-scoring unseen pages are recommended, with the most popular ones as a fallback. Pages are identified by their
popularity rank, which is compact and also breaks ties.

A hub page has very many neighbours and very many viewers, so the two are never cross joined. Exact scores are computed
in three phases instead, as in Cao and Wang, "Efficient top-k query calculation in distributed networks" (2004). The
first reads the heads of the lists to set a score threshold for each user (``bar``). The second reads the tails down to
a cutoff (``floor``) below which no page can reach that threshold. The third looks up entries below the cutoff, only for
pages close to the threshold. Candidates that can no longer reach the threshold are pruned between phases.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.analytics.pages import get_page_visits
from clickweir.functions.measures import coalesce_zero
from clickweir.operators.conform import filter_not_null, filter_page_views
from clickweir.operators.hot_keys import skew_aware_lookup_join, with_group_totals
from clickweir.operators.ranking import with_global_row_index, top_n_per_group
from clickweir.workspace import Workspace

# Number of top neighbours in the head of a list. It shifts work between the phases and never changes the result.
HEAD_NEIGHBOURS = 20

# Weights are fixed-point integers at this scale, rounded up, so that sums do not depend on the order of addition.
SHARE_SCALE = 10**9

# Entries below a user's cutoff add less than 1 / _SLACK_PARTS of the threshold to any page's score.
_SLACK_PARTS = 2

# A list up to this multiple of the head size is not split: reading it in full is cheaper than lookups in its tail.
_SHORT_LIST_HEADS = 5

# A head entry is packed into one integer, with the weight in this many low bits and the page in the high bits.
_SHARE_BITS = SHARE_SCALE.bit_length()

# A user's candidates are salted into one bucket (``lane``) per this many viewed pages, to spread them across tasks.
_PAGES_PER_LANE = 500

# Ranks are grouped into blocks that each fit a 64-bit bitmap.
_RANK_BLOCK_SIZE = 64


def recommend_pages(
    history: DataFrame, places: int = 10, head: int = HEAD_NEIGHBOURS
) -> DataFrame:
    """Return ``(user_id, place, pageview_id)`` recommendations for every known user with a page view.

    Only pages that others viewed and the user did not are recommended. A user gets fewer than ``places``
    recommendations only if there are no more such pages.
    """
    if not 0 < places <= _RANK_BLOCK_SIZE:
        raise ValueError(f"places must be between 1 and {_RANK_BLOCK_SIZE}")
    workspace = Workspace(history.sparkSession, "recommend")
    viewed = workspace.store(
        filter_not_null(filter_page_views(history), "user_id")
        .select("user_id", "pageview_id")
        .distinct()
    )
    popularity = viewed.groupBy("pageview_id").agg(F.count("*").alias("viewers"))
    ranks = with_global_row_index(
        popularity, [F.desc("viewers"), "pageview_id"], "page", workspace
    )
    pages, metrics = workspace.store_measured(ranks, pages=F.count("*"))
    model, tails = _build_neighbour_lists(history, pages, head, workspace)

    bucket_counts = viewed.groupBy("user_id").agg(
        F.ceil(F.count("*") / _PAGES_PER_LANE).alias("lanes")
    )
    viewed_with_buckets = viewed.join(
        workspace.store(bucket_counts.filter(F.col("lanes") > 1)), "user_id", "left"
    ).fillna({"lanes": 1})
    head_scores = workspace.store(
        _score_head_neighbours(
            skew_aware_lookup_join(
                viewed_with_buckets, model, ["pageview_id"], "viewers"
            ),
            places,
        )
    )
    scores = _contenders(head_scores, tails, places, workspace)

    may_need_fallback = F.isnull("bar") | (F.col("lanes") > 1)
    seen = head_scores.filter(F.isnull("score") & may_need_fallback)
    fallback_pages = _find_popular_unseen(seen, places, metrics["pages"]).withColumn(
        "score", F.lit(0)
    )
    totals = (
        scores.union(fallback_pages)
        .groupBy("user_id", "page")
        .agg(F.sum("score").alias("score"))
    )
    top_pages = top_n_per_group(
        totals, ["user_id"], [F.desc("score"), "page"], places
    ).drop("score")
    # A page can be recommended to far more users than have viewed it, so always treat the most popular as hot keys.
    return skew_aware_lookup_join(
        top_pages, pages, ["page"], "viewers", hot_key_rows=0
    ).select("user_id", "place", "pageview_id")


def _build_neighbour_lists(
    history: DataFrame, pages: DataFrame, head: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the pages with their packed ``head`` entries and maximum tail score, and the tail entries as rows."""
    page = F.col("pageview_id")
    previous_page = F.col("earlier")
    pairs = workspace.store(
        get_page_visits(history, history=2)
        .select(page, F.explode(F.array("previous_1", "previous_2")).alias("earlier"))
        .filter(page != previous_page)
        .groupBy(
            F.least(page, previous_page).alias("low"),
            F.greatest(page, previous_page).alias("high"),
        )
        .agg(F.count("*").alias("times"))
    )
    for side in ("low", "high"):
        ranks = pages.select(
            page.alias(side), F.col("page").alias(f"{side}_page"), "viewers"
        )
        pairs = skew_aware_lookup_join(pairs, ranks, [side], "viewers").drop(
            side, "viewers"
        )
    both_directions = F.stack(
        F.lit(2), "low_page", "high_page", "high_page", "low_page"
    ).alias("origin", "page")
    score = F.ceil(F.col("times") / F.col("total") * SHARE_SCALE).alias("score")
    pair_counts = workspace.store(pairs.select(both_directions, "times"))
    neighbours = with_group_totals(
        pair_counts, ["origin"], F.sum("times").alias("total")
    )
    max_unsplit_size = _SHORT_LIST_HEADS * head
    neighbours = workspace.store(
        neighbours.select(
            "origin",
            "page",
            score,
            (F.col("group_size") > max_unsplit_size).alias("has_tail"),
        )
    )

    order = [F.desc("score"), "page"]
    in_head = (F.col("place") <= head) | ~F.col("has_tail")
    heads = (
        top_n_per_group(neighbours, ["origin"], order, max_unsplit_size + 1)
        .groupBy("origin")
        .agg(
            F.collect_list(
                F.when(in_head, F.shiftleft("page", _SHARE_BITS) + F.col("score"))
            ).alias("head"),
            F.max(F.when(~in_head, F.col("score"))).alias("tail_top"),
        )
    )
    model = pages.join(heads.withColumnRenamed("origin", "page"), "page", "left")
    long_lists = neighbours.filter("has_tail").drop("has_tail")
    tails = long_lists.join(
        top_n_per_group(long_lists, ["origin"], order, head),
        ["origin", "page"],
        "left_anti",
    )
    return workspace.store(model), workspace.store(tails)


def _score_head_neighbours(seen: DataFrame, places: int) -> DataFrame:
    """Return each user's seen pages with their ``tail_top``, and the head scores that can still reach the threshold.

    A head is shuffled as a single row, unless its entries go to different salt buckets.
    """
    entries = F.col("entries")
    entry = F.col("entry")
    num_buckets = F.col("lanes")
    # Add each seen page to its own list without a score, which excludes it wherever else it appears as a neighbour.
    self_entry = F.array(F.shiftleft("page", _SHARE_BITS))
    all_entries = F.coalesce(F.concat("head", self_entry), self_entry)
    entry_batches = F.when(num_buckets == 1, F.array(all_entries)).otherwise(
        F.transform(all_entries, lambda x: F.array(x))
    )
    weight = entry % (1 << _SHARE_BITS)
    partial_scores = (
        seen.select(
            "user_id", "lanes", "tail_top", F.explode(entry_batches).alias("entries")
        )
        .withColumn("lane", F.shiftright(entries[0], _SHARE_BITS) % num_buckets)
        .repartition("user_id", "lane")
        .withColumn("entry", F.explode(entries))
        .groupBy(
            "user_id", "lane", "lanes", F.shiftright(entry, _SHARE_BITS).alias("page")
        )
        .agg(
            _sum_partial_scores(F.when(weight > 0, weight)),
            F.max(F.when(weight == 0, F.col("tail_top"))).alias("tail_top"),
        )
    )
    return _prune_candidates(partial_scores, F.sum("tail_top"), places)


def _contenders(
    head_scores: DataFrame, tails: DataFrame, places: int, workspace: Workspace
) -> DataFrame:
    """Return partial scores that sum to the exact score of every unseen page that can rank in a user's top ``places``.

    A page pruned in an earlier phase may reappear with an incomplete score, which is still below the threshold.
    """
    score = F.col("score")
    cutoff = F.col("floor")
    max_tail_score = F.col("tail_top")
    num_buckets = F.col("lanes")

    def to_log2_band(value: Column) -> Column:
        return F.floor(F.log2(value))

    user_stats = head_scores.groupBy("user_id").agg(
        F.count(max_tail_score).alias("lists"), F.max("bar").alias("bar")
    )
    user_stats = user_stats.filter(F.col("lists") > 0)
    cutoffs = user_stats.withColumn(
        "floor", F.floor(coalesce_zero("bar") / (_SLACK_PARTS * F.col("lists"))) + 1
    ).drop("bar")
    user_tails = filter_not_null(head_scores, "tail_top").select(
        "user_id", num_buckets, F.col("page").alias("origin"), max_tail_score
    )
    user_tails = workspace.store(
        skew_aware_lookup_join(user_tails, cutoffs, ["user_id"], "lists").drop("lists")
    )

    # Include the score band in the join key, so that a user matches only the tail rows near or above the cutoff.
    above_cutoff = (
        user_tails.filter(max_tail_score >= cutoff)
        .withColumn(
            "band",
            F.explode(F.sequence(to_log2_band(cutoff), to_log2_band(max_tail_score))),
        )
        .join(tails.withColumn("band", to_log2_band(score)), ["origin", "band"])
        .filter(score >= cutoff)
    )
    contributions = head_scores.select("user_id", num_buckets, "page", score).union(
        above_cutoff["user_id", "lanes", "page", "score"]
    )
    # Replicate the user's slack (the most a score can still gain) to every salt bucket, as a row with a null page.
    slack = (
        user_tails.groupBy("user_id", "lanes")
        .agg(F.sum(F.least(max_tail_score, cutoff - 1)).alias("slack"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    )
    partial_scores = (
        contributions.withColumn("lane", F.col("page") % num_buckets)
        .unionByName(slack, allowMissingColumns=True)
        .repartition("user_id", "lane")
        .groupBy("user_id", "lane", "lanes", "page")
        .agg(_sum_partial_scores(score), F.max("slack").alias("slack"))
    )
    candidates = filter_not_null(
        _prune_candidates(partial_scores, F.max("slack"), places), "score"
    )
    candidates = workspace.store(
        candidates.select("user_id", num_buckets, "page", score)
    )

    # A heavy user has both many candidates and many lists, so join to the tails by page first to avoid a cross product.
    unread_tails = user_tails.filter(cutoff > 1)
    candidate_keys = candidates.select("user_id", "page", num_buckets)
    by_list = (
        candidate_keys.filter(num_buckets == 1)
        .join(unread_tails.filter(num_buckets == 1), "user_id")
        .join(tails, ["origin", "page"])
    )
    by_page = (
        candidate_keys.filter(num_buckets > 1)
        .join(tails, "page")
        .join(unread_tails.filter(num_buckets > 1), ["user_id", "origin"])
    )
    score_dfs = (
        candidates,
        by_list.filter(score < cutoff),
        by_page.filter(score < cutoff),
    )
    return functools.reduce(
        DataFrame.union, (df.select("user_id", "page", "score") for df in score_dfs)
    )


def _sum_partial_scores(partial_score: Column) -> Column:
    """Sum the partial scores into ``score``, which is null if any of them is null."""
    return F.when(F.count(partial_score) == F.count("*"), F.sum(partial_score)).alias(
        "score"
    )


def _prune_candidates(
    partial_scores: DataFrame, unread: Column, places: int
) -> DataFrame:
    """Add each salt bucket's threshold as ``bar``, and drop the candidates that cannot reach it.

    The threshold is the score at rank ``places`` in the bucket, so it is a lower bound on the user's own threshold.
    ``unread`` is an aggregate over the bucket that gives the most a score can still gain.
    """
    score_window = Window.partitionBy("user_id", "lane").orderBy(F.desc("score"))
    bucket_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partial_scores.withColumns(
            {
                "bar": F.nth_value("score", places).over(bucket_window),
                "unread": unread.over(bucket_window),
            }
        )
        .filter(
            F.isnull("score")
            | (F.col("score") + coalesce_zero("unread") >= coalesce_zero("bar"))
        )
        .drop("lane", "unread")
    )


def _find_popular_unseen(seen: DataFrame, places: int, page_count: int) -> DataFrame:
    """Return ``(user_id, page)`` rows that include each user's ``places`` most popular unseen pages.

    Unseen ranks are taken from the first block, and from the block after any block that has too few. The work
    therefore scales with the pages users have seen, and avoids a cross join of users and pages.
    """
    block, bits = F.col("block"), F.col("bits")
    seen_bitmaps = seen.groupBy(
        "user_id", F.floor(F.col("page") / _RANK_BLOCK_SIZE).alias("block")
    ).agg(
        F.expr(
            f"bit_or(shiftleft(1L, CAST(pmod(page, {_RANK_BLOCK_SIZE}) AS INT)))"
        ).alias("bits")
    )
    too_few_unseen = _RANK_BLOCK_SIZE - F.bit_count(bits) < places
    candidate_blocks = seen_bitmaps.select(
        "user_id",
        F.explode(F.array(F.lit(0), F.when(too_few_unseen, block + 1))).alias("block"),
    )
    unseen_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(_RANK_BLOCK_SIZE - 1)),
        lambda bit: bits.isNull() | (F.getbit(bits, bit) == 0),
    )
    return (
        filter_not_null(candidate_blocks, "block")
        .distinct()
        .join(seen_bitmaps, ["user_id", "block"], "left")
        .withColumn("gap", F.explode(F.slice(unseen_offsets, 1, places)))
        .select("user_id", (block * _RANK_BLOCK_SIZE + F.col("gap")).alias("page"))
        .filter(F.col("page") < page_count)
    )

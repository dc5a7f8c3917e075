"""Page engagement and navigation analytics.

Within a session, page views are ordered by event time, then page id. Consecutive views of the same page are
collapsed, so reloads and duplicate events do not affect the sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import count_event_type, is_event_type, sum_where
from clickweir.operators.conform import (
    filter_not_null,
    filter_page_views,
    filter_timed_events,
)
from clickweir.operators.cooccurrence import top_cooccurring_items
from clickweir.operators.fixed_point import solve_fixed_point
from clickweir.operators.hot_keys import (
    skew_aware_lookup_join,
    apply_with_skew_split,
    with_key_total,
)
from clickweir.operators.quantiles import exact_median
from clickweir.operators.sequences import collapse_consecutive_duplicates
from clickweir.schemas import SESSION_KEYS
from clickweir.workspace import Workspace

DAMPING = 0.85


def get_page_visits(events: DataFrame, history: int = 1) -> DataFrame:
    """Collapse consecutive duplicate page views in each session and add the previous ``history`` pages to each row."""

    def collapse_repeated_views(views: DataFrame, hot: bool) -> DataFrame:
        return collapse_consecutive_duplicates(
            filter_timed_events(views),
            SESSION_KEYS,
            "event_time",
            "pageview_id",
            history,
            hot=hot,
        )

    return apply_with_skew_split(
        filter_not_null(filter_page_views(events), *SESSION_KEYS),
        SESSION_KEYS,
        collapse_repeated_views,
    )


def compute_page_engagement(events: DataFrame) -> DataFrame:
    """Compute per-page event, distinct user, view, ad click and purchase counts, click rate and exact median duration."""
    page_events = filter_not_null(events, "pageview_id")
    counts = page_events.groupBy("pageview_id").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        count_event_type("page_view").alias("page_views"),
        count_event_type("ad_click").alias("ad_clicks"),
        count_event_type("purchase").alias("purchases"),
    )
    rates = counts.withColumn("click_rate", F.try_divide("ad_clicks", "page_views"))
    medians = exact_median(page_events, ["pageview_id"], "session_duration").toDF(
        "pageview_id", "median_duration"
    )
    return rates.join(medians, "pageview_id", "left")


def find_top_paths(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most frequent three-page paths with their occurrence and session counts. Paths may overlap."""
    path_columns = ["first_page", "second_page", "third_page"]
    sort_order = [F.desc("path_count"), *path_columns]
    visits = get_page_visits(events, history=2)
    return (
        filter_not_null(visits, "previous_2")
        .withColumnsRenamed(
            dict(zip(["previous_2", "previous_1", "pageview_id"], path_columns))
        )
        .groupBy(*path_columns)
        .agg(
            F.count("*").alias("path_count"),
            F.count_distinct(*SESSION_KEYS).alias("session_count"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def find_co_viewed_pages(
    events: DataFrame, top_n: int = 5, min_sessions: int = 2
) -> DataFrame:
    """Return each page's top co-viewed pages by shared session count. Long sessions are not truncated."""
    related_pages = top_cooccurring_items(
        filter_not_null(filter_page_views(events), *SESSION_KEYS),
        SESSION_KEYS,
        "pageview_id",
        top_n,
        min_sessions,
    )
    return related_pages.toDF("pageview_id", "place", "related_page", "shared_sessions")


def compute_page_importance(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the incoming transition count and weighted PageRank of each viewed page.

    The scores are the stationary distribution of a random walk that follows an observed transition with probability
    ``damping``. Otherwise, and always from a page with no outgoing transitions, it teleports to a random page.
    Teleportation is uniform, so it is enough to start one walk on each page, compute the expected visits before the
    first teleport, and normalize them to sum to 1.
    """
    workspace = Workspace(events.sparkSession, "importance")
    transitions = get_page_visits(events).groupBy(
        F.col("previous_1").alias("page"), F.col("pageview_id").alias("next_page")
    )
    pages, edges = _build_page_graph(
        transitions.agg(F.count("*").alias("moves"), F.lit(0).alias("purchases")),
        workspace,
    )

    transition_terms = edges.select(
        F.col("next_node").alias("target"),
        F.col("node").alias("source"),
        (damping * F.col("share")).alias("weight"),
    )
    constant_terms = pages.select(
        F.col("node").alias("target"), F.lit(1.0).alias("weight")
    )
    expected_visits = solve_fixed_point(
        transition_terms.unionByName(constant_terms, allowMissingColumns=True)
    )
    score = F.col("value") / expected_visits.agg(F.sum("value")).scalar()
    return pages.join(expected_visits, "node").select(
        "pageview_id", "moves_in", score.alias("score")
    )


def compute_purchase_probability(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching a purchase from each page, using an absorbing Markov chain.

    A session's views count up to its first purchase. The last view transitions to a purchase state if the session
    has a purchase, and to an exit state otherwise. A page's probability is its share of transitions to the purchase
    state plus the probabilities of its next pages, weighted by their transition shares.
    """
    workspace = Workspace(events.sparkSession, "purchase-probability")
    pages, edges = _build_page_graph(_count_outcome_transitions(events), workspace)

    target = F.col("node").alias("target")
    transition_terms = edges.select(
        target, F.col("next_node").alias("source"), F.col("share").alias("weight")
    )
    constant_terms = pages.select(
        target, (F.col("purchases") / F.col("moves_out")).alias("weight")
    )
    probabilities = solve_fixed_point(
        transition_terms.unionByName(constant_terms, allowMissingColumns=True)
    )
    return pages.join(probabilities, "node").select(
        "pageview_id",
        F.col("moves_out").alias("move_count"),
        F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)).alias(
            "purchase_probability"
        ),
    )


def _build_page_graph(
    transitions: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Build page nodes and edges from the ``moves`` and ``purchases`` counts per ``page`` and ``next_page``.

    A null endpoint marks the start or end of a session. Each page gets a numeric ``node`` id to avoid carrying long
    page ids through every iteration over the edges. An edge's ``share`` is its fraction of the source page's outgoing
    transitions.
    """
    transitions = workspace.store(transitions)
    page = F.col("page")
    next_page = F.col("next_page")
    is_outgoing = F.col("end") == 0
    pages = workspace.store(
        filter_not_null(
            transitions.select(
                "*", F.posexplode(F.array(page, next_page)).alias("end", "pageview_id")
            ),
            "pageview_id",
        )
        .groupBy("pageview_id")
        .agg(
            sum_where(is_outgoing, "moves").alias("moves_out"),
            sum_where(is_outgoing, "purchases").alias("purchases"),
            sum_where(~is_outgoing & page.isNotNull(), "moves").alias("moves_in"),
            F.count("*").alias("links"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    origins = pages.select(
        F.col("pageview_id").alias("page"), "node", "moves_out", "links"
    )
    destinations = pages.select(
        F.col("pageview_id").alias("next_page"),
        F.col("node").alias("next_node"),
        "links",
    )
    edges = skew_aware_lookup_join(
        filter_not_null(transitions, "page", "next_page").drop("purchases"),
        origins,
        ["page"],
        "links",
    )
    edges = edges.select(
        "node", "next_page", (F.col("moves") / F.col("moves_out")).alias("share")
    )
    return pages, skew_aware_lookup_join(
        edges, destinations, ["next_page"], "links"
    ).select("node", "next_node", "share")


def _get_visits_until_purchase(events: DataFrame, hot: bool) -> DataFrame:
    """Return each session's page visits up to its first purchase, with ``bought`` flagging converted sessions."""
    event_time = F.col("event_time")
    is_purchase = F.col("is_purchase")
    session_events = filter_timed_events(events).select(
        *SESSION_KEYS,
        event_time,
        "pageview_id",
        is_event_type("purchase").alias("is_purchase"),
    )
    views = (
        with_key_total(
            session_events,
            SESSION_KEYS,
            "bought_at",
            F.min(F.when(is_purchase, event_time)),
            hot=hot,
        )
        .withColumn("bought", F.col("bought_at").isNotNull())
        .filter(~is_purchase & (~F.col("bought") | (event_time <= F.col("bought_at"))))
    )
    return collapse_consecutive_duplicates(
        views, [*SESSION_KEYS, "bought"], "event_time", "pageview_id", hot=hot
    )


def _count_outcome_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and purchases per ``page`` and ``next_page``. A null ``next_page`` marks a session's end."""
    page = F.col("pageview_id")
    views_and_purchases = filter_not_null(events, *SESSION_KEYS).filter(
        is_event_type("purchase") | (is_event_type("page_view") & page.isNotNull())
    )
    incoming_transition = F.struct(
        F.col("previous_1").alias("page"), page.alias("next_page")
    )
    exit_transition = F.struct(
        F.when(F.col("is_last"), page).alias("page"),
        F.lit(None).cast("string").alias("next_page"),
    )
    return (
        apply_with_skew_split(
            views_and_purchases, SESSION_KEYS, _get_visits_until_purchase
        )
        .select(F.inline(F.array(incoming_transition, exit_transition)), "bought")
        .filter(F.col("page").isNotNull())
        .groupBy("page", "next_page")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("bought") & F.col("next_page").isNull()).alias(
                "purchases"
            ),
        )
    )

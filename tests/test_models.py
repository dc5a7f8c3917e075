"""Evaluate the models on holdout days and on synthetic users with known behaviour."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from clickweir.models import forecast, propensity, recommend, robots, segments
from clickweir.plans import predictions, sql_parts
from clickweir.schemas import EVENT_TYPES
from clickweir.sources.tables import read_table
from clickweir.workspace import Workspace
from tests.awkward_tables import FIRST_DAY, edge_case_rows, write_tables
from tests.helpers import (
    DELIVERED_EVENTS_DDL,
    EVENTS_DDL,
    NOON,
    assert_rows,
    noon_plus,
    make_event,
    make_df,
    records,
    run_sql,
)

pytestmark = pytest.mark.slow

EVENTS_WITH_HOLDOUT_FLAG = f"(SELECT *, landed_date > max(landed_date) OVER () - 4 AS held_out FROM {sql_parts.EVENTS})"


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_propensity_ranks_better_than_past_purchases_and_is_calibrated(
    spark, medium_tables
):
    expected_sql = f"""
        SELECT user_id, count(*) FILTER (event_type = 'purchase' AND NOT held_out),
            count(*) FILTER (event_type = 'purchase' AND held_out) > 0
        FROM {EVENTS_WITH_HOLDOUT_FLAG} WHERE user_id IS NOT NULL GROUP BY user_id HAVING bool_or(NOT held_out)
    """

    report = predictions.purchase_propensity(spark, medium_tables)

    assert_rows(report.drop("score"), records(run_sql(medium_tables, expected_sql)))
    users = report.toArrow().to_pandas()
    assert users.score.between(0, 1).all()
    assert compute_roc_auc(users.score, users.purchased) > compute_roc_auc(
        users.past_purchases, users.purchased
    )
    assert 0.5 < users.score.mean() / users.purchased.mean() < 2


def test_propensity_falls_back_to_base_rate_with_insufficient_history(spark):
    history = make_df(
        spark,
        DELIVERED_EVENTS_DDL,
        [(*make_event(user, kind=user), 1, NOON) for user in ("purchase", "a", "b")],
    )

    scores = propensity.score_purchase_propensity(history, dt.date(2026, 5, 5))

    assert_rows(scores, [("purchase", 1, 0.375), ("a", 0, 0.375), ("b", 0, 0.375)])


@pytest.mark.parametrize(
    ("report", "first_held_out_day", "outcomes"),
    [
        (predictions.purchase_propensity, 6, ["purchased"]),
        (predictions.page_recommendations, 6, []),
        (predictions.hourly_traffic_forecast, 9, ["actual_count"]),
    ],
)
def test_held_out_events_do_not_change_predictions(
    spark, awkward_tables, tmp_path, report, first_held_out_day, outcomes
):
    replacement_event = make_event(
        "guest", page="new", kind="purchase", time="2026-03-08T00:00:00"
    )
    cutoff = FIRST_DAY + dt.timedelta(first_held_out_day)
    events = [
        row if row[-1] < cutoff else (*replacement_event, *row[-2:])
        for row in edge_case_rows()["web_events"]
    ]

    with_modified_holdout = report(
        spark, write_tables(tmp_path, {"web_events": events})
    )

    assert_rows(
        with_modified_holdout.drop(*outcomes),
        report(spark, awkward_tables).drop(*outcomes),
    )


def collect_recommendations(df) -> dict[str, list[str]]:
    recommendations = defaultdict(list)
    for user, rank, page in sorted(records(df)):
        recommendations[user].append(page)
        assert rank == len(recommendations[user])
    return recommendations


def assert_ten_unseen_pages_per_user(
    recommendations: dict[str, list[str]], seen: dict[str, set[str]]
) -> None:
    pages = set().union(*seen.values())
    assert recommendations.keys() <= seen.keys()
    for user in seen:
        assert set(recommendations[user]) <= pages - seen[user]
        assert (
            len(set(recommendations[user]))
            == len(recommendations[user])
            == min(10, len(pages - seen[user]))
        )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_tables):
    views_sql = f"""
        SELECT held_out, user_id, pageview_id FROM {EVENTS_WITH_HOLDOUT_FLAG}
        WHERE event_type = 'page_view' AND user_id IS NOT NULL AND pageview_id IS NOT NULL
    """
    seen = defaultdict(set)
    holdout_pages = defaultdict(set)
    for held_out, user, page in records(run_sql(medium_tables, views_sql)):
        (holdout_pages if held_out else seen)[user].add(page)
    viewer_counts = Counter(page for pages in seen.values() for page in pages)
    popular = sorted(viewer_counts, key=lambda page: (-viewer_counts[page], page))

    recommendations = collect_recommendations(
        predictions.page_recommendations(spark, medium_tables)
    )

    assert_ten_unseen_pages_per_user(recommendations, seen)
    hits = sum(bool(holdout_pages[user] & set(recommendations[user])) for user in seen)
    popular_unseen = {
        user: [page for page in popular if page not in seen[user]][:10] for user in seen
    }
    baseline_hits = sum(
        bool(holdout_pages[user] & set(popular_unseen[user])) for user in seen
    )
    assert hits > baseline_hits


@pytest.mark.parametrize("head", [3, recommend.HEAD_NEIGHBOURS])
def test_suggestions_are_those_of_the_uncut_model_even_around_hubs(spark, head):
    rng = random.Random(4)
    pages = [f"p{i}" for i in range(150)]
    weights = [1 / rank for rank in range(1, 151)]
    paths = {
        f"u{i}": rng.choices(pages, weights, k=rng.choice([1, 2, 5, 9, 60]))
        for i in range(600)
    }
    cooccurrences = defaultdict(Counter)
    for path in paths.values():
        visits = [page for page, _ in itertools.groupby(path)]
        for page_a, page_b in [*zip(visits, visits[1:]), *zip(visits, visits[2:])]:
            if page_a != page_b:
                cooccurrences[page_a][page_b] += 1
                cooccurrences[page_b][page_a] += 1
    viewer_counts = Counter(page for path in paths.values() for page in set(path))

    def get_expected_recommendations(seen: set[str]) -> list[str]:
        scores = Counter()
        for origin in seen:
            total = cooccurrences[origin].total()
            scores.update(
                {
                    page: math.ceil(n / total * recommend.SHARE_SCALE)
                    for page, n in cooccurrences[origin].items()
                }
            )
        return sorted(
            viewer_counts.keys() - seen,
            key=lambda page: (-scores[page], -viewer_counts[page], page),
        )[:10]

    views = [
        make_event(user, page=page, time=noon_plus(step))
        for user, path in paths.items()
        for step, page in enumerate(path)
    ]
    recommendations = collect_recommendations(
        recommend.recommend_pages(make_df(spark, EVENTS_DDL, views), head=head)
    )

    assert len(cooccurrences["p0"]) > 100
    assert recommendations == {
        user: get_expected_recommendations(set(path)) for user, path in paths.items()
    }


def test_bucketing_user_candidates_does_not_change_recommendations(spark, monkeypatch):
    monkeypatch.setattr(recommend, "_PAGES_PER_LANE", 6)

    test_suggestions_are_those_of_the_uncut_model_even_around_hubs(spark, head=3)


def test_candidates_that_cannot_reach_top_k_are_not_stored(spark, monkeypatch):
    """Each target user has viewed only a hub page, whose twenty neighbours have distinct co-occurrence shares."""
    sessions = [
        (f"walker {n}", f"s{repeat}", f"p{n}")
        for n in range(1, 21)
        for repeat in range(n)
    ]
    views = [
        make_event(*session[:2], page, time=noon_plus(step))
        for session in sessions
        for step, page in enumerate(["hub", session[2]])
    ]
    views += [make_event(f"u{i}", page="hub") for i in range(300)]
    row_counts, original_store = [], Workspace.store

    def store_and_count_rows(workspace, rows):
        table = original_store(workspace, rows)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(Workspace, "store", store_and_count_rows)
    recommendations = collect_recommendations(
        recommend.recommend_pages(make_df(spark, EVENTS_DDL, views), places=2)
    )

    assert recommendations["u0"] == ["p20", "p19"]
    assert max(row_counts) <= 4 * len(recommendations)


def test_recommends_remaining_pages_when_few_are_unseen(spark):
    pages = [f"p{i:03d}" for i in range(200)]
    seen = {"all": set(pages), "one": {"p000"}, "first 130": set(pages[:130])}
    seen |= {
        f"all but every {step}th": set(pages) - set(pages[::step]) for step in (15, 50)
    }
    null_time_views = [
        make_event(user, None, page, time=None)
        for user, viewed in seen.items()
        for page in viewed
    ]

    recommendations = collect_recommendations(
        recommend.recommend_pages(
            make_df(
                spark,
                EVENTS_DDL,
                [*null_time_views, make_event(None, page="anonymous")],
            )
        )
    )

    assert_ten_unseen_pages_per_user(recommendations, seen)


def test_forecast_beats_constant_baseline(spark, medium_tables):
    hourly_counts_sql = f"""
        WITH dated AS (SELECT *, (SELECT max(landed_date) FROM {sql_parts.EVENTS}) AS day FROM {sql_parts.TIMED_EVENTS})
        SELECT date_trunc('hour', time), event_type, count(*) FILTER (event_date = day),
            count(*) FILTER (landed_date < day AND event_date BETWEEN day - 7 AND day - 1)
        FROM dated GROUP BY 1, 2
    """
    actual, baseline = Counter(), Counter()
    for hour, event_type, target_day_count, prior_week_count in records(
        run_sql(medium_tables, hourly_counts_sql)
    ):
        actual[hour, event_type] += target_day_count
        baseline[event_type] += prior_week_count / 168

    forecast_rows = records(predictions.hourly_traffic_forecast(spark, medium_tables))

    assert len({row[:2] for row in forecast_rows}) == len(forecast_rows) == 120
    assert all(
        count == actual[hour, event_type] and estimate >= 0
        for hour, event_type, count, estimate in forecast_rows
    )
    absolute_error = sum(
        abs(estimate - count) for _, _, count, estimate in forecast_rows
    )
    assert absolute_error <= 0.85 * sum(
        abs(baseline[event_type] - count) for _, event_type, count, _ in forecast_rows
    )


def test_forecast_ignores_one_off_traffic_spike(spark):
    regular_events = [
        make_event(time=noon_plus(days=-days_ago))
        for days_ago in range(1, 8)
        for _ in range(6)
    ]
    spike_events = [make_event(time=noon_plus(days=-2, hours=3))] * 500

    estimates = forecast.forecast_day(
        make_df(spark, EVENTS_DDL, regular_events + spike_events), NOON.date()
    )

    assert_rows(estimates.where("forecast > 0"), [(NOON, "page_view", 6.0)])


def test_forecast_uses_old_history_and_is_robust_to_clock_skew(spark):
    old_events = [
        make_event(time=noon_plus(days=-days_ago))
        for days_ago in (40, 41, 42)
        for _ in range(20)
    ]
    recent_events = [make_event(time=noon_plus(days=-1))] * 10
    clock_skew_events = [
        make_event(time=noon_plus(days=-9000 - offset, hours=1)) for offset in range(15)
    ]

    estimates = forecast.forecast_day(
        make_df(spark, EVENTS_DDL, old_events + recent_events + clock_skew_events),
        NOON.date(),
    )

    assert_rows(estimates.where("forecast > 0"), [(NOON, "page_view", 20.0)])


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, medium_tables
):
    share_exprs = ", ".join(
        f"{sql_parts.count_event_type(event_type)} / count(*) AS {event_type}"
        for event_type in EVENT_TYPES
    )
    features_sql = f"""
        SELECT user_id, count(*) AS events, {share_exprs} FROM web_events
        WHERE user_id IS NOT NULL AND event_type IN {sql_parts.KNOWN_TYPES} GROUP BY user_id
    """

    assignments = predictions.user_segments(spark, medium_tables).toArrow().to_pandas()

    users = (
        run_sql(medium_tables, features_sql)
        .to_pandas()
        .merge(assignments, how="outer", validate="1:1")
    )
    features = users[list(EVENT_TYPES)]
    centroids = features.groupby(users.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert users.event_count.equals(users.events)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert users.groupby(list(EVENT_TYPES)).segment.nunique().max() == 1
    assert np.allclose(users.distance, distances[np.arange(len(users)), users.segment])
    assert np.mean(users.distance <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (users.distance**2).sum() <= 0.35 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("mixes", [0, 2, 5, 6])
def test_segment_count_matches_distinct_event_distributions_up_to_five(spark, mixes):
    events = [
        make_event(f"u{n}", kind=event_type)
        for n in range(mixes)
        for event_type in ["purchase", *["page_view"] * 3**n]
    ]

    assignments = segments.segment_users(
        make_df(
            spark,
            EVENTS_DDL,
            [*events, make_event(None), make_event("other", kind="scroll")],
        )
    )

    assert assignments.count() == mixes
    assert_rows(
        assignments.select("segment").distinct(),
        [(segment,) for segment in range(min(mixes, 5))],
    )


def test_flags_synthetic_robots_but_not_high_volume_shared_account(spark):
    rng = random.Random(1)

    def generate_session(
        user, event_count, mean_gap_seconds, median_duration, ad_share
    ):
        session_id = f"s{rng.random()}"
        time = noon_plus(rng.randrange(600))
        for _ in range(event_count):
            time += dt.timedelta(seconds=rng.expovariate(1 / mean_gap_seconds))
            event_type = "ad_click" if rng.random() < ad_share else "page_view"
            yield make_event(
                user,
                session_id,
                duration=round(rng.lognormvariate(0, 0.7) * median_duration),
                kind=event_type,
                time=time,
            )

    human_users = [f"person {i}" for i in range(300)] + ["guest"] * 300
    events = [
        row
        for user in human_users
        for row in generate_session(user, rng.randint(1, 15), 45, 40, 0.1)
    ]
    events += [
        *generate_session("crawler", 300, 1, 1, 0.05),
        *generate_session("ad_robot", 300, 3, 2, 0.9),
    ]
    events += [
        make_event("untimed", None, None, None, None, None),
        make_event("one quick click", duration=0, kind="ad_click"),
    ]

    users = (
        robots.score_users(make_df(spark, EVENTS_DDL, events))
        .toArrow()
        .to_pandas()
        .set_index("user_id")
    )

    assert users.verdict[users.verdict != "human"].to_dict() == {
        "crawler": "crawler",
        "ad_robot": "ad_robot",
    }
    assert users.score.between(0, 1).all()
    assert set(users.index[users.score > 0.5]) == {"crawler", "ad_robot"}


def test_supervised_robot_model_beats_unsupervised_on_holdout_auc(spark, large_tables):
    reviews = pd.read_parquet(f"{large_tables}/user_reviews.parquet").dropna()

    def compute_holdout_auc(scores) -> float:
        labelled_scores = reviews[reviews.held_out].merge(scores.toArrow().to_pandas())
        return compute_roc_auc(
            labelled_scores.score, labelled_scores.automated.astype(bool)
        )

    unsupervised_auc = compute_holdout_auc(
        robots.score_users(read_table(spark, large_tables, "screened_events"))
    )
    supervised_auc = compute_holdout_auc(
        predictions.reviewed_user_scores(spark, large_tables)
    )

    assert 0.75 < unsupervised_auc < 0.9 < supervised_auc

"""Test the iterative graph operators and the page reports that use them against direct solutions."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import SparkSession

from clickweir.operators.components import connected_components
from clickweir.operators.fixed_point import solve_fixed_point
from clickweir.plans import journeys, sql_parts
from clickweir.session import clone_session
from tests.awkward_tables import write_tables
from tests.helpers import assert_rows, noon_plus, make_event, make_df, records, run_sql

pytestmark = pytest.mark.slow

TERMS_DDL = "target int, source int, weight double"


def test_connected_components_handles_long_shuffled_chain_and_hub(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((900, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = (
        {node: 0 for node in range(1, 200)}
        | {node: 500 for node in [*range(501, 600), 900]}
        | {801: 800}
    )

    assert_rows(
        connected_components(make_df(spark, "a int, b int", edges)), expected.items()
    )


def test_fixed_point_with_salted_hub_matches_direct_solution(spark):
    rng, size = np.random.default_rng(2), 60
    weights = rng.random((size, size)) * (rng.random((size, size)) < 0.1)
    weights[:, 0] = 0.3
    weights *= 0.9 / weights.sum(axis=1, keepdims=True)
    constants = rng.random(size)
    terms = [
        (target, source, weights[target, source])
        for target, source in np.argwhere(weights).tolist()
    ]
    terms += [(node, None, constants[node]) for node in range(size)]

    values = dict(
        records(solve_fixed_point(make_df(spark, TERMS_DDL, terms), links_per_lane=10))
    )

    assert values == pytest.approx(
        dict(enumerate(np.linalg.solve(np.eye(size) - weights, constants))), rel=1e-8
    )


def build_slow_converging_system(spark):
    """Build a 2,000-node chain ending in a cycle with exit probability 1e-6. The solution is 1 at every node."""
    edges = [(node, node + 1, 1.0) for node in range(2000)] + [(2000, 1999, 1 - 1e-6)]
    return make_df(
        spark,
        TERMS_DDL,
        edges + [(node, None, 1e-6 * (node == 2000)) for node in range(2001)],
    )


def test_fixed_point_converges_on_long_chain_with_nearly_absorbing_cycle(spark):
    values = dict(
        records(solve_fixed_point(build_slow_converging_system(spark), max_cycles=15))
    )

    assert values == pytest.approx(dict.fromkeys(range(2001), 1.0), abs=1e-8)


def test_fixed_point_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="no fixed point"):
        solve_fixed_point(build_slow_converging_system(spark), max_cycles=1)


def write_single_session_tables(output_dir, pages) -> str:
    """Write tables for a single session that views ``pages`` in order and ends with a purchase."""
    events = [
        make_event(page=f"p{page}", time=noon_plus(seconds=second))
        for second, page in enumerate(pages)
    ]
    events.append(make_event(kind="purchase", time=noon_plus(days=1)))
    return write_tables(
        output_dir, {"web_events": [(*event, 1, noon_plus()) for event in events]}
    )


def test_purchase_probability_converges_on_long_random_walk(spark, tmp_path):
    steps = random.Random(3).choices([-3, -2, -1, 1, 2, 3], k=2000)
    pages = list(
        itertools.accumulate(
            steps, lambda page, step: min(max(page + step, 0), 99), initial=50
        )
    )

    actual = records(
        journeys.page_purchase_probability(
            spark, write_single_session_tables(tmp_path, pages)
        )
    )

    assert [probability for *_, probability in actual] == pytest.approx(
        [1.0] * len(set(pages)), abs=1e-8
    )


def test_graph_reports_run_after_builder_sets_static_configs_on_existing_session(
    spark, tmp_path
):
    configs = {
        "spark.executor.memory": "3g",
        "spark.sql.ui.retainedExecutions": "7",
        "fs.made.up.for.test": "carried",
    }
    SparkSession.builder.config(map=configs).getOrCreate()
    data_dir = write_single_session_tables(tmp_path, [1, 2])

    assert clone_session(spark, {}).conf.get("fs.made.up.for.test") == "carried"
    assert journeys.page_importance(spark, data_dir).count() == 2
    assert_rows(
        journeys.page_purchase_probability(spark, data_dir),
        [("p1", 1, 1.0), ("p2", 1, 1.0)],
    )


def load_page_sequences(
    data_dir: str, stop_at_purchase: bool
) -> list[tuple[list[str], bool]]:
    """Return each session's ordered pages, without consecutive duplicates, and whether it stopped at a purchase."""
    query = f"SELECT user_id, session_id, event_type, time, pageview_id FROM {sql_parts.SESSION_EVENTS}"
    views = defaultdict(list)
    purchases = defaultdict(list)
    for user, session, event_type, time, page in records(run_sql(data_dir, query)):
        if event_type == "page_view" and page is not None:
            views[user, session].append((time, page))
        elif event_type == "purchase" and stop_at_purchase:
            purchases[user, session].append(time)
    sequences = []
    for key, session_views in views.items():
        first_purchase_time = min(purchases[key], default=dt.datetime.max)
        pages = [
            page for time, page in sorted(session_views) if time <= first_purchase_time
        ]
        if pages:
            sequences.append(
                ([page for page, _ in itertools.groupby(pages)], bool(purchases[key]))
            )
    return sequences


def build_transition_matrix(sequences) -> tuple[list[str], np.ndarray]:
    page_index = {
        page: i
        for i, page in enumerate(
            sorted({page for pages, _ in sequences for page in pages})
        )
    }
    transitions = np.zeros((len(page_index), len(page_index)))
    for pages, _ in sequences:
        for source, target in itertools.pairwise(pages):
            transitions[page_index[source], page_index[target]] += 1
    return list(page_index), transitions


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables", "skewed_tables"])
def test_page_importance_matches_stationary_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pages, transitions = build_transition_matrix(
        load_page_sequences(data_dir, stop_at_purchase=False)
    )
    out_degree = transitions.sum(axis=1, keepdims=True)
    transition_probs = np.where(
        out_degree > 0,
        0.85 * transitions / np.maximum(out_degree, 1) + 0.15 / len(pages),
        1 / len(pages),
    )
    stationary_probs = np.linalg.matrix_power(transition_probs, 512)[0]

    actual = records(journeys.page_importance(spark, data_dir))

    assert {page: in_degree for page, in_degree, _ in actual} == dict(
        zip(pages, transitions.sum(axis=0))
    )
    assert {page: score for page, _, score in actual} == pytest.approx(
        dict(zip(pages, stationary_probs)), rel=1e-8
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables", "skewed_tables"])
def test_purchase_probability_matches_markov_absorption_probability(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sequences = load_page_sequences(data_dir, stop_at_purchase=True)
    pages, transitions = build_transition_matrix(sequences)
    visit_counts = Counter(page for visited, _ in sequences for page in visited)
    purchases = Counter(
        visited[-1] for visited, has_purchase in sequences if has_purchase
    )
    degree_matrix = np.diag([visit_counts[page] for page in pages])
    expected = np.linalg.solve(
        degree_matrix - transitions, [purchases[page] for page in pages]
    )

    actual = records(journeys.page_purchase_probability(spark, data_dir))

    assert {page: count for page, count, _ in actual} == visit_counts
    assert {page: probability for page, _, probability in actual} == pytest.approx(
        dict(zip(pages, expected)), abs=1e-8
    )

import math

import numpy as np
import pytest

from clickweir.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from clickweir.llm.hnsw import HnswGraph
from clickweir.llm.queries import duplicate_embeddings
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import reference_components, stored, with_extra_columns

VECTORS_DDL = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_unit_vectors(count, seed, dimensions=32):
    return l2_normalize(
        np.random.default_rng(seed).normal(size=(count, dimensions))
    ).astype(np.float32)


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, degree, components[vec_id], vec_id == components[vec_id])
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


def test_recall_against_brute_force_at_tuned_beam_width():
    points = random_unit_vectors(4000, 1)
    queries = l2_normalize(points[:500] + 0.19 * random_unit_vectors(500, 2))
    graph = HnswGraph.build(points)
    ground_truth = queries @ points.T >= 0.98

    beam_width = tune_beam_width(graph, queries, 0.98, 0.99)

    matches = graph.within(queries, 0.98, beam_width)
    assert [len(layer) for layer in graph.layers] == [4000, 250, 15]
    assert beam_width <= 128
    assert (matches & ground_truth).sum() / ground_truth.sum() >= 0.98
    assert (queries @ points.T)[matches].min() > 0.9799


def test_tuning_widens_beam_for_sparse_graph_and_returns_none_for_edgeless_graph():
    points = random_unit_vectors(1000, 3)
    sparse_graph = HnswGraph(points, [np.argsort(-points @ points.T, axis=1)[:, 1:7]])
    edgeless_graph = HnswGraph(points, [np.full((1000, 1), -1)])

    assert tune_beam_width(sparse_graph, points, 0.98, 0.9) > INITIAL_BEAM_WIDTH
    assert tune_beam_width(edgeless_graph, points, 0.98, 0.9) is None


@pytest.mark.parametrize("shard_rows", [10_000, 150])
def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, shard_rows
):
    base_vectors = random_unit_vectors(500, 4)
    dense_cluster = base_vectors[0] + 0.05 * random_unit_vectors(400, 5)
    near_threshold = base_vectors[1:101] + 0.2 * random_unit_vectors(100, 6)
    chain = [
        np.pad([math.cos(0.15 * step), math.sin(0.15 * step)], (0, 30))
        for step in range(20)
    ]
    vectors = [
        *base_vectors,
        *dense_cluster,
        *near_threshold,
        *chain,
        *[dense_cluster[0]] * 50,
        *[base_vectors[200]] * 3,
    ]
    ids = np.random.default_rng(7).permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(i % 50 == 49))
        for i, (vec_id, vector) in enumerate(zip(ids, vectors))
    ]

    assert_rows(
        find_near_duplicate_vectors(
            make_df(spark, VECTORS_DDL, rows), shard_rows=shard_rows
        ),
        brute_force_dedup(rows),
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300, 1e-300], 0),
    ]
    rows += [
        (4, [2.0], 0),
        (5, [3.0], 0),
        (6, [-3.0], 0),
        (7, [1.0, 1.0], 1),
        (None, [1.0, 1.0], 0),
    ]
    rows += [
        (8, [1.0, 1.0], None),
        (9, [1.0, 1.0], None),
        *((10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)),
    ]

    result = find_near_duplicate_vectors(
        with_extra_columns(
            make_df(spark, VECTORS_DDL, rows), "class", "node", "shard", "kept"
        )
    )

    expected_matches = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert_rows(
        result,
        [
            *expected_matches,
            *((vec_id, 0, vec_id, True) for vec_id in (None, *range(6, 24))),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicate_vectors(make_df(spark, VECTORS_DDL, [])), [])


def test_duplicate_embeddings_report_matches_brute_force(spark, large_tables):
    rows = stored(large_tables, "embeddings", "vec_id", "embedding", "label")

    assert_rows(duplicate_embeddings(spark, large_tables), brute_force_dedup(rows))

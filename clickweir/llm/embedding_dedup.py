"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Exact duplicates are collapsed first. The distinct vectors are hash-partitioned into shards of bounded size, each shard
is indexed, and every pair of shards with the same label is searched. For each shard pair, the beam width is increased
until recall against brute force meets the target. Candidates are verified in double precision. Tasks emit only each
vector's link count and a spanning forest, never the full list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    unpack_list_array,
    run_start_mask,
)
from clickweir.llm.hnsw import QUERY_BATCH_SIZE, HnswGraph, paired_dot_products
from clickweir.llm.scratch import ScratchWorkspace
from clickweir.operators.components import connected_components
from clickweir.operators.hot_keys import with_group_totals

THRESHOLD = 0.98
TARGET_RECALL = 0.99

# A task holds two shards. Every vector queries half the shards of its label, so make them as large as memory allows.
SHARD_ROWS = 16_384

INITIAL_BEAM_WIDTH = 16
AUDIT_QUERIES = 256

# Graph search uses single precision, so its threshold is lowered by this margin to avoid losing matches to rounding.
_ROUNDING_TOLERANCE = 1e-4

_NODE_COLUMNS = ["space", "shard", "shards", "vec_id", "copies", "draw", "embedding"]
_LINKS_SCHEMA = "vec_id long, links long, root long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    target_recall: float = TARGET_RECALL,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows and return ``vec_id, n_links, component_id, kept`` per integer id.

    Two vectors are linked if they have the same label and dimension and a cosine similarity of at least ``threshold``.
    Vectors that are null or zero, contain a null or non-finite value, or have a null label or id are never linked.
    ``component_id`` is the smallest id in the connected component, and that vector is marked as ``kept``. Rows with the
    same id are deduplicated deterministically.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    scratch = ScratchWorkspace(vectors.sparkSession, "embeddings")
    hashed_df = _with_vector_class(vectors)
    members = scratch.store(
        _classes(
            scratch.store(
                hashed_df.groupBy("vec_id").agg(F.min("class").alias("class"))
            )
        )
    )
    nodes = scratch.store(_build_shard_graphs(hashed_df, members, shard_rows))

    def search_shard_pair(graph_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        return _link_shards(graph_rows, query_rows, threshold, target_recall)

    shard = F.col("shard")
    last_shard = F.col("shards") - 1
    graphs = nodes.withColumn("asker", F.explode(F.sequence(F.lit(0), shard))).groupBy(
        "space", "shard", "asker"
    )
    # Alias the columns to avoid ambiguous references, since both sides of the cogroup come from the same DataFrame.
    query_nodes = nodes.filter(shard < last_shard).select(
        *(F.col(name).alias(name) for name in _NODE_COLUMNS)
    )
    queries = query_nodes.withColumn(
        "asked", F.explode(F.sequence(shard + 1, last_shard))
    ).groupBy("space", "asked", "shard")
    matches = scratch.store(
        graphs.cogroup(queries).applyInArrow(search_shard_pair, _LINKS_SCHEMA)
    )

    link_counts = matches.groupBy(F.col("vec_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked_nodes = link_counts.join(
        connected_components(matches.select("vec_id", "root")), "node", "left"
    )
    component = F.coalesce("component", "node")
    return members.join(scratch.store(linked_nodes), "node", "left").select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def tune_beam_width(
    graph: HnswGraph, queries: np.ndarray, min_similarity: float, target_recall: float
) -> int | None:
    """Return the smallest beam width, found by doubling, that reaches ``target_recall`` against brute force.

    Few real queries have a match, so recall is also measured on synthetic queries: graph points rotated until their
    similarity to the original equals the threshold. Return None if a beam wide enough to visit every point still misses
    the target, in which case brute force is cheaper.
    """
    rng = np.random.default_rng(0)
    points = rng.permutation(graph.points)[:AUDIT_QUERIES]
    orthogonal = rng.standard_normal(points.shape, np.float32)
    orthogonal -= points * np.sum(orthogonal * points, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    cosine = min_similarity + _ROUNDING_TOLERANCE
    samples = (
        queries[:AUDIT_QUERIES],
        cosine * points + (1 - cosine**2) ** 0.5 * orthogonal,
    )
    eval_sets = [
        (sample, np.sum(sample @ graph.points.T >= min_similarity, axis=1))
        for sample in samples
    ]

    def meets_target_recall(
        sample: np.ndarray, true_counts: np.ndarray, beam_width: int
    ) -> bool:
        has_matches = true_counts > 0
        found_counts = graph.within(
            sample[has_matches], min_similarity, beam_width
        ).sum(axis=1)
        return (
            np.sum(found_counts / true_counts[has_matches])
            >= target_recall * has_matches.sum()
        )

    beam_width = INITIAL_BEAM_WIDTH
    while not all(meets_target_recall(*eval_set, beam_width) for eval_set in eval_sets):
        if beam_width * graph.layers[0].shape[1] >= len(graph.points):
            return None
        beam_width *= 2
    return beam_width


def _with_vector_class(vectors: DataFrame) -> DataFrame:
    """Add a ``class`` struct of comparison space (dimension and label) and hashes, or null for invalid vectors."""
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    vector_class = F.struct(
        F.concat_ws(":", F.size(embedding), F.col("label").cast("string")).alias(
            "space"
        ),
        F.xxhash64(embedding).alias("draw"),
        F.xxhash64(F.lit(1), embedding).alias("check"),
    )
    is_valid = has_id_and_label & is_finite & F.exists(embedding, lambda x: x != 0)
    return vectors.select(
        F.col("vec_id").cast("long"),
        embedding,
        F.when(is_valid, vector_class).alias("class"),
    )


def _classes(df: DataFrame) -> DataFrame:
    """Add the number of identical vectors as ``copies``, and their smallest id as the representative graph ``node``."""
    is_valid = F.col("class").isNotNull()
    valid_df = with_group_totals(
        df.filter(is_valid), ["class"], F.min("vec_id").alias("node"), size="copies"
    )
    return valid_df.unionByName(
        df.filter(~is_valid).withColumns({"copies": F.lit(1), "node": F.col("vec_id")})
    )


def _build_shard_graphs(
    hashed_df: DataFrame, members: DataFrame, shard_rows: int
) -> DataFrame:
    """Return one row per distinct vector, with its shard and its ``neighbours`` in each layer of that shard's graph."""
    distinct_df = members.filter(
        F.col("class").isNotNull() & (F.col("vec_id") == F.col("node"))
    ).select("*", "class.*")
    nodes = (
        with_group_totals(distinct_df, ["space"], size="vectors")
        .withColumn("shards", F.ceil(F.col("vectors") / shard_rows))
        .withColumn("shard", F.pmod("check", "shards"))
        .join(hashed_df, ["vec_id", "class"])
        .select(*_NODE_COLUMNS)
    )
    schema = f"{nodes.schema.toDDL()}, neighbours array<array<int>>"
    return nodes.groupBy("space", "shard").applyInArrow(_with_neighbours, schema)


class _Shard(NamedTuple):
    """A shard's vectors in a deterministic pseudorandom order."""

    rows: pa.Table
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Shard:
        rows = rows.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
        rows = rows.filter(run_start_mask(rows["vec_id"].to_numpy()))
        vectors = (
            pc.list_flatten(rows["embedding"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        # Scale by a power of two to prevent overflow when squaring, without losing precision.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        return cls(rows, vectors, np.linalg.norm(vectors, axis=1))

    def points(self) -> np.ndarray:
        return (self.vectors / self.norms[:, None]).astype(np.float32)

    def graph(self) -> HnswGraph:
        neighbours = self.rows["neighbours"].combine_chunks()
        n_layers = neighbours.value_lengths().to_numpy()
        layers = (
            pc.list_element(neighbours[: np.sum(n_layers > level)], level)
            for level in range(n_layers[0])
        )
        return HnswGraph(
            self.points(),
            [unpack_list_array(layer)[0].reshape(len(layer), -1) for layer in layers],
        )


def _with_neighbours(rows: pa.Table) -> pa.Table:
    shard = _Shard.of(rows)
    layers = HnswGraph.build(shard.points()).layers
    adjacency_lists = [
        to_list_array(layer.ravel(), np.arange(len(layer) + 1) * layer.shape[1])
        for layer in layers
    ]
    point_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
    neighbours = pa.concat_arrays(adjacency_lists).take(
        np.argsort(point_idx, kind="stable")
    )
    return shard.rows.append_column(
        "neighbours",
        to_list_array(neighbours, lengths_to_offsets(np.bincount(point_idx))),
    )


def _link_shards(
    graph_rows: pa.Table, query_rows: pa.Table, threshold: float, target_recall: float
) -> pa.Table:
    """Match two shards, or one with itself. Return each linked vector's link count and its component's smallest id."""
    is_self_join = (
        len(graph_rows) > 0 and graph_rows["shard"][0] == graph_rows["asker"][0]
    )
    if not (is_self_join or len(graph_rows) and len(query_rows)):
        return pa.table(
            dict.fromkeys(["vec_id", "links", "root"], np.empty(0, np.int64))
        )
    shards = [
        _Shard.of(rows)
        for rows in ([graph_rows] if is_self_join else [graph_rows, query_rows])
    ]
    ids, copies = (
        np.concatenate([shard.rows[name].to_numpy() for shard in shards])
        for name in ("vec_id", "copies")
    )
    order = np.argsort(ids)
    ids = ids[order]
    copies = copies[order]
    rank = np.argsort(order)
    point_rank = rank[: len(shards[0].rows)]
    query_rank = rank[-len(shards[-1].rows) :]

    link_counts = np.zeros(len(ids), np.int64)
    parent = np.arange(len(ids))
    for query_idx, point_idx in _iter_verified_pairs(
        shards[0], shards[-1], threshold, target_recall
    ):
        query_idx = query_rank[query_idx]
        point_idx = point_rank[point_idx]
        np.add.at(link_counts, query_idx, copies[point_idx])
        np.add.at(link_counts, point_idx, copies[query_idx])
        parent = _union_pairs(parent, query_idx, point_idx)
    return pa.table({"vec_id": ids, "links": link_counts, "root": ids[parent]}).filter(
        link_counts > 0
    )


def _iter_verified_pairs(
    graph_shard: _Shard, query_shard: _Shard, threshold: float, target_recall: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching row indices in ``query_shard`` and ``graph_shard``, emitting each pair once."""
    graph = graph_shard.graph()
    queries = query_shard.points()
    min_similarity = threshold - _ROUNDING_TOLERANCE
    beam_width = tune_beam_width(graph, queries, min_similarity, target_recall)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[start : start + QUERY_BATCH_SIZE]
        self_idx = start + np.arange(len(batch)) if query_shard is graph_shard else None
        candidates = (
            graph.within(batch, min_similarity, beam_width, self_idx)
            if beam_width
            else batch @ graph.points.T >= min_similarity
        )
        query_idx, point_idx = np.nonzero(
            candidates if self_idx is None else np.triu(candidates, start + 1)
        )
        query_idx += start
        dot_products = paired_dot_products(
            query_shard.vectors, query_idx, graph_shard.vectors, point_idx
        )
        is_match = (
            dot_products / (query_shard.norms[query_idx] * graph_shard.norms[point_idx])
            >= threshold
        )
        yield query_idx[is_match], point_idx[is_match]


def _union_pairs(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find. On input and output, ``parent`` maps each node to its component's smallest member."""
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
    return parent

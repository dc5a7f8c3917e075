"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and the
number of steps grows with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.hot_keys import with_group_totals
from clickweir.workspace import Workspace


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column DataFrame of undirected edges.

    Each component is identified by its smallest node, which is itself omitted from the output.
    """
    workspace = Workspace(input_edges.sparkSession, "components")
    edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("high"),
        F.least(*input_edges.columns).alias("low"),
    )
    edges = workspace.store(edges.filter(F.col("high") != F.col("low")).distinct())

    def apply_star_step(
        star_step: Callable[[DataFrame], DataFrame], current_edges: DataFrame
    ) -> tuple[DataFrame, bool]:
        updated_edges = (
            star_step(current_edges.select("high", "low"))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        stored_edges, metrics = workspace.store_measured(
            updated_edges, moved=F.count_if("moved")
        )
        workspace.release(current_edges)
        return stored_edges, metrics["moved"] == 0

    # Once a small-star step changes no edges, every node has one parent, and large-star steps preserve that invariant.
    is_forest = is_flat = False
    while not (is_forest and is_flat):
        if not is_forest:
            edges, is_forest = apply_star_step(_small_star, edges)
        edges, is_flat = apply_star_step(_large_star, edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    moved = F.col("low") != F.col("smallest")
    return with_group_totals(edges, ["high"], F.min("low").alias("smallest")).select(
        F.when(moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        moved.alias("moved"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node in its neighbourhood."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    smallest = F.col("smallest")
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    return (
        with_group_totals(symmetric_edges, ["node"], F.min(neighbour).alias("smallest"))
        .filter(neighbour > node)
        .select(
            neighbour.alias("high"),
            F.least(node, smallest).alias("low"),
            (smallest < node).alias("moved"),
        )
    )

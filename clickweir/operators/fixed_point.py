"""Fixed-point solver for random walk values: ``x[target] = constant[target] + sum(weight * x[source])``.

Each iteration joins the edges to the current values and sums per target. Iterations are batched into cycles, each of
which runs as one job and is materialized. The next cycle starts from the combination of the last few iterates that
minimizes the residual (reduced rank extrapolation), which saves over half of the iterations otherwise needed. Computing
the weights requires only the dot products of those iterates' deltas, a few scalars regardless of graph size.

Convergence is slow when walks are very long. The solver then shortens chains by node elimination and, if that is not
enough, falls back to BiCGSTAB (van der Vorst, 1992), which uses the same iteration and also needs only dot products.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import coalesce_zero, sum_where
from clickweir.operators.hot_keys import with_group_totals
from clickweir.session import clone_session
from clickweir.workspace import Workspace

TOLERANCE = 1e-10
ITERATIONS_PER_CYCLE = 20
ANDERSON_DEPTH = 4

# A node with more outgoing edges than this has its edges salted, so they are joined in different tasks.
EDGES_PER_SALT_BUCKET = 100_000

# Iterations use every core as long as each task gets the minimum number of terms, and add tasks to stay under the
# maximum. A task holds its node values in a hash table, and never has more nodes than terms.
MIN_TERMS_PER_TASK = 30_000
MAX_TERMS_PER_TASK = 4_000_000

# Values propagate along a chain by only one edge per iteration. A cycle that leaves more than this fraction of the
# residual suggests long chains, and triggers elimination of nodes with at most ELIMINATION_MAX_SOURCES sources.
SLOW_CONVERGENCE_RATIO = 0.2
ELIMINATION_MAX_SOURCES = 2

# In an ill-conditioned system a small residual hides a much larger error, so BiCGSTAB scales the tolerance by this
# margin. It restarts after INITIAL_KRYLOV_STEPS steps, and the step limit doubles on each restart.
KRYLOV_MARGIN = 1e-2
INITIAL_KRYLOV_STEPS = 200

# Dot products square the rounding error, so a residual estimated from them is unreliable below this relative size.
_PREDICTION_FLOOR = 1e-7

# Every iteration has the same plan, so there is no need to re-optimize or recompile for each one, and there are no
# filters to infer along the chain of joins.
_ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def solve_fixed_point(
    terms: DataFrame,
    tolerance: float = TOLERANCE,
    max_cycles: int | None = None,
    links_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return ``(node, value)`` such that another iteration would change no value by more than ``tolerance``.

    ``terms`` has the columns ``target``, ``source`` and ``weight``, with at most one row per pair. Every node has
    exactly one row with a null source, whose weight is its constant. The tolerance is relative for values above 1.
    Every walk must eventually terminate. Raises ArithmeticError if the system diverges, or has not converged after
    ``max_cycles`` when that is given.
    """
    spark = terms.sparkSession
    workspace = Workspace(clone_session(spark, _ITERATION_SETTINGS), "sweeps")
    system = _LinearSystem(terms, workspace, links_per_lane)
    try:
        values, cycle, residual, cycle_length = (
            system.constants(),
            None,
            math.inf,
            ITERATIONS_PER_CYCLE,
        )
        # Each elimination round doubles the propagation distance, so this many rounds remove every chain.
        eliminations_left, krylov_steps = system.size.bit_length(), INITIAL_KRYLOV_STEPS
        for _ in itertools.islice(itertools.count(), max_cycles):
            previous_cycle, previous_residual = cycle, residual
            cycle, gram_matrix, max_delta = system.run_cycle(values, cycle_length)
            workspace.release(previous_cycle)
            if not math.isfinite(max_delta):
                break
            weights, residual = (
                _last_iteration_weights(max_delta)
                if max_delta <= tolerance
                else _anderson_weights(gram_matrix)
            )
            extrapolated = sum(
                float(weight) * F.col(f"x{i}")
                for i, weight in enumerate(weights, start=1)
            )
            values = cycle.select("node", extrapolated.alias("value"))
            if residual <= tolerance:
                return Workspace(spark, "fixed-point").store(values)
            if (
                cycle_length == ITERATIONS_PER_CYCLE
                and residual > SLOW_CONVERGENCE_RATIO * previous_residual
            ):
                if eliminations_left and (
                    reduced_system := system.bypassing_thin_nodes()
                ):
                    system, eliminations_left = reduced_system, eliminations_left - 1
                else:
                    values = _bicgstab(
                        system,
                        workspace,
                        values,
                        KRYLOV_MARGIN * tolerance,
                        krylov_steps,
                    )
                    krylov_steps *= 2
            cycle_length = _next_cycle_length(
                gram_matrix, tolerance / min(max_delta, residual)
            )
    finally:
        system.release()
    raise ArithmeticError(f"no fixed point within {tolerance}")


def _bicgstab(
    system: _LinearSystem,
    workspace: Workspace,
    values: DataFrame,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Run BiCGSTAB from ``values`` for at most ``max_steps`` and return the iterate with the smallest residual.

    Columns follow the textbook notation. The shadow residual is a hash of the node, seeded differently for each run.
    """
    x, r, p, v, s, t = map(F.col, "xrpvst")
    shadow = F.xxhash64("node", F.lit(max_steps)) / 2.0**63

    def materialize(
        df: DataFrame, stale: DataFrame | None, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        stored = workspace.store_measured(df, **metrics)
        workspace.release(stale)
        return stored

    initial_state = system.with_residual(values).withColumn("p", r)
    state, metrics = materialize(
        initial_state, None, rho=F.sum(shadow * r), worst=F.max(F.abs(r))
    )
    stored, rho, best_state, best_residual = (
        state,
        metrics["rho"],
        state,
        metrics["worst"],
    )
    for _ in range(max_steps):
        if best_residual <= tolerance or not rho:
            break
        stale = None if stored is best_state else stored
        stored, metrics = materialize(
            system.with_product(state, "p", "v"), stale, sigma=F.sum(shadow * v)
        )
        if not metrics["sigma"]:
            break
        alpha = rho / metrics["sigma"]
        stored, metrics = materialize(
            system.with_product(
                stored.withColumns({"x": x + alpha * p, "s": r - alpha * v}).drop("r"),
                "s",
                "t",
            ),
            stored,
            ts=F.sum(t * s),
            tt=F.sum(t * t),
            shadow_s=F.sum(shadow * s),
            shadow_t=F.sum(shadow * t),
            worst=F.max(F.abs(s)),
        )
        if metrics["worst"] < best_residual:
            workspace.release(best_state)
            best_state = stored
            best_residual = metrics["worst"]
        if not (metrics["ts"] and metrics["tt"]):
            break
        omega = metrics["ts"] / metrics["tt"]
        previous_rho = rho
        rho = metrics["shadow_s"] - omega * metrics["shadow_t"]
        beta = rho / previous_rho * alpha / omega
        state = stored.withColumns({"x": x + omega * s, "r": s - omega * t})
        state = state.withColumn("p", r + beta * (p - omega * v)).drop("v", "s", "t")
    return best_state.select("node", x.alias("value"))


def _next_cycle_length(gram_matrix: np.ndarray, target_ratio: float) -> int:
    """Estimate the iterations needed to scale the deltas by ``target_ratio`` at the latest rate, up to a full cycle."""
    rate = math.sqrt(gram_matrix[-1, -1] / gram_matrix[-2, -2])
    candidates = (
        length
        for length in range(2 * ANDERSON_DEPTH, ITERATIONS_PER_CYCLE)
        if rate ** (length - 1) <= target_ratio
    )
    return next(candidates, ITERATIONS_PER_CYCLE)


def _anderson_weights(gram_matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the iterate weights, summing to 1, that minimize the residual, and the norm of that residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms)
    weights = (
        np.linalg.solve(cosines + _PREDICTION_FLOOR**2 * np.eye(len(norms)), 1 / norms)
        / norms
    )
    weights /= weights.sum()
    residual = max(
        np.sqrt(abs(weights @ gram_matrix @ weights)),
        _PREDICTION_FLOOR * np.abs(weights) @ norms,
    )
    # Extrapolation can stall where plain iteration cannot, so use it only if it predicts a clear improvement.
    return (
        (weights, residual)
        if residual < norms[-1] / 2
        else _last_iteration_weights(norms[-1])
    )


def _last_iteration_weights(residual: float) -> tuple[np.ndarray, float]:
    return np.eye(ANDERSON_DEPTH)[-1], residual


class _LinearSystem:
    """The materialized terms, partitioned for iteration.

    A node's constant term is keyed by the node itself. That row carries the node's earlier values through an
    iteration, so a cycle is a linear chain of joins that reads every intermediate result once.
    """

    def __init__(self, terms: DataFrame, workspace: Workspace, links_per_lane: int):
        self._workspace = workspace
        self._links_per_lane = links_per_lane
        node = F.coalesce("source", "target").alias("node")
        keyed_terms = terms.select(
            "target", "source", F.col("weight").cast("double"), node
        )
        self._terms, metrics = workspace.store_measured(keyed_terms, terms=F.count("*"))
        self.size = metrics["terms"]
        workspace.spark.conf.set(
            "spark.sql.shuffle.partitions", self._tasks_for(self.size)
        )

        prepared_terms, self._keys = self._terms, ["node"]
        if self._has_hubs(self.size):
            self._keys = ["node", "lane"]
            prepared_terms = (
                with_group_totals(self._terms, ["node"], size="lanes")
                .withColumn("lanes", F.ceil(F.col("lanes") / links_per_lane))
                .withColumn("lane", F.pmod(F.xxhash64("target"), "lanes"))
            )
        # Cache the terms partitioned by the join keys so they are shuffled once rather than in every iteration.
        self._laid_out = prepared_terms.repartition(*self._keys).persist()
        self._links = self._laid_out.drop("lanes")

    def release(self) -> None:
        self._laid_out.unpersist()
        self._workspace.release(self._terms)

    def constants(self) -> DataFrame:
        return self._terms.filter(F.col("source").isNull()).select(
            "node", F.col("weight").alias("value")
        )

    def run_cycle(
        self, values: DataFrame, cycle_length: int
    ) -> tuple[DataFrame, np.ndarray, float]:
        """Run ``cycle_length`` iterations starting from ``values``.

        Returns the last iterates stored as ``x1, x2, ...``, their deltas' Gram matrix, and the largest final delta.
        """
        iterates = self._with_lane_counts(values.withColumnRenamed("value", "x0"))
        for _ in range(cycle_length - ANDERSON_DEPTH):
            iterates = self._sweep(iterates, "x0", into="x0")
        for i in range(ANDERSON_DEPTH):
            iterates = self._sweep(iterates, f"x{i}", into=f"x{i + 1}")

        scale = F.greatest(F.lit(1.0), F.abs(f"x{ANDERSON_DEPTH}"))
        deltas = [
            (F.col(f"x{i + 1}") - F.col(f"x{i}")) / scale for i in range(ANDERSON_DEPTH)
        ]
        cycle, metrics = self._workspace.store_measured(
            iterates,
            largest=coalesce_zero(F.max(F.abs(deltas[-1]))),
            products=F.array(
                *(F.sum(first * second) for first in deltas for second in deltas)
            ),
        )
        return (
            cycle,
            np.array(metrics["products"], float).reshape(ANDERSON_DEPTH, -1),
            metrics["largest"],
        )

    def with_residual(self, values: DataFrame) -> DataFrame:
        """Return the values as ``x`` and their residual, the change from one more iteration, as ``r``."""
        iterated = self._sweep(
            self._with_lane_counts(values.withColumnRenamed("value", "x")),
            "x",
            into="r",
        )
        return iterated.withColumn("r", F.col("r") - F.col("x"))

    def with_product(self, vectors: DataFrame, vector_col: str, into: str) -> DataFrame:
        """Add the product ``(I - W) @ vector_col`` as column ``into``, where ``W`` is the edge weight matrix."""
        return self._sweep(vectors, vector_col, into, constant="0").withColumn(
            into, F.col(vector_col) - F.col(into)
        )

    def bypassing_thin_nodes(self) -> _LinearSystem | None:
        """Return an equivalent system with low in-degree nodes substituted into their targets, or None if none qualify.

        This doubles the distance that values propagate per iteration along chains of such nodes.
        """
        target = F.col("target")
        source = F.col("source")
        weight = F.col("weight")
        terms = self._terms.select(target, source, weight)
        low_degree = with_group_totals(terms, ["target"]).filter(
            F.col("group_size") <= ELIMINATION_MAX_SOURCES + 1
        )
        low_degree = low_degree.select(
            target.alias("node"), source.alias("behind"), weight.alias("factor")
        )
        substituted, metrics = self._workspace.store_measured(
            self._join_to_terms(self._with_lane_counts(low_degree), "left")
            .filter(source.isNotNull())
            .select(
                target,
                F.when(F.col("factor").isNull(), source)
                .otherwise(F.col("behind"))
                .alias("source"),
                (weight * F.coalesce("factor", F.lit(1.0))).alias("weight"),
                "factor",
            )
            .unionByName(terms.filter(source.isNull()), allowMissingColumns=True)
            .groupBy(target, source)
            .agg(
                F.sum(weight).alias("weight"), F.count("factor").alias("substitutions")
            ),
            substitutions=F.sum("substitutions"),
        )
        if not metrics["substitutions"]:
            self._workspace.release(substituted)
            return None
        # Eliminate any resulting self-loops: x = a * x + rest becomes x = rest / (1 - a).
        is_self_loop = source.eqNullSafe(target)
        solved = (
            with_group_totals(
                substituted, ["target"], sum_where(is_self_loop, weight).alias("kept")
            )
            .filter(~is_self_loop)
            .withColumn("weight", weight / (1 - F.col("kept")))
        )
        system = _LinearSystem(solved, self._workspace, self._links_per_lane)
        self._workspace.release(substituted)
        self.release()
        return system

    def _tasks_for(self, terms: int) -> int:
        parallelism = min(
            self._workspace.spark.sparkContext.defaultParallelism,
            math.ceil(terms / MIN_TERMS_PER_TASK),
        )
        return max(parallelism, math.ceil(terms / MAX_TERMS_PER_TASK), 1)

    def _has_hubs(self, terms: int) -> bool:
        hubs = (
            self._terms.groupBy("node")
            .count()
            .filter(F.col("count") > self._links_per_lane)
        )
        return terms > self._links_per_lane and not hubs.isEmpty()

    def _with_lane_counts(self, node_df: DataFrame) -> DataFrame:
        """Add each node's salt bucket count as ``lanes``, if the terms are salted."""
        if "lane" not in self._keys:
            return node_df
        return node_df.join(
            self._laid_out.filter(F.col("source").isNull()).select("node", "lanes"),
            "node",
        )

    def _join_to_terms(self, node_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the terms to ``node_df`` by node, replicating each node's rows across its salt buckets."""
        if "lane" in self._keys:
            node_df = node_df.withColumn(
                "lane", F.expr("explode(sequence(0L, lanes - 1))")
            )
        return self._links.join(node_df.hint("shuffle_hash"), self._keys, how)

    def _sweep(
        self, iterates: DataFrame, input_col: str, into: str, constant: str = "weight"
    ) -> DataFrame:
        """Apply one iteration to ``input_col`` and write the result to ``into``, preserving the other columns."""
        other_cols = (name for name in iterates.columns if name not in ("node", into))
        passthrough = (
            f"max(if(source IS NULL, {name}, NULL)) AS {name}" for name in other_cols
        )
        update = f"sum(if(source IS NULL, {constant}, weight * {input_col})) AS {into}"
        return (
            self._join_to_terms(iterates)
            .groupBy(F.col("target").alias("node"))
            .agg(*map(F.expr, [*passthrough, update]))
        )

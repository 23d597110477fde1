"""Weighted PageRank over an edge table."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.lineage import checkpointed, checkpoint_with_metric
from wardflow.session import estimate_shuffle_partitions, settings_applied

_STEPS_PER_SWEEP = 10
_EDGES_PER_PARTITION = 5_000

# Appends the next iterate to each node's history, which is propagated through the node's self-loop.
_STEP_SQL = """
    SELECT /*+ SHUFFLE_HASH(iterates) */ target AS node,
           concat(first(history) FILTER (WHERE stays), array(1 + sum(share * element_at(history, -1)))) AS history
    FROM {{transitions}} JOIN ({iterates}) AS iterates ON source = node
    GROUP BY target"""


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with `source`, `target` and a positive `weight`.

    Dangling nodes distribute their score evenly across all nodes. This needs no separate step,
    because the scores are the solution of x = 1 + damping * Px, normalized to sum to 1. Once a step
    changes no x by more than `tolerance`, the relative error of each x is at most `tolerance`.
    """
    spark = edges.sparkSession
    transitions, transition_count = checkpoint_with_metric(
        _build_transitions(edges, damping), F.count("*")
    )
    # Fixed partitioning avoids reshuffling the edges, so each sweep runs as one job with one shuffle per step.
    fixed_partitioning_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(
            estimate_shuffle_partitions(spark, transition_count, _EDGES_PER_PARTITION)
        ),
    }
    with settings_applied(spark, fixed_partitioning_conf):
        return _iterate_until_converged(
            checkpointed(transitions.repartition("source")), damping, tolerance
        )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability and add a self-loop per node, flagged by `stays`."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    probability = damping * F.col("weight") / F.col("outgoing")
    edge_transitions = edges.join(out_weights, "source").select(
        "source", "target", probability, F.lit(False)
    )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    self_loops = nodes.select("node", "node", F.lit(0.0), F.lit(True))
    return edge_transitions.union(self_loops).toDF("source", "target", "share", "stays")


def _iterate_until_converged(
    transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run sweeps until the scores converge.

    Plain iteration takes about 150 steps on graphs with rank sinks. To accelerate convergence, each
    sweep's iterates are combined to minimize the residual (Sidi, "Vector extrapolation methods
    with applications to solution of large systems of equations and to PageRank computations", 2008).
    Extrapolation is disabled if it ever performs worse than plain iteration.
    """
    scores = transitions.filter("stays").selectExpr("source AS node", "1D AS x")
    latest_score = F.element_at("history", -1)
    stats_expr = _convergence_stats()
    use_extrapolation, change_bound = True, math.inf
    while True:
        iterates, stats = checkpoint_with_metric(
            _run_sweep(transitions, scores), stats_expr
        )
        if (stats.largest_change or 0.0) <= tolerance:
            return iterates.select("node", (latest_score / stats.mass).alias("score"))
        use_extrapolation &= stats.total_change <= change_bound
        change_bound = stats.total_change * damping**_STEPS_PER_SWEEP
        scores = iterates.select(
            "node",
            (
                _extrapolate_scores(stats.products)
                if use_extrapolation
                else latest_score
            ).alias("x"),
        )


def _run_sweep(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each node's score and subsequent iterates as `history`, in one SQL statement so it is analyzed only once."""
    statement = "SELECT node, array(x) AS history FROM {scores}"
    for _ in range(_STEPS_PER_SWEEP):
        statement = _STEP_SQL.format(iterates=statement)
    return transitions.sparkSession.sql(
        statement, transitions=transitions, scores=scores
    )


def _convergence_stats() -> Column:
    """Build a fixed-size aggregate of the total score, the last step's deltas and the inner products of all deltas."""
    deltas = [
        f"(history[{step + 1}] - history[{step}])" for step in range(_STEPS_PER_SWEEP)
    ]
    upper_triangle = zip(*np.triu_indices(_STEPS_PER_SWEEP))
    last_delta = F.abs(F.expr(deltas[-1]))
    return F.struct(
        F.sum(F.element_at("history", -1)).alias("mass"),
        F.max(last_delta).alias("largest_change"),
        F.sum(last_delta).alias("total_change"),
        F.array(
            *(F.expr(f"sum({deltas[i]} * {deltas[j]})") for i, j in upper_triangle)
        ).alias("products"),
    )


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Return the linear combination of a sweep's iterates that minimizes the residual, with weights summing to 1."""
    gram = np.zeros((_STEPS_PER_SWEEP, _STEPS_PER_SWEEP))
    gram[np.triu_indices(_STEPS_PER_SWEEP)] = inner_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    regularized_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(_STEPS_PER_SWEEP)
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms
    latest_score = f"history[{_STEPS_PER_SWEEP}]"
    step_weights = enumerate((weights / weights.sum()).tolist(), start=1)
    return F.expr(
        " + ".join(
            [
                latest_score,
                *(
                    f"{weight!r}D * (history[{step}] - {latest_score})"
                    for step, weight in step_weights
                ),
            ]
        )
    )

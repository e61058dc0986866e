"""Weighted PageRank implemented with DataFrame joins."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardledger.functions.money import total
from wardledger.operators.frames import union_all
from wardledger.operators.skew import HotKeys, fits_broadcast, lookup_join, salted_join
from wardledger.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_measure,
)

# Number of iterations run in one Spark query before checkpointing the scores and checking convergence.
ITERATIONS_PER_PASS = 6

# A node's score at the start of a pass and after each iteration in it.
_SCORE_COLUMNS = [f"score_{iteration}" for iteration in range(ITERATIONS_PER_PASS + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of every `node`, normalized to sum to 1.

    `edges` has one row per `source` and `target`, with a positive `weight`. Dangling nodes distribute their score
    uniformly over all nodes. This only rescales the scores, so the final normalization accounts for it.
    Iteration stops when the L1 distance to the fixed point is guaranteed to be within `tolerance`.
    """
    links = materialize(_links(nodes, edges))
    scores, size = materialize_and_measure(
        links.where(F.isnull("share")).select(
            "node", F.lit(1.0).alias(_SCORE_COLUMNS[0])
        )
    )
    hot_keys = HotKeys.of(links, ["node"])
    checkpointer = IterationCheckpointer(nodes.sparkSession)

    def join_scores(current_scores: DataFrame) -> DataFrame:
        if hot_keys and fits_broadcast(nodes.sparkSession, size):
            return links.join(F.broadcast(current_scores), "node")
        if hot_keys:
            return salted_join(links, current_scores, ["node"], "inner", hot_keys)
        # A sort-merge join shuffles the links once per pass and keeps the scores partitioned across iterations.
        return links.join(current_scores.hint("merge"), "node")

    metrics = _convergence_metrics()
    for total_iterations in count(ITERATIONS_PER_PASS, ITERATIONS_PER_PASS):
        for iteration in range(1, ITERATIONS_PER_PASS + 1):
            scores = _propagate_scores(join_scores(scores), iteration, damping)
        observation = Observation()
        scores = checkpointer.materialize(scores.observe(observation, *metrics))
        last_score = F.col(_SCORE_COLUMNS[-1])
        mass = observation.get["mass"]
        residual = observation.get["moved"]
        # Each iteration contracts the error by `damping`, and normalization can at most double the remaining error.
        if 2 * residual * damping / (1 - damping) <= tolerance * mass:
            return scores.select("node", (last_score / mass).alias("score"))
        # Power iteration is guaranteed to converge, so fall back to it whenever extrapolation lags behind its rate.
        should_extrapolate = residual <= size.rows * damping**total_iterations
        scores = scores.select(
            "node",
            (
                _extrapolate_scores(observation.get["products"])
                if should_extrapolate
                else last_score
            ).alias(_SCORE_COLUMNS[0]),
        )


def _links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge with its transition probability in `share`, plus a self-loop per node with a null `share`.

    The self-loop carries the node and its previous scores through each iteration without a second join.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    return union_all([transitions, nodes.select("node", F.col("node").alias("target"))])


def _propagate_scores(
    scored_links: DataFrame, iteration: int, damping: float
) -> DataFrame:
    prev_scores = [
        F.expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
        for name in _SCORE_COLUMNS[:iteration]
    ]
    incoming_score = total(F.col("share") * F.col(_SCORE_COLUMNS[iteration - 1]))
    return scored_links.groupBy(F.col("target").alias("node")).agg(
        *prev_scores,
        (1 - damping + damping * incoming_score).alias(_SCORE_COLUMNS[iteration]),
    )


def _convergence_metrics() -> list[Column]:
    """Return aggregates for the score sum, the last iteration's L1 residual and the Gram matrix of score deltas."""
    deltas = [
        F.col(after) - F.col(before) for before, after in pairwise(_SCORE_COLUMNS)
    ]
    gram = F.struct(*[F.sum(left * right) for left, right in product(deltas, repeat=2)])
    return [
        total(_SCORE_COLUMNS[-1]).alias("mass"),
        total(F.abs(deltas[-1])).alias("moved"),
        gram.alias("products"),
    ]


def _extrapolate_scores(inner_products: Sequence[float]) -> Column:
    """Return the weighted sum of a pass's scores that minimizes the residual, saving half the iterations or more.

    This is reduced rank extrapolation; see Sidi, "Vector extrapolation methods with applications to solution of
    large systems of equations and to PageRank computations" (2008).
    """
    gram = np.array(list(inner_products)).reshape(
        ITERATIONS_PER_PASS, ITERATIONS_PER_PASS
    )
    ridge = 1e-14 * np.trace(gram) * np.eye(ITERATIONS_PER_PASS)
    weights = np.linalg.solve(gram + ridge, np.ones(ITERATIONS_PER_PASS))
    return sum(
        F.col(name) * float(weight / weights.sum())
        for name, weight in zip(_SCORE_COLUMNS[1:], weights, strict=True)
    )

"""Test connected components and PageRank against single-machine reference results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardledger.analytics.queries import provider_referral_rank
from wardledger.operators.components import connected_components
from wardledger.operators.frames import create_small_df
from wardledger.operators.page_rank import page_rank

ORDERED_VISITS_SQL = """
    SELECT hospital_source, provider_id,
           CASE WHEN encounter_day - lag(encounter_day) OVER patient <= 30
                THEN nullif(lag(provider_id) OVER patient, provider_id) END AS referrer
    FROM encounter_latest
    WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND encounter_day IS NOT NULL
    WINDOW patient AS (PARTITION BY hospital_source, patient_id ORDER BY encounter_day, encounter_id)
"""


def reference_page_rank(nodes, edges):
    """Compute the PageRank fixed point by solving its linear system."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes))),
            strict=True,
        )
    )


def test_components_with_long_chain_star_duplicate_edges_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    duplicate_edges_and_self_loop = [
        (2000, 2001),
        (2001, 2000),
        (2000, 2001),
        (3000, 3000),
    ]
    labels_df = connected_components(
        create_small_df(
            spark, chain + star + duplicate_edges_and_self_loop, "a int, b int"
        )
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(151)),
        list(range(1000, 1100)),
        [2000, 2001],
    ]
    assert all(label in nodes for label, nodes in components)


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    rng = random.Random(1)
    nodes = list(range(20))
    edges = [
        (source, target, rng.randint(1, 5))
        for source in range(8)
        for target in rng.sample(range(16), 4)
    ]
    scores_df = page_rank(
        spark.range(20).toDF("node"),
        create_small_df(spark, edges, "source long, target long, weight long"),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(nodes, edges), abs=1e-9
    )

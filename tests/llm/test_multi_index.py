"""Tests for the inverted multi-index against brute-force k-NN search."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_rows
from wardledger.llm import queries
from wardledger.llm.multi_index import Codebooks, MultiIndex
from wardledger.operators.frames import create_small_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = [
            (np.linalg.norm(np.subtract(v, vectors[query_id])), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        for rank, (distance, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, pytest.approx(distance, rel=1e-12)


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(9, 3)), rng.normal(size=(9, 2)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    assert (
        list(codebooks.traverse(query))
        == np.linalg.norm(centroids - query, axis=1).argsort().tolist()
    )


def test_exhaustive_search_is_exact_with_duplicates_and_invalid_rows(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(300, 5)).tolist()))
    vectors |= {n: [1.0, 0.0, 0.0, 0.0, 0.0] for n in range(0, 300, 3)}
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0],
        *[[1.0, 0.0, 0.0, 0.0, value] for value in (None, np.nan, -np.inf)],
    ]
    bad_id_rows = [(7, vectors[7]), (8, [99.0] * 5), (None, vectors[0])]
    df = embeddings(
        spark, [*vectors.items(), *bad_id_rows, *enumerate(invalid_vectors, 700)]
    )
    neighbours_df = MultiIndex.build(df).search(
        df.where("vec_id % 7 = 0 OR vec_id > 300"), 4, 300, block_rows=32
    )
    assert collect_sorted_rows(neighbours_df) == list(
        brute_force_knn(vectors, range(0, 300, 7), 4)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_returns_all_other_rows_when_fewer_than_k(spark, count):
    vectors = {n: [n + 1.0] for n in range(count)}
    df = embeddings(spark, vectors.items())
    index = MultiIndex.build(df)
    neighbours_df = index.search(df, 10, index.candidates_for_recall(df, 10, 0.9))
    assert collect_sorted_rows(neighbours_df) == list(
        brute_force_knn(vectors, vectors, 10)
    )


def test_clustered_vectors_need_few_candidates_including_out_of_sample_queries(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(61, 8))
    vectors = dict(
        enumerate(
            (centroids[np.arange(3000) % 61] + rng.normal(0, 0.1, (3000, 8))).tolist()
        )
    )
    df = embeddings(spark, vectors.items())
    index = MultiIndex.build(df, sample_rows=1000)
    query_df = df.where("vec_id % 25 = 0")
    n_candidates = index.candidates_for_recall(query_df, 10, 0.97, sample_queries=40)
    actual = set(
        collect_sorted_rows(
            index.search(query_df, 10, n_candidates), "query_id", "vec_id"
        )
    )
    assert n_candidates < 300
    assert (
        np.mean(
            [
                (row[0], row[2]) in actual
                for row in brute_force_knn(vectors, range(0, 3000, 25), 10)
            ]
        )
        >= 0.9
    )


def test_nearest_neighbours_report_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    expected = list(brute_force_knn(vectors, [n for n in vectors if n % 100 == 0], 10))
    actual = collect_sorted_rows(
        queries.nearest_neighbours(spark, data_dir), "query_id", "vec_id"
    )
    assert (
        len(actual) == len(expected)
        and np.mean([(row[0], row[2]) in actual for row in expected]) >= 0.9
    )

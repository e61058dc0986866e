"""Tests for the toxicity and quality classifiers. The toxic and low-quality examples are synthetic."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows
from wardledger.llm import queries
from wardledger.llm.labelled import Examples, HashedNgrams, SampleLimit
from wardledger.llm.quality import Nbsvm, QualityModel
from wardledger.llm.toxicity import FtrlParams, ToxicityModel
from wardledger.operators.frames import create_small_df


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def random_examples(n_examples=60, n_features=12):
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((n_examples, n_features)) < 0.4
    noisy_labels = feature_matrix[:, 0] ^ (rng.random(n_examples) < 0.1)
    return feature_matrix, Examples(
        np.arange(n_features),
        [np.flatnonzero(row) for row in feature_matrix],
        noisy_labels,
    )


def test_ftrl_matches_published_update_rule_and_yields_sparse_weights():
    (_, examples), ftrl = random_examples(), FtrlParams(
        alpha=0.5, l1=3, l2=0.1, epochs=3
    )
    z = [0.0] * 13
    n = [0.0] * 13
    rng = np.random.default_rng(0)

    def compute_weight(i):
        l1 = ftrl.l1 * (i < 12)
        learning_rate = 1 / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)
        return (
            0 if abs(z[i]) <= l1 else -learning_rate * (z[i] - math.copysign(l1, z[i]))
        )

    for example_index in np.concatenate([rng.permutation(60) for _ in range(3)]):
        active_weights = {
            i: compute_weight(i) for i in [*examples.rows[example_index], 12]
        }
        gradient = (
            1 / (1 + math.exp(-sum(active_weights.values())))
            - examples.labels[example_index]
        )
        for i, weight in active_weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / ftrl.alpha
                * weight
            )
            n[i] += gradient**2
    weights, bias = ftrl.train(examples)
    assert [*weights, bias] == pytest.approx(list(map(compute_weight, range(13))))
    assert weights[0] > 0 and (weights == 0).sum() >= 4


def test_dual_coordinate_descent_minimizes_hinge_loss():
    feature_matrix, examples = random_examples()
    hyperplane = Nbsvm(tolerance=1e-3, max_epochs=10_000).train(
        examples.rows, examples.labels, 12
    )
    pos_counts, neg_counts = (
        1 + feature_matrix[examples.labels == label].sum(axis=0)
        for label in (True, False)
    )
    assert hyperplane.ratios == pytest.approx(
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))
    )
    vectors = feature_matrix * hyperplane.ratios
    vectors = np.column_stack(
        [
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12),
            np.ones(60),
        ]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + (1 - np.where(examples.labels, 1, -1) * (vectors @ weights)).clip(0).sum()
        )

    solution = np.append(hyperplane.weights, hyperplane.bias)
    perturbations = np.random.default_rng(1).normal(size=(500, 13)) * 0.01
    assert all(
        objective(solution) < objective(solution + perturbation)
        for perturbation in perturbations
    )


def test_skip_grams_detect_toxic_phrase_of_non_toxic_words(spark):
    rng = random.Random(0)
    phrases = [
        ("you {} toad", 1),
        ("toad {} you", 0),
        ("you {} too", 0),
        ("a {} toad", 0),
    ] * 60
    texts = [
        f"{random_text(rng, 8)} {phrase.format(random_text(rng, 1))} {random_text(rng, 8)}"
        for phrase, _ in phrases
    ]
    model = ToxicityModel.fit(
        documents(spark, enumerate(texts)),
        labels(spark, enumerate(p[1] for p in phrases)),
    )
    unseen_df = documents(
        spark,
        [
            (1, random_text(rng, 30_000) + " YOU utter TOAD!!"),
            (2, "you saw a green toad"),
        ],
    )
    assert collect_sorted_rows(model.drop_toxic(unseen_df, 0.3)) == collect_sorted_rows(
        unseen_df.where("doc_id = 2")
    )
    assert len(model.weights) < 20


def test_flags_multiple_forms_of_a_stem_but_not_a_single_form(spark):
    rng = random.Random(0)

    def make_text(n_forms):
        return " ".join(
            [
                random_text(rng, 12),
                *[f"toadish{random_text(rng, 1)}" for _ in range(n_forms)],
            ]
        )

    form_counts = [0, 1, 1, 3] * 60
    labels_df = labels(spark, enumerate(int(n_forms > 1) for n_forms in form_counts))
    model = ToxicityModel.fit(
        documents(spark, enumerate(map(make_text, form_counts))), labels_df
    )
    assert collect_sorted_rows(
        model.drop_toxic(documents(spark, [(1, make_text(1)), (2, make_text(5))]), 0.3),
        "doc_id",
    ) == [(1,)]


def test_feature_selection_keeps_only_label_correlated_features():
    rows = [np.array(row) for row in [[0, 1, 2], [0, 2], [0, 1, 3], [0, 3]] * 2]
    examples = Examples(
        np.array([10, 11, 12, 13]), rows, np.array([True, True, False, False] * 2)
    )
    # A feature that perfectly separates eight class-balanced examples has G = 2 * 8 * ln 2 = 11.09.
    selected = examples.significant(11.0)
    assert (
        selected.features.tolist() == [12, 13]
        and [row.tolist() for row in selected.rows] == [[0], [0], [1], [1]] * 2
    )
    assert not len(examples.significant(11.1).features)


@pytest.mark.parametrize(
    "model_type, unknown_score", [(ToxicityModel, 0.0), (QualityModel, 0.5)]
)
def test_edge_case_rows_and_labels_produce_valid_scores(
    spark, model_type, unknown_score
):
    docs = documents(spark, edge_case_documents())
    model = model_type.fit(
        docs,
        labels(
            spark, [(None, 1), (900, 0), (903, None), (904, 1), (904, 0), (2**62, 0)]
        ),
    )
    scored_rows = collect_sorted_rows(
        model.score(docs), "doc_id", "text", "row", "score"
    )
    assert [row[:3] for row in scored_rows] == sort_rows(
        (*row, "own") for row in edge_case_documents()
    )
    assert all(0 <= row[3] <= 1 for row in scored_rows)
    assert (
        len({score for _, text, _, score in scored_rows if not (text or "").strip()})
        == 1
    )
    assert model.score(documents(spark, [])).isEmpty()
    empty_model = model_type.fit(documents(spark, []), labels(spark, []))
    assert set(collect_sorted_rows(empty_model.score(docs), "score")) == {
        (unknown_score,)
    }


@pytest.mark.parametrize(
    "limit, taken", [(SampleLimit(rows=7), 7), (SampleLimit(text_bytes=90), 22)]
)
def test_sample_respects_limits_regardless_of_partitioning(spark, limit, taken):
    def extract_constant_feature(texts):
        return HashedNgrams(np.arange(len(texts)), np.zeros(len(texts), np.uint32))

    docs = documents(spark, [(n, f"{n:04}") for n in range(99)])
    labels_df = labels(spark, [(n, n % 2) for n in range(99)])
    first, second = (
        Examples.sample(df, labels_df, extract_constant_feature, limit).labels
        for df in (docs, docs.coalesce(1))
    )
    assert len(first) == taken and first.tolist() == second.tolist()


@pytest.mark.parametrize(
    "query, label, least_recall",
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, data_root, query, label, least_recall
):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(data_dir, "labels")
    }
    rows = query(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for class_label, recall_threshold in ((1, least_recall), (0, 0.97)):
        class_rows = [
            row
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert (
            np.mean([row.predicted == class_label for row in class_rows])
            > recall_threshold
        )

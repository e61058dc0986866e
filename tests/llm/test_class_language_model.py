"""Tests for the class bigram model against a count-based reference implementation. All sentences are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import documents, sort_rows, edge_case_documents, tokenize_words
from tests.support import collect_sorted_rows
from wardledger.llm import queries
from wardledger.llm.class_language_model import TRANSITION_PRIOR, ClassBigramModel
from wardledger.llm.word_classes import FIRST_UNRESERVED_CLASS, RARE, Exchange

PARTS_OF_SPEECH = [
    "the a this that".split(),
    "cat dog bird fish horse mouse".split(),
    "sees hears likes feeds".split(),
]


def sentences(count):
    choice = random.Random(0).choice
    return [
        (
            n,
            " ".join(
                choice(PARTS_OF_SPEECH[part]) for part in (0, 1, 2, 0, 1)
            ).capitalize(),
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def training():
    return sentences(300) + edge_case_documents()[:-1]


@pytest.fixture(scope="module")
def model(spark, training):
    return ClassBigramModel.fit(
        documents(spark, training), Exchange(classes=5, core_words=13), min_count=5
    )


def get_word_classes(model):
    tail = (
        model.vocabulary.where("tail_class is not null")
        .select("word", "tail_class")
        .collect()
    )
    head = zip(model.head.words.to_pylist(), model.head.classes, strict=True)
    return {word.decode(): class_id for word, class_id in [*head, *tail]}


def test_core_and_non_core_words_cluster_by_part_of_speech(model):
    word_classes = dict(
        zip(model.head.words.to_pylist(), model.head.classes, strict=True)
    )
    assert sorted(
        sorted({word_classes[word.encode()] for word in part})
        for part in PARTS_OF_SPEECH
    ) == [[2], [3], [4]]


def test_words_score_the_same_in_head_or_tail(spark):
    docs = documents(spark, sentences(300))
    exchange = Exchange(classes=5, core_words=13)
    full_head_model, small_head_model = (
        ClassBigramModel.fit(docs, exchange, head_words) for head_words in (14, 11)
    )
    assert collect_sorted_rows(small_head_model.score(docs)) == [
        pytest.approx(row) for row in collect_sorted_rows(full_head_model.score(docs))
    ]


def test_tail_word_scores_match_reference_next_to_tail_and_rare_words(spark):
    # Synthetic words with Zipfian frequencies in random order. One is too long for the head vocabulary.
    rng = random.Random(1)
    vocabulary = ["the", "x" * 100, *(f"w{n}" for n in range(150))]
    weights = [1 / (rank + 1) for rank in range(len(vocabulary))]
    random_rows = [
        (1000 + n, " ".join(rng.choices(vocabulary, weights, k=n % 20)))
        for n in range(200)
    ]
    training = sentences(1000) + random_rows[:180]
    model = ClassBigramModel.fit(
        documents(spark, training), Exchange(classes=6, core_words=13), head_words=16
    )
    counts = Counter(word for _, text in training for word in tokenize_words(text))
    clustered_words = {
        word
        for word, class_id in get_word_classes(model).items()
        if class_id >= FIRST_UNRESERVED_CLASS
    }
    assert (
        clustered_words
        == {word for word, count in counts.items() if count >= 3}
        != set(counts)
    )
    assert_scores_match_reference(spark, model, training, random_rows)


def test_exchange_clustering_reaches_local_optimum():
    rng = np.random.default_rng(0)
    tokens = rng.zipf(1.5, 2000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def log_likelihood(classes):
        pairs = Counter(zip(classes[np.roll(tokens, 1)], classes[tokens], strict=True))
        sizes = Counter(classes[tokens])
        return sum(n * np.log(n / sizes[a] / sizes[b]) for (a, b), n in pairs.items())

    classes = Exchange(classes=6, tolerance=1e-12).exchange_one_by_one(bigrams)
    moves = [
        np.where(np.arange(14) == word, new_class, classes)
        for word in range(FIRST_UNRESERVED_CLASS, 14)
        for new_class in range(2, 6)
    ]
    assert max(map(log_likelihood, moves)) == pytest.approx(log_likelihood(classes))


def test_scores_match_reference(spark, model, training):
    assert_scores_match_reference(spark, model, training)


def assert_scores_match_reference(spark, model, training, extra_rows=()):
    word_classes = get_word_classes(model)
    train_tokens = [
        token for _, text in training for token in [*tokenize_words(text), ""]
    ]
    counts = Counter(train_tokens)
    classes = [word_classes.get(token, RARE) for token in ["", *train_tokens]]
    bigram_counts = Counter(pairwise(classes))
    context_counts = Counter(classes[:-1])
    class_mass = Counter({RARE: 0.5})
    for token, count in counts.items():
        class_mass[word_classes.get(token, RARE)] += count + 0.5

    def probability(prev_token, token):
        a = word_classes.get(prev_token, RARE)
        b = word_classes.get(token, RARE)
        transition = (
            bigram_counts[a, b] + TRANSITION_PRIOR * class_mass[b] / class_mass.total()
        ) / (context_counts[a] + TRANSITION_PRIOR)
        return transition * (counts[token] + 0.5) / class_mass[b]

    def build_expected_row(doc_id, text):
        tokens = [*tokenize_words(text), ""]
        unigram_score = sum(
            log10((counts[token] + 0.5) / (len(train_tokens) + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        score = sum(log10(probability(*pair)) for pair in pairwise(["", *tokens]))
        n_known = sum(token in counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            unigram_score,
            score,
            10 ** (-score / len(tokens)),
        )

    assert sum(
        probability("the", token) for token in [*counts, "any unknown word"]
    ) == pytest.approx(1)
    rows = [
        *edge_case_documents(),
        (1, "The cat sees a dog"),
        (2, "dog a sees cat The"),
        (3, "twice twice unheard-of"),
    ]
    rows += extra_rows
    scored_rows = collect_sorted_rows(model.score(documents(spark, rows)))
    assert scored_rows == [
        pytest.approx(row)
        for row in sort_rows(build_expected_row(*row) for row in rows)
    ]
    perplexity = {row[0]: row[-1] for row in scored_rows}
    assert 10 * perplexity[1] < perplexity[2]


def test_model_trained_on_empty_corpus_returns_finite_scores(spark, model):
    empty_model = ClassBigramModel.fit(documents(spark, []))
    assert collect_sorted_rows(empty_model.score(documents(spark, [(1, "a")]))) == [
        pytest.approx((1, 2, 0, 0, log10(0.25), 2))
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_class_model_outperforms_unigram_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )

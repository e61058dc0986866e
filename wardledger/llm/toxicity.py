"""Toxicity scoring with a sparse logistic regression trained by FTRL-proximal.

Follows McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013). L1 regularisation leaves few
non-zero weights, so the model is small enough to ship in the task closure, and the hash space can be large
enough that benign n-grams rarely collide with toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.llm.batches import apply_text_udf
from wardledger.llm.labelled import (
    Examples,
    HashedNgrams,
    SampleLimit,
    find_feature_indexes,
    sigmoid,
)
from wardledger.llm.words import ALPHANUMERIC, Words

# Word offsets of the features: unigrams, bigrams, and bigrams that skip one word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

# Longer words also emit their prefixes of these lengths as unigrams, so inflected forms share features.
STEM_BYTES = (4, 5, 6, 7)

# Each occurrence of a feature up to this limit gets its own weight, to distinguish a single mention from repeated use.
MAX_COUNTED_OCCURRENCES = 3

# Chi-squared critical value at p = 0.01 with one degree of freedom. Weaker features would overfit small label sets.
MIN_G_STATISTIC = 6.63

_SCREEN_MASK = 2**20 - 1


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.

    A weight stays exactly zero until the magnitude of its accumulated gradient exceeds `l1`.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 8

    def train(self, examples: Examples) -> tuple[np.ndarray, float]:
        """Train on `examples` and return the feature weights and the bias. The bias has no L1 penalty."""
        bias_idx = len(examples.features)
        grad_sums = np.zeros(bias_idx + 1)
        squared_grad_sums = np.zeros(bias_idx + 1)

        def compute_weights(active_idx: np.ndarray) -> np.ndarray:
            gradients = grad_sums[active_idx]
            penalty = np.clip(gradients, -self.l1, self.l1)
            penalty[-1] = 0
            return (penalty - gradients) / (
                (self.beta + np.sqrt(squared_grad_sums[active_idx])) / self.alpha
                + self.l2
            )

        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples.rows)):
                active_idx = np.append(examples.rows[example_idx], bias_idx)
                weights = compute_weights(active_idx)
                old_sq_sums = squared_grad_sums[active_idx]
                gradient = sigmoid(weights.sum()) - examples.labels[example_idx]
                squared_grad_sums[active_idx] = new_sq_sums = old_sq_sums + gradient**2
                grad_sums[active_idx] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        weights = compute_weights(np.arange(bias_idx + 1))
        return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression: sorted 32-bit `features` hashes, their non-zero `weights`, and the `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limit: SampleLimit = SampleLimit(),
        optimizer: FtrlParams = FtrlParams(),
    ) -> ToxicityModel:
        """Train on the `docs` that have a `label` in `labels`, sampled up to `limit`; see `Examples.sample`.

        With no training examples, every text scores 0, since nothing is known to be toxic.
        """
        sample = Examples.sample(
            docs,
            labels,
            lambda texts: _extract_ngrams(texts).numbered(MAX_COUNTED_OCCURRENCES),
            limit,
        )
        examples = sample.significant(MIN_G_STATISTIC)
        weights, bias = optimizer.train(examples)
        return cls(
            examples.features[weights != 0],
            weights[weights != 0],
            bias if examples.rows else -np.inf,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a `score` column with the probability that the whole text is toxic.

        A null text is treated as empty and scored by the bias alone. Rows are scored independently without a
        shuffle, so duplicate rows are preserved and ids are ignored.
        """
        return docs.withColumn(
            "score", apply_text_udf(docs, self._probabilities, "double")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, unchanged."""
        return docs.where(
            apply_text_udf(docs, self._probabilities, "double") < threshold
        )

    def _probabilities(self, texts: list[bytes]) -> pa.Array:
        may_have_weight = np.zeros(_SCREEN_MASK + 1, bool)
        may_have_weight[self.features & _SCREEN_MASK] = True
        ngrams = _extract_ngrams(texts)
        text_idx, features = ngrams.where(
            may_have_weight[ngrams.features & _SCREEN_MASK]
        ).numbered(MAX_COUNTED_OCCURRENCES)
        feature_idx = find_feature_indexes(self.features, features)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(
                    text_idx[feature_idx >= 0],
                    self.weights[feature_idx[feature_idx >= 0]],
                    len(texts),
                )
            )
        )


def _extract_ngrams(texts: list[bytes]) -> HashedNgrams:
    """Extract hashed n-gram and stem features, ignoring case and punctuation so that variants of a word match."""
    words = Words.split(
        [text.decode(errors="replace").casefold().encode() for text in texts],
        ALPHANUMERIC,
    )
    word_ngrams = HashedNgrams.of(
        words, [(words.hashes, offsets) for offsets in NGRAM_OFFSETS], bits=32
    )
    return HashedNgrams(
        *map(
            np.concatenate,
            zip(
                word_ngrams,
                *[_extract_stems(words, size) for size in STEM_BYTES],
                strict=True,
            ),
        )
    )


def _extract_stems(words: Words, size: int) -> HashedNgrams:
    starts = words.starts[words.lengths > size]
    stems = replace(words, starts=starts, ends=starts + size)
    return HashedNgrams.of(stems, [(stems.hashes, (0,))], bits=32)

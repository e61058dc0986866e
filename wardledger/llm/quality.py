"""Document quality scoring with a support vector machine over naive Bayes features (NBSVM).

N-gram indicators are scaled by their log-count ratio between the classes (Wang and Manning, "Baselines and
bigrams", ACL 2012). The hinge loss is minimised by dual coordinate descent (Hsieh et al., ICML 2008), and margins
are calibrated to probabilities with Platt scaling, fitted on out-of-fold margins.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.llm.batches import apply_text_udf
from wardledger.llm.labelled import Examples, HashedNgrams, SampleLimit, sigmoid
from wardledger.llm.words import Words, build_byte_table

FEATURE_BITS = 20

# Token offsets for the word n-grams and the word-shape n-grams.
WORD_NGRAMS = ((0,), (0, 1))
SHAPE_NGRAMS = ((0,), (0, 1), (0, 1, 2), (0, 1, 2, 3), (0, 1, 2, 3, 4))

CALIBRATION_FOLDS = 3

_CHARACTER_CLASSES = build_byte_table(
    rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[.,;:]", rb"[!?]", rb"[^\s\w.,;:!?\x80-\xFF]"
)


@dataclass(frozen=True)
class Hyperplane:
    """A linear decision function over a text's feature `ratios`, L2-normalized to remove the effect of text length."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, ngrams: HashedNgrams, num_texts: int) -> np.ndarray:
        values = self.ratios[ngrams.features]
        dot_products = np.bincount(
            ngrams.owners, values * self.weights[ngrams.features], num_texts
        )
        norms = np.sqrt(np.bincount(ngrams.owners, values**2, num_texts))
        return self.bias + dot_products / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class Nbsvm:
    """NBSVM trainer. `cost` weights the hinge loss against the L2 penalty; `smoothing` is added to each feature count.

    Training stops when no projected gradient exceeds `tolerance`, and warns if it reaches `max_epochs` first.
    """

    cost: float = 1.0
    smoothing: float = 1.0
    tolerance: float = 0.1
    max_epochs: int = 500

    def train(
        self, rows: list[np.ndarray], labels: np.ndarray, num_features: int
    ) -> Hyperplane:
        ratios = self.log_count_ratios(rows, labels, num_features)
        weights = np.zeros(num_features)
        bias = 0.0
        duals = np.zeros(len(rows))
        all_indices = np.arange(len(rows))
        active_set = all_indices
        rng = np.random.default_rng(0)
        for _ in range(self.max_epochs):
            max_gradient = 0.0
            for i in rng.permutation(active_set):
                row = rows[i].astype(np.intp)
                sign = 1 if labels[i] else -1
                old_dual = duals[i]
                values = ratios[row]
                values /= np.sqrt(values @ values) or 1
                gradient = sign * (weights[row] @ values + bias) - 1
                # The unit vector and the constant bias feature have a combined squared norm of 2.
                duals[i] = min(max(old_dual - gradient / 2, 0), self.cost)
                if step := sign * (duals[i] - old_dual):
                    weights[row] += step * values
                    bias += step
                    max_gradient = max(max_gradient, abs(gradient))
            if max_gradient <= self.tolerance and len(active_set) == len(rows):
                return Hyperplane(ratios, weights, bias)
            # Shrinking: iterate over only the support vectors until they converge, then confirm with a full pass.
            active_set = (
                all_indices if max_gradient <= self.tolerance else np.flatnonzero(duals)
            )
        warnings.warn(
            f"the support vectors didn't settle within {self.max_epochs} epochs",
            stacklevel=2,
        )
        return Hyperplane(ratios, weights, bias)

    def log_count_ratios(
        self, rows: list[np.ndarray], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        counts = np.full((2, num_features), self.smoothing, float)
        for row, label in zip(rows, labels, strict=True):
            counts[int(label)][row] += 1
        negative, positive = counts / counts.sum(axis=1, keepdims=True)
        return np.log(positive / negative)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, with Platt scaling to convert its margins to probabilities."""

    plane: Hyperplane
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limit: SampleLimit = SampleLimit(),
        svm: Nbsvm = Nbsvm(),
    ) -> QualityModel:
        """Train on at most `limit` of the `docs` that have a `label` in `labels`; see `Examples.sample`.

        With no examples, every text scores 0.5. With only one class, scores are close to the smoothed class prior.
        """
        return cls.of(Examples.sample(docs, labels, _extract_ngrams, limit), svm)

    @classmethod
    def of(cls, examples: Examples, svm: Nbsvm) -> QualityModel:
        plane = svm.train(examples.rows, examples.labels, len(examples.features))
        params_by_hash = np.zeros((2, 2**FEATURE_BITS), np.float32)
        params_by_hash[:, examples.features] = plane.ratios, plane.weights
        return cls(
            Hyperplane(*params_by_hash, plane.bias),
            *_fit_platt_scaling(_out_of_fold_margins(examples, svm), examples.labels),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column, the probability that the text as a whole is high quality.

        Null text is scored like empty text, using only the bias. Rows are scored independently without a shuffle,
        so duplicates are preserved and ids are ignored.
        """
        return docs.withColumn(
            "score", apply_text_udf(docs, self._probabilities, "double")
        )

    def _probabilities(self, texts: list[bytes]) -> pa.Array:
        margins = self.plane.margins(_extract_ngrams(texts).distinct(), len(texts))
        return pa.array(sigmoid(self.slope * margins + self.intercept))


def _extract_ngrams(texts: list[bytes]) -> HashedNgrams:
    """Extract hashed word n-grams and word-shape n-grams.

    A word's shape encodes its character classes and whether it repeats the previous word. Shape n-grams detect
    all-caps text, symbol runs and repetition even in out-of-vocabulary words.
    """
    words = Words.split(texts)
    shapes = words.character_kinds(_CHARACTER_CLASSES).astype(np.uint64) * 2
    shapes[1:] += (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    templates = [(words.hashes, offsets) for offsets in WORD_NGRAMS] + [
        (shapes, offsets) for offsets in SHAPE_NGRAMS
    ]
    return HashedNgrams.of(words, templates, FEATURE_BITS)


def _out_of_fold_margins(examples: Examples, svm: Nbsvm) -> np.ndarray:
    """Return each example's margin from an SVM trained on the other folds."""
    folds = np.arange(len(examples.rows)) % CALIBRATION_FOLDS
    margins = np.zeros(len(examples.rows))
    for fold in range(CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        plane = svm.train(
            [examples.rows[i] for i in train_indices],
            examples.labels[train_indices],
            len(examples.features),
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = plane.margins(
                HashedNgrams(np.zeros_like(examples.rows[i]), examples.rows[i]), 1
            )[0]
    return margins


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Label smoothing and a weak prior keep them finite on separable data."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    l2_penalty = 0.01
    for _ in range(100):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + l2_penalty * coefficients
        )
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])

"""Hashed n-gram indicator features, and size-bounded sampling of labelled documents for training classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null
from wardledger.llm.batches import apply_text_udf, group_into_lists
from wardledger.llm.words import Words, hash_ngrams
from wardledger.storage.scratch import materialized


class HashedNgrams(NamedTuple):
    """Occurrences of hashed features in a slice of texts: `features[i]` occurs in the text at index `owners[i]`."""

    owners: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls,
        words: Words,
        templates: Iterable[tuple[np.ndarray, Sequence[int]]],
        bits: int,
    ) -> HashedNgrams:
        """Hash n-grams to `bits` bits (at most 32). Each template pairs per-word values with the offsets to combine."""
        text_indexes, features = [], []
        for values, offsets in templates:
            starts = words.runs(offsets[-1] + 1)
            text_indexes.append(words.owners[starts])
            features.append(
                (hash_ngrams(values, offsets) >> (64 - bits)).astype(np.uint32)[starts]
            )
        return cls(np.concatenate(text_indexes), np.concatenate(features))

    def where(self, mask: np.ndarray) -> HashedNgrams:
        return HashedNgrams(self.owners[mask], self.features[mask])

    def distinct(self) -> HashedNgrams:
        pairs = np.sort(self.owners.astype(np.int64) << 32 | self.features)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return HashedNgrams(pairs >> 32, pairs.astype(np.uint32))

    def numbered(self, max_occurrences: int) -> HashedNgrams:
        """Keep each feature's first `max_occurrences` (at most four) per text, encoding the rank in the top bits."""
        pairs = np.sort(self.owners.astype(np.int64) << 32 | self.features)
        indexes = np.arange(len(pairs))
        ranks = indexes - np.maximum.accumulate(
            indexes * (np.diff(pairs, prepend=-1) > 0)
        )
        pairs = (pairs ^ ranks << 30)[ranks < max_occurrences]
        return HashedNgrams(pairs >> 32, pairs.astype(np.uint32))


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of documents and bytes of text in a training sample, which bounds memory use when fitting.

    Documents are sampled by hash, so the sample doesn't depend on the partitioning. Documents larger than a
    sixteenth of `text_bytes` are excluded.
    """

    rows: int = 10_000
    text_bytes: int = 24 * 2**20


@dataclass(frozen=True)
class Examples:
    """Labelled sparse indicator vectors: `rows[i]` holds indexes into the sorted `features`."""

    features: np.ndarray
    rows: list[np.ndarray]
    labels: np.ndarray

    @classmethod
    def sample(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        extract_ngrams: Callable[[list[bytes]], HashedNgrams],
        limit: SampleLimit,
    ) -> Examples:
        """Sample the `docs` whose `doc_id` has a `label` in `labels`. Any nonzero label is positive.

        Null ids and labels are ignored. Texts are deduplicated, and a text is positive if any of its labels is.
        """

        def extract_features(texts: list[bytes]) -> pa.Array:
            ngrams = extract_ngrams(texts).distinct()
            return group_into_lists(
                pa.array(ngrams.features.view(np.int32)), ngrams.owners, len(texts)
            )

        sampled_labels = (
            labels.where(all_not_null("doc_id", "label"))
            .groupBy("doc_id")
            .agg(F.max(F.col("label").cast("boolean")).alias("label"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(limit.rows)
        )
        candidates = (
            docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .where(F.octet_length("text") <= limit.text_bytes // 16)
            .groupBy(
                F.xxhash64("text").alias("draw"),
                F.octet_length("text").alias("size"),
                "text",
            )
            .agg(F.max("label").alias("label"))
        )
        with materialized(candidates) as texts:
            sizes = (
                texts.select("draw", "size").orderBy("draw").limit(limit.rows).toArrow()
            )
            hashes_in_budget = sizes["draw"].to_numpy()[
                np.cumsum(sizes["size"].to_numpy()) <= limit.text_bytes
            ]
            sampled_texts = texts.where(
                F.col("draw")
                <= (int(hashes_in_budget[-1]) if len(hashes_in_budget) else 0)
            )
            features = apply_text_udf(sampled_texts, extract_features, "array<int>")
            sample = sampled_texts.select(
                "draw", "label", features.alias("features")
            ).toArrow()
        order = np.argsort(sample["draw"].to_numpy())
        rows = [
            sample["features"][index].values.to_numpy().view(np.uint32)
            for index in order
        ]
        return cls.of(rows, sample["label"].to_numpy()[order])

    @classmethod
    def of(cls, rows: list[np.ndarray], labels: np.ndarray) -> Examples:
        """Build examples from each row's distinct features.

        Features that occur in only one example can't generalize and are dropped.
        """
        all_features = np.concatenate([np.empty(0, np.uint32), *rows])
        all_features.sort()
        is_duplicate = all_features[1:] == all_features[:-1]
        features = all_features[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]
        indexes_per_row = (find_feature_indexes(features, row) for row in rows)
        return cls(
            features,
            [indexes[indexes >= 0].astype(np.int32) for indexes in indexes_per_row],
            labels.astype(bool),
        )

    def significant(self, min_g_statistic: float) -> Examples:
        """Select features whose G-test statistic against the labels is at least `min_g_statistic` (Dunning, 1993)."""
        doc_freqs = np.zeros((2, len(self.features)))
        for row, label in zip(self.rows, self.labels, strict=True):
            doc_freqs[int(label), row] += 1
        class_sizes = np.bincount(self.labels, minlength=2)[:, None]
        g_statistic = np.zeros(len(self.features))
        for observed in (doc_freqs, class_sizes - doc_freqs):
            expected = observed.sum(axis=0) * class_sizes / max(len(self.rows), 1)
            ratios = np.divide(
                observed, expected, out=np.ones_like(observed), where=observed > 0
            )
            g_statistic += 2 * (observed * np.log(ratios)).sum(axis=0)
        is_significant = g_statistic >= min_g_statistic
        new_indexes = np.cumsum(is_significant, dtype=np.int32) - 1
        return Examples(
            self.features[is_significant],
            [new_indexes[row[is_significant[row]]] for row in self.rows],
            self.labels,
        )


def find_feature_indexes(features: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each `wanted` value in the sorted `features`, or -1 if it is missing."""
    if not len(features):
        return np.full(len(wanted), -1)
    indexes = np.searchsorted(features, wanted)
    return np.where(features.take(indexes, mode="clip") == wanted, indexes, -1)


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

"""Exchange clustering: find the word classes that maximise corpus likelihood under a class bigram model.

See Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998). The most frequent words
determine the classes, so they are reassigned sequentially using exact gains on a fixed-size bigram count matrix.
The remaining words have little effect on a class, so tasks reassign them in parallel using first-order gains, as
in Uszkoreit and Brants, "Distributed word clustering" (ACL 2008). All counts cover the full corpus. The set of
out-of-vocabulary words grows with the corpus, so their classes are assigned in a DataFrame using the same gain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.batches import Batches, group_into_lists, map_batches
from wardledger.operators.skew import lookup_join, get_shuffle_partitions
from wardledger.storage.scratch import SizeEstimate

# Reserved word ids that are also fixed class ids: one for all out-of-vocabulary words, one for the end of a text.
RARE, END = 0, 1
FIRST_UNRESERVED_CLASS = 2

WORD_ID_TYPE = np.dtype("<i4")

_MIN_BLOCKS = 64

# Maps the previous and current word ids of each bigram to the matrix rows and columns to increment.
CellIndexer = Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Exchange:
    """Exchange clustering that sweeps the top `core_words` until a sweep gains less than `tolerance` nats per token."""

    classes: int = 48
    core_words: int = 1024
    tolerance: float = 1e-3
    parallel_sweeps: int = 1

    def cluster(self, corpus: DataFrame, vocab_size: int) -> np.ndarray:
        """Return the class of each word.

        `corpus` holds each text's word ids in `numbers`, terminated by END. Frequent words have low ids.
        """
        core_size = min(self.core_words, vocab_size)
        core_ids = np.where(
            np.arange(vocab_size) < core_size, np.arange(vocab_size), RARE
        ).astype(WORD_ID_TYPE)
        bigram_counts = _aggregate_bigram_counts(
            corpus,
            (core_size, core_size),
            lambda prev_ids, word_ids: [(core_ids[prev_ids], core_ids[word_ids])],
        )
        classes = self.exchange_one_by_one(bigram_counts).astype(WORD_ID_TYPE)[core_ids]
        for _ in range(self.parallel_sweeps if vocab_size > core_size else 0):
            classes[core_size:] = self._best_classes(corpus, classes)[core_size:]
        return classes

    def transitions(self, corpus: DataFrame, classes: np.ndarray) -> np.ndarray:
        """Return the matrix of class-to-class transition counts."""
        return _aggregate_bigram_counts(
            corpus,
            (self.classes, self.classes),
            lambda prev_ids, word_ids: [(classes[prev_ids], classes[word_ids])],
        )

    def tail_classes(
        self,
        corpus: DataFrame,
        classes: np.ndarray,
        transition_counts: np.ndarray,
        min_count: int,
    ) -> DataFrame:
        """Assign the best `tail_class` to each out-of-vocabulary `word` with a `count` of at least `min_count`.

        `corpus` must also have `rare`, each text's out-of-vocabulary words in order. `transition_counts` is the
        result of `transitions`. A word's `contexts` holds the counts of its preceding classes, then its following ones.
        """
        width = 2 * self.classes
        gain_per_neighbour = _compute_neighbour_gains(transition_counts)

        def count_contexts(batches: Batches) -> Batches:
            for batch in batches:
                word_ids = _decode_word_ids(batch)
                rare_words = batch["rare"].flatten().dictionary_encode()
                rare_idx = np.flatnonzero(word_ids == RARE)
                codes = rare_words.indices.to_numpy().astype(np.int64)
                neighbours = np.array(
                    [
                        classes[word_ids[rare_idx - 1]],
                        self.classes + classes[word_ids[rare_idx + 1]],
                    ]
                )
                cell_idx, counts = np.unique(
                    codes * width + neighbours, return_counts=True
                )
                # Emit one sparse record per word, packing each count and its column index into a single integer.
                word_idx, columns = np.divmod(cell_idx, width)
                cells = group_into_lists(
                    pa.array(counts * width + columns),
                    word_idx,
                    len(rare_words.dictionary),
                )
                yield pa.record_batch(
                    {
                        "word": rare_words.dictionary,
                        "count": np.bincount(codes),
                        "cells": cells,
                    }
                )

        def assign_classes(batches: Batches) -> Batches:
            for batch in batches:
                counts, columns = np.divmod(batch["cells"].flatten().to_numpy(), width)
                contexts = np.zeros((len(batch), width), np.int64)
                np.add.at(
                    contexts,
                    (batch["cells"].value_parent_indices().to_numpy(), columns),
                    counts,
                )
                best_classes = (
                    _select_best_classes(contexts, gain_per_neighbour)
                    .ravel()
                    .astype(np.int32)
                )
                context_lists = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * width, contexts.ravel()
                )
                yield batch.drop_columns("cells").append_column(
                    "tail_class", best_classes
                ).append_column("contexts", context_lists)

        context_counts = (
            map_batches(
                corpus, count_contexts, "word binary, count long, cells array<long>"
            )
            .groupBy("word")
            .agg(
                F.sum("count").alias("count"),
                F.flatten(F.collect_list("cells")).alias("cells"),
            )
            .where(F.col("count") >= min_count)
        )
        return map_batches(
            context_counts,
            assign_classes,
            "word binary, count long, tail_class int, contexts array<long>",
        )

    def tail_changes(
        self, corpus: DataFrame, tail: DataFrame, tail_size: SizeEstimate
    ) -> np.ndarray:
        """Return the delta to `transitions` when the words in `tail` (materialized `tail_classes`) move out of RARE."""
        contexts = tail.select(
            "tail_class", F.posexplode("contexts").alias("column", "count")
        ).where("count > 0")
        prev_counts, next_counts = np.hsplit(
            _build_count_matrix(
                contexts, "tail_class", "column", (self.classes, 2 * self.classes)
            ),
            2,
        )
        rare_bigrams = map_batches(
            corpus, _extract_rare_bigrams, "first binary, second binary, count long"
        )
        for side in ("first", "second"):
            class_lookup = tail.select(
                F.col("word").alias(side), F.col("tail_class").alias(f"{side}_class")
            )
            rare_bigrams = lookup_join(
                rare_bigrams, class_lookup, [side], dimension_size=tail_size
            )
        tail_transitions = _build_count_matrix(
            rare_bigrams, "first_class", "second_class", (self.classes, self.classes)
        )
        # Adjacent tail words appear as RARE in each other's contexts, so subtract them to avoid double counting.
        prev_counts[:, RARE] -= tail_transitions.sum(axis=0)
        next_counts[:, RARE] -= tail_transitions.sum(axis=1)
        delta = prev_counts.T + next_counts + tail_transitions
        delta[:, RARE] -= prev_counts.sum(axis=0)
        delta[RARE] -= next_counts.sum(axis=0)
        delta[RARE, RARE] -= tail_transitions.sum()
        return delta

    def exchange_one_by_one(self, bigram_counts: np.ndarray) -> np.ndarray:
        """Greedily reassign each word in turn to the class that maximises the likelihood of `bigram_counts`."""
        word_ids = np.arange(len(bigram_counts))
        classes = np.where(
            word_ids < FIRST_UNRESERVED_CLASS,
            word_ids,
            FIRST_UNRESERVED_CLASS + word_ids % (self.classes - FIRST_UNRESERVED_CLASS),
        )
        membership = np.eye(self.classes)[classes]
        transition_counts = membership.T @ bigram_counts @ membership
        sweep_gain = np.inf
        while sweep_gain > self.tolerance * bigram_counts.sum():
            sweep_gain = 0.0
            for word_id in word_ids[FIRST_UNRESERVED_CLASS:]:
                old_class = classes[word_id]
                self_loops = bigram_counts[word_id, word_id]
                next_counts = np.bincount(
                    classes,
                    bigram_counts[word_id] * (word_ids != word_id),
                    self.classes,
                )
                prev_counts = np.bincount(
                    classes,
                    bigram_counts[:, word_id] * (word_ids != word_id),
                    self.classes,
                )
                _add_word_to_class(
                    transition_counts,
                    old_class,
                    -next_counts,
                    -prev_counts,
                    -self_loops,
                )
                gains = _compute_likelihood_gains(
                    transition_counts, next_counts, prev_counts, self_loops
                )
                classes[word_id] = (
                    FIRST_UNRESERVED_CLASS + gains[FIRST_UNRESERVED_CLASS:].argmax()
                )
                _add_word_to_class(
                    transition_counts,
                    classes[word_id],
                    next_counts,
                    prev_counts,
                    self_loops,
                )
                sweep_gain += gains[classes[word_id]] - gains[old_class]
        return classes

    def _best_classes(self, corpus: DataFrame, classes: np.ndarray) -> np.ndarray:
        """Return, for each word, the class with the highest mutual information with its neighbours' classes."""
        select_best = partial(
            _select_best_classes,
            gain_per_neighbour=_compute_neighbour_gains(
                self.transitions(corpus, classes)
            ),
        )

        def get_context_cells(
            prev_ids: np.ndarray, word_ids: np.ndarray
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            return [
                (word_ids, classes[prev_ids]),
                (prev_ids, self.classes + classes[word_ids]),
            ]

        return _aggregate_bigram_counts(
            corpus, (len(classes), 2 * self.classes), get_context_cells, select_best
        )[:, 0]


def _compute_neighbour_gains(transition_counts: np.ndarray) -> np.ndarray:
    expected = (
        np.outer(transition_counts.sum(axis=1), transition_counts.sum(axis=0))
        / transition_counts.sum()
    )
    pmi = np.log((transition_counts + 1) / (expected + 1))
    return np.vstack([pmi, pmi.T])


def _select_best_classes(
    contexts: np.ndarray, gain_per_neighbour: np.ndarray
) -> np.ndarray:
    return FIRST_UNRESERVED_CLASS + (
        contexts @ gain_per_neighbour[:, FIRST_UNRESERVED_CLASS:]
    ).argmax(axis=1, keepdims=True)


def _decode_word_ids(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["numbers"].to_pylist()), WORD_ID_TYPE)


def _extract_rare_bigrams(batches: Batches) -> Batches:
    for batch in batches:
        rare_words = batch["rare"].flatten()
        rare_idx = np.flatnonzero(_decode_word_ids(batch) == RARE)
        bigram_starts = np.flatnonzero(np.diff(rare_idx) == 1)
        bigrams = pa.table(
            {
                "first": rare_words.take(bigram_starts),
                "second": rare_words.take(bigram_starts + 1),
            }
        )
        bigram_counts = bigrams.group_by(
            ["first", "second"], use_threads=False
        ).aggregate([([], "count_all")])
        yield from bigram_counts.rename_columns({"count_all": "count"}).to_batches()


def _build_count_matrix(
    counts: DataFrame, row_key: str, column_key: str, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape)
    for row_idx, column_idx, total in (
        counts.groupBy(row_key, column_key).agg(F.sum("count")).collect()
    ):
        matrix[row_idx, column_idx] = total
    return matrix


def _add_word_to_class(
    transition_counts: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> None:
    transition_counts[class_id] += next_counts
    transition_counts[:, class_id] += prev_counts
    transition_counts[class_id, class_id] += self_loops


def _compute_likelihood_gains(
    transition_counts: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding a word with the given neighbour counts to each class."""

    def xlogx_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
        return (counts + added) * np.log(
            np.maximum(counts + added, 1)
        ) - counts * np.log(np.maximum(counts, 1))

    cross_class_term = xlogx_delta(transition_counts, next_counts) + xlogx_delta(
        transition_counts.T, prev_counts
    )
    same_class_term = xlogx_delta(
        transition_counts.diagonal(), next_counts + prev_counts + self_loops
    )
    class_size_term = xlogx_delta(
        transition_counts.sum(axis=1) + prev_counts, next_counts.sum() + self_loops
    )
    return (
        cross_class_term.sum(axis=1)
        - cross_class_term.diagonal()
        + same_class_term
        - 2 * class_size_term
    )


def _aggregate_bigram_counts(
    corpus: DataFrame,
    shape: tuple[int, int],
    cell_indexer: CellIndexer,
    transform_rows: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Aggregate all bigrams in `corpus` into a count matrix and apply `transform_rows` to its rows.

    Rows are assigned to blocks round-robin. Each batch of texts emits its partial counts as one sparse record per
    block, which is much cheaper than shuffling one row per count.
    """
    height, width = shape
    num_blocks = min(
        height, max(_MIN_BLOCKS, get_shuffle_partitions(corpus.sparkSession))
    )
    cells_per_block = ceil(height / num_blocks) * width

    def compute_partial_counts(batches: Batches) -> Batches:
        row_starts = (
            np.arange(height) % num_blocks * cells_per_block
            + np.arange(height) // num_blocks * width
        ).astype(np.int32)
        for batch in batches:
            word_ids = _decode_word_ids(batch)
            for rows, columns in cell_indexer(np.roll(word_ids, 1), word_ids):
                cell_idx, counts = np.unique(
                    row_starts[rows] + columns, return_counts=True
                )
                block_ids, offsets = np.unique(
                    cell_idx // cells_per_block, return_index=True
                )
                offsets = np.append(offsets, len(cell_idx)).astype(np.int32)
                flat_arrays = [cell_idx % cells_per_block, counts.astype(np.int32)]
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
                ]
                yield pa.record_batch(
                    [block_ids, *list_arrays], ["block", "cells", "counts"]
                )

    def merge_partial_counts(batches: Batches) -> Batches:
        records = (
            record for batch in batches for record in zip(*batch.columns, strict=True)
        )
        for block_id, block_records in groupby(
            records, lambda record: record[0].as_py()
        ):
            totals = np.zeros(cells_per_block)
            for _, cell_idx, counts in block_records:
                totals[cell_idx.values.to_numpy()] += counts.values.to_numpy()
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "rows": [
                        transform_rows(totals.reshape(-1, width)).astype(float).ravel()
                    ],
                }
            )

    partial_counts = map_batches(
        corpus.select("numbers"),
        compute_partial_counts,
        "block int, cells array<int>, counts array<int>",
    )
    counts_by_block = partial_counts.repartition("block").sortWithinPartitions("block")
    merged_blocks = map_batches(
        counts_by_block, merge_partial_counts, "block long, rows array<double>"
    ).toArrow()
    matrix = np.tile(
        transform_rows(np.zeros((1, width))), (cells_per_block // width, num_blocks, 1)
    )
    for block_id, rows in zip(
        merged_blocks["block"].to_pylist(), merged_blocks["rows"], strict=True
    ):
        matrix[:, block_id] = rows.values.to_numpy().reshape(len(matrix), -1)
    return matrix.reshape(-1, matrix.shape[2])[:height]

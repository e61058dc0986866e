"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell. A
query probes cells in order of summed distance until it has enough candidates, then reranks them by exact distance.

Entries are ordered by cell and split into evenly sized blocks, so a large cell spans several tasks. Each query is
routed to the blocks it probes, and hot blocks are replicated to mitigate skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.batches import Batches, map_batches, sizes_to_offsets, concat_ranges
from wardledger.operators.skew import SLICE, HotKeys, get_shuffle_partitions
from wardledger.storage.scratch import materialize, materialize_and_measure

# Codebook size grows with the square root of the row count. This cap bounds the cell table sent to each task.
MAX_CENTROIDS = 512
ENTRIES_PER_CELL = 12

_CANDIDATE_SCHEMA = "query_id long, vec_id long, cell long, distance double"


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized codebooks for the `first` and `second` vector halves. Centroid pair (i, j) is cell `i * size + j`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Codebooks:
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = np.array_split(vectors, 2, axis=-1)
        return _relative_distances(first, self.first), _relative_distances(
            second, self.second
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * self.size + second_dists.argmin(axis=1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, using the multi-sequence algorithm. The heap holds only the frontier."""
        size, distances = self.size, self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        first_dists, second_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(first_dists[0] + second_dists[0], 0, 0)]
        while frontier:
            _, row, column = heappop(frontier)
            yield rows[row] * size + columns[column]
            if column + 1 < size:
                heappush(
                    frontier,
                    (first_dists[row] + second_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < size:
                heappush(frontier, (first_dists[row + 1] + second_dists[0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. `entries` is a materialized DataFrame of `vec_id`, `embedding` and `cell`."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray

    @classmethod
    def build(cls, embeddings: DataFrame, sample_rows: int = 20_000) -> MultiIndex:
        """Index the `embedding` of every `vec_id`, training the codebooks on a hash-based sample of `sample_rows`.

        Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or non-finite
        value, or doesn't have the most common dimension. Duplicate ids keep the lexicographically smallest vector.
        Extra columns are ignored. An empty index returns no results.
        """
        valid_df = _filter_valid_vectors(embeddings)
        dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dimension, _ = dimension_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        vectors, stats = materialize_and_measure(
            _deduplicate_vectors(valid_df, dimension)
        )
        sample = vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
        num_centroids = min(
            max(isqrt(stats.rows // ENTRIES_PER_CELL), 1), MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(_to_matrix(sample, dimension), num_centroids)

        def assign_cells(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "cell", pa.array(codebooks.cells_of(_to_matrix(batch, dimension)))
                )

        entries = materialize(
            map_batches(vectors, assign_cells, f"{vectors.schema.toDDL()}, cell long")
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(num_centroids**2, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(codebooks, entries, cell_sizes)

    def search(
        self, queries: DataFrame, k: int, min_candidates: int, block_rows: int = 4096
    ) -> DataFrame:
        """Return the `k` nearest neighbours of each query among at least `min_candidates` entries.

        The result has `query_id`, `rank`, `vec_id` and `distance`. `queries` has the same schema and validation
        rules as the indexed rows. Distances are Euclidean, in double precision, and ties go to the smaller id.
        A query never matches its own id, and returns all other entries if there are at most `k`.
        """
        spark = queries.sparkSession
        offsets = sizes_to_offsets(self.cell_sizes)
        dimension = self.codebooks.dimension
        probe_cells = partial(
            _visits,
            codebooks=self.codebooks,
            offsets=offsets,
            wanted=max(min_candidates, k + 1),
            block_rows=block_rows,
        )
        queries = _deduplicate_vectors(
            _filter_valid_vectors(queries), dimension
        ).repartition(get_shuffle_partitions(spark), "vec_id")
        schema = "vec_id long, embedding array<double>, block long, cells array<long>"
        probes = materialize(map_batches(queries, probe_cells, schema))
        nonempty_cells = np.flatnonzero(self.cell_sizes)
        layout = pa.table(
            {
                "cell": nonempty_cells,
                "first": offsets[nonempty_cells],
                "size": self.cell_sizes[nonempty_cells],
            }
        )
        position = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
        blocks = self.entries.join(
            F.broadcast(spark.createDataFrame(layout)), "cell"
        ).select(
            "vec_id", "embedding", "cell", F.floor(position / block_rows).alias("block")
        )
        hot_keys = HotKeys.of(probes, ["block"])
        probes, blocks = (
            df.repartition(get_shuffle_partitions(spark), "block", SLICE).groupBy(
                "block", SLICE
            )
            for df in (
                hot_keys.scatter(probes, ["block"]),
                hot_keys.replicate(blocks, ["block"]),
            )
        )
        candidates = probes.cogroup(blocks).applyInArrow(
            lambda left, right: _rerank(left, right, dimension, k), _CANDIDATE_SCHEMA
        )
        return _select_top_k(candidates, k).select(
            "query_id", "rank", "vec_id", "distance"
        )

    def candidates_for_recall(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 200
    ) -> int:
        """Estimate how many candidates `search` needs to reach the target `recall` at `k`.

        This depends on how clustered the vectors are, so it is measured: run a brute-force search for a hash-based
        sample of `sample_queries` queries, then count the entries traversed to reach each true neighbour.
        """
        dimension = self.codebooks.dimension
        sample = (
            _deduplicate_vectors(_filter_valid_vectors(queries), dimension)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_queries)
            .toArrow()
        )
        query_vectors = dict(
            zip(
                sample["vec_id"].to_pylist(), _to_matrix(sample, dimension), strict=True
            )
        )

        def brute_force_search(batches: Batches) -> Batches:
            for block in (_EntryBlock(pa.table(batch), dimension) for batch in batches):
                all_rows = np.arange(len(block.ids))
                yield from (
                    block.nearest(query_id, vector, all_rows, k)
                    for query_id, vector in query_vectors.items()
                )

        ground_truth = _select_top_k(
            map_batches(self.entries, brute_force_search, _CANDIDATE_SCHEMA), k
        )
        depths = []
        for query_id, cells in (
            ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
        ):
            cell_dists = np.add.outer(
                *self.codebooks.distances(query_vectors[query_id])
            ).ravel()
            depths += [
                self.cell_sizes[cell_dists <= cell_dists[cell]].sum()
                - self.cell_sizes[cell]
                + 1
                for cell in cells
            ]
        return int(np.quantile(depths or [0], recall, method="higher"))


class _EntryBlock:
    """A task's in-memory block of index entries, sorted by cell."""

    def __init__(self, entries: pa.Table, dimension: int) -> None:
        entries = entries.sort_by("cell")
        self.ids = entries["vec_id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = _to_matrix(entries, dimension)

    def rows_in(self, cells: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self.cells, cells)
        return concat_ranges(
            starts, np.searchsorted(self.cells, cells, "right") - starts
        )

    def nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> pa.RecordBatch:
        rows = rows[self.ids[rows] != query_id]
        differences = self.vectors.take(rows, axis=0)
        differences -= query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        shortlist = np.flatnonzero(
            distances <= (np.partition(distances, k)[k] if len(rows) > k else np.inf)
        )
        top_k = shortlist[
            np.lexsort((self.ids[rows[shortlist]], distances[shortlist]))[:k]
        ]
        columns = [
            np.full(len(top_k), query_id),
            self.ids[rows[top_k]],
            self.cells[rows[top_k]],
            distances[top_k],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "cell", "distance"])


def _visits(
    batches: Batches,
    codebooks: Codebooks,
    offsets: np.ndarray,
    wanted: int,
    block_rows: int,
) -> Batches:
    """Yield the cells each query must probe to collect `wanted` candidates, with one row per query and block."""
    bounds = offsets.tolist()
    for query in (query for batch in batches for query in batch.to_struct_array()):
        vector = query["embedding"].values.to_numpy().astype(float)
        cells_by_block = {}
        num_candidates = 0
        for cell in codebooks.traverse(vector):
            start, stop = bounds[cell], bounds[cell + 1]
            if start < stop:
                for block in range(start // block_rows, (stop - 1) // block_rows + 1):
                    cells_by_block.setdefault(block, []).append(cell)
                if (num_candidates := num_candidates + stop - start) >= wanted:
                    break
        if num_blocks := len(cells_by_block):
            query_columns = {
                "vec_id": [query["vec_id"].as_py()] * num_blocks,
                "embedding": [vector] * num_blocks,
            }
            yield pa.record_batch(
                {
                    **query_columns,
                    "block": list(cells_by_block),
                    "cells": list(cells_by_block.values()),
                }
            )


def _rerank(probes: pa.Table, entries: pa.Table, dimension: int, k: int) -> pa.Table:
    block = _EntryBlock(entries, dimension)
    queries = zip(
        probes["vec_id"].to_pylist(),
        _to_matrix(probes, dimension),
        probes["cells"],
        strict=True,
    )
    results = [
        block.nearest(query_id, vector, block.rows_in(cells.values.to_numpy()), k)
        for query_id, vector, cells in queries
    ]
    return pa.Table.from_batches(results).combine_chunks() if results else pa.table({})


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return candidates.withColumn("rank", F.row_number().over(distance_window)).where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return (
        vectors.where(F.size("embedding") == dimension)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(table: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return (
        pa.table(table)["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, dimension)
    )


def _relative_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting the vector's squared norm, which is the same for all."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _k_means(
    sample: np.ndarray, num_centroids: int, min_stable_fraction: float = 0.98
) -> np.ndarray:
    """Run Lloyd's algorithm from distinct sample points until `min_stable_fraction` of assignments are unchanged."""
    seeds = sample[np.sort(np.unique(sample.sum(axis=1), return_index=True)[1])]
    centroids = np.resize(seeds, (num_centroids, sample.shape[1]))
    assignments = np.full(len(sample), -1)
    while True:
        prev_assignments = assignments
        assignments = _relative_distances(sample, centroids).argmin(axis=1)
        if (assignments == prev_assignments).sum() >= min_stable_fraction * len(sample):
            return centroids
        for cluster in np.unique(assignments):
            centroids[cluster] = sample[assignments == cluster].mean(axis=0)

"""Exact Hamming-distance self-join of 64-bit fingerprints using segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segment popcounts. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. A range join on the points therefore has no false negatives, and its candidate
pairs are verified exactly.

In a single grid over all axes, a cell would have thousands of neighbours within range. By the pigeonhole principle,
points at most d apart agree on at least one of d + 1 groups of axes. Each group therefore gets its own grid, in
which only points in the same cell are compared. A skewed cell is subdivided the same way along the axes its grid
doesn't use. When that isn't cost-effective, the cell is split into tiles that are compared pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.batches import Batches, map_batches
from wardledger.operators.frames import union_all
from wardledger.operators.skew import lookup_join
from wardledger.storage.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class PopcountGrid:
    """Links fingerprints that differ in at most `max_distance` bits. The other settings only affect performance.

    Popcounts of wide segments cluster around half the width, so narrow segments are far more selective. A task
    compares at most about `cell_points` points pairwise, or twice as many for a pair of tiles.
    """

    max_distance: int = 3
    segment_bits: int = 2
    cell_points: int = 1024

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("a segment has 2, 4, 8 or 16 bits")

    def spanning_links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`one`, `other`) that give the same connected components as all matching pairs would.

        The input must be materialized and have distinct `fingerprint` values. Each cell emits fewer edges than it
        has points, no matter how many of its pairs match.
        """
        sorted_df = (
            self._cells(fingerprints)
            .repartition("cell")
            .withColumn("point", self._point(F.col("fingerprint")))
            .sortWithinPartitions("cell", F.bit_count("fingerprint"), "fingerprint")
        )
        return map_batches(
            sorted_df,
            lambda batches: map(self._links, _rebatch_by_cell(batches)),
            "one long, other long",
        )

    def _cells(self, fingerprints: DataFrame) -> DataFrame:
        """Assign each `fingerprint` to several small cells, so that any two within range share a `cell`."""
        empty_mask = F.lit(0).cast("long")
        initial_grids = (
            fingerprints.sparkSession.range(1)
            .select(self._finer_grids(empty_mask))
            .first()[0]
        )
        pending_df = fingerprints.withColumns(
            {
                "cell": empty_mask,
                "size": F.lit(2**62),
                "finer": F.lit(initial_grids).cast("array<long>"),
            }
        )
        completed_dfs = []
        while True:
            assigned_df = self._placed(pending_df)
            skewed_cells, stats = materialize_and_measure(self._crowded(assigned_df))
            if not stats.rows:
                return union_all(
                    [*completed_dfs, assigned_df.select("cell", "fingerprint")]
                )
            joined_df = materialize(
                lookup_join(
                    assigned_df,
                    skewed_cells,
                    ["cell"],
                    "left",
                    stats,
                    facts_are_stored=True,
                )
            )
            completed_dfs.append(_tile_skewed_cells(joined_df.where(F.isnull("finer"))))
            pending_df = joined_df.where(F.isnotnull("finer"))

    def _placed(self, pending_df: DataFrame) -> DataFrame:
        coordinates = self._point(F.col("fingerprint")).bitwiseAND(F.col("grid"))
        return pending_df.select(
            "fingerprint",
            "cell",
            F.col("size").alias("parent_size"),
            F.explode("finer").alias("grid"),
        ).withColumn("cell", F.xxhash64("cell", "grid", coordinates))

    def _crowded(self, assigned_df: DataFrame) -> DataFrame:
        """Return the skewed cells with their number of `tiles` and, for those worth subdividing, their `finer` grids.

        A cell is subdivided if that replicates fewer rows than tiling and the previous split at least halved it.
        """
        num_tiles = F.ceil(F.col("size") / self.cell_points)
        should_subdivide = (num_tiles > self.max_distance + 1) & (
            2 * F.col("size") <= F.col("parent_size")
        )
        finer_grids = F.when(should_subdivide, self._finer_grids(F.col("grid")))
        return (
            assigned_df.groupBy("cell", "grid", "parent_size")
            .agg(F.count("*").alias("size"))
            .where(num_tiles > 1)
            .select(
                "cell", "size", num_tiles.alias("tiles"), finer_grids.alias("finer")
            )
        )

    def _axes(self) -> dict[int, Column]:
        """Return each segment's bitmask, keyed by bit offset. A grid is the bitwise OR of its axes' masks."""
        segment_mask = F.lit(2**self.segment_bits - 1).cast("long")
        return {
            shift: F.shiftleft(segment_mask, shift)
            for shift in range(0, 64, self.segment_bits)
        }

    def _point(self, fingerprint: Column) -> Column:
        """Replace each segment with its popcount in unary, so the number of differing bits is the Manhattan distance."""

        def to_unary(value: Column) -> Column:
            return F.call_function("shiftleft", F.lit(1).cast("long"), value) - 1

        popcounts = {
            shift: F.bit_count(fingerprint.bitwiseAND(axis))
            for shift, axis in self._axes().items()
        }
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            [
                F.shiftleft(to_unary(popcount), shift)
                for shift, popcount in popcounts.items()
            ],
        )

    def _finer_grids(self, grid: Column) -> Column:
        """Split the unused axes of `grid` into `max_distance + 1` groups and return `grid` extended with each group."""
        unused_axes = F.filter(
            F.array(*self._axes().values()), lambda axis: axis.bitwiseAND(grid) == 0
        )

        def add_axis_group(group: Column) -> Column:
            axes = F.filter(
                unused_axes, lambda _, i: i % (self.max_distance + 1) == group
            )
            return F.aggregate(axes, grid, lambda mask, axis: mask.bitwiseOR(axis))

        return F.array_distinct(
            F.transform(F.sequence(F.lit(0), F.lit(self.max_distance)), add_axis_group)
        )

    def _links(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Build a spanning forest of the matching pairs in each cell.

        Sweeps each cell in order of coordinate sum, comparing every point with its n-th successor in one vectorized step.
        """
        cell_ids, fingerprints, points = (
            batch[name].to_numpy().view(np.uint64)
            for name in ("cell", "fingerprint", "point")
        )
        sweep_keys = np.cumsum(cell_ids != np.roll(cell_ids, 1)) * (
            65 + self.max_distance
        ) + np.bitwise_count(points)
        range_ends = np.searchsorted(
            sweep_keys, sweep_keys + self.max_distance, "right"
        )
        active = np.arange(len(cell_ids))
        components = np.arange(len(cell_ids))
        edges = []
        for offset in count(1):
            active = active[active + offset < range_ends[active]]
            if not len(active):
                break
            candidates = active[
                np.bitwise_count(points[active] ^ points[active + offset])
                <= self.max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= self.max_distance
            ]
            for i in matches[components[matches] != components[matches + offset]]:
                if components[i] != components[i + offset]:
                    components[components == components[i + offset]] = components[i]
                    edges.append((i, i + offset))
        src, dst = fingerprints.view(np.int64)[np.array(edges, int).reshape(-1, 2).T]
        return pa.record_batch({"one": src, "other": dst})


def _tile_skewed_cells(df: DataFrame) -> DataFrame:
    """Assign a new cell id to each pair of tiles in a cell. A cell that isn't skewed is a single tile."""
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_id = F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("own")
    return df.select(
        "cell",
        "fingerprint",
        tile_id,
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("met"),
    ).select(
        F.xxhash64("cell", F.least("own", "met"), F.greatest("own", "met")).alias(
            "cell"
        ),
        "fingerprint",
    )


def _rebatch_by_cell(batches: Batches) -> Batches:
    """Rebatch input sorted by `cell` so that no cell spans multiple batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        cell_ids = combined["cell"].to_numpy()
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        yield combined[:last_cell_start]
        carryover = [combined[last_cell_start:]]
    yield from carryover

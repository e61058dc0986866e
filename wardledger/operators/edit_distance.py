"""An exact similarity join on edit distance that avoids an all-pairs comparison.

Each string is split into segments. After k edits, at most k segments have changed; the rest stay intact and are
only shifted by insertions and deletions in the edited ones. One side is therefore indexed by every combination of
k omitted segments, and the other side probes the index with every possible length change of those segments.
This extends the partition scheme of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011).
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.skew import (
    HotKeys,
    lookup_join,
    get_shuffle_partitions,
    salted_join,
)
from wardledger.storage.scratch import materialize, materialize_and_measure

# More intact segments mean more probes per string but far fewer false positives, which pays off in large blocks.
INTACT_SEGMENTS = 1
LARGE_BLOCK_INTACT_SEGMENTS = 3
LARGE_BLOCK_THRESHOLD = 2000

# A (segment index, length delta) pair for each omitted segment, sorted by index.
EditPattern = tuple[tuple[int, int], ...]


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_edits: int,
    large_block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return the distinct `left_text` and `right_text` pairs in each block with an edit distance up to `max_edits`.

    `block_cols` is the blocking key. The result includes each pair's `distance`. Both inputs are deduplicated
    before matching.
    """
    left, right = (df.select(*block_cols, text_col).distinct() for df in (left, right))
    left_sizes = left.groupBy(*block_cols).agg(F.count("*").alias("left"))
    right_sizes = right.groupBy(*block_cols).agg(F.count("*").alias("right"))
    is_large_block = F.least("left", "right") >= large_block_threshold
    shared_blocks, blocks_size = materialize_and_measure(
        left_sizes.join(right_sizes, list(block_cols)).select(
            *block_cols, is_large_block.alias("crowded")
        )
    )

    def build_signatures(df: DataFrame, is_probe: bool) -> DataFrame:
        patterns = F.when(
            F.col("crowded"),
            _edit_patterns_literal(LARGE_BLOCK_INTACT_SEGMENTS, max_edits, is_probe),
        )
        return materialize(
            lookup_join(df, shared_blocks, block_cols, dimension_size=blocks_size)
            .repartition(get_shuffle_partitions(df.sparkSession), *block_cols, text_col)
            .select(
                *block_cols,
                text_col,
                F.inline(
                    patterns.otherwise(
                        _edit_patterns_literal(INTACT_SEGMENTS, max_edits, is_probe)
                    )
                ),
            )
            .select(
                _signature(text_col, max_edits).alias("signature"),
                *block_cols,
                text_col,
            )
        )

    index = build_signatures(left, is_probe=False).withColumnRenamed(
        text_col, "left_text"
    )
    probes = build_signatures(right, is_probe=True).withColumnRenamed(
        text_col, "right_text"
    )
    join_key = ["signature", *block_cols]
    return (
        salted_join(
            probes,
            index,
            join_key,
            "inner",
            HotKeys.of_products([probes, index], join_key),
        )
        .withColumn("distance", F.levenshtein("left_text", "right_text", max_edits))
        .where(F.col("distance") >= 0)
        .drop("signature")
        .distinct()
    )


def _enumerate_edit_patterns(num_segments: int, max_edits: int) -> list[EditPattern]:
    """List every distribution of edits over the segments, each padded to `max_edits` omitted segments."""
    patterns = set()
    for edits in combinations_with_replacement(
        product(range(num_segments), (-1, 0, 1)), max_edits
    ):
        length_deltas = Counter()
        for segment, delta in edits:
            length_deltas[segment] += delta
        intact = [
            segment for segment in range(num_segments) if segment not in length_deltas
        ]
        omitted = sorted([*length_deltas, *intact][:max_edits])
        patterns.add(tuple((segment, length_deltas[segment]) for segment in omitted))
    return sorted(patterns)


def _edit_patterns_literal(num_intact: int, max_edits: int, is_probe: bool) -> Column:
    """Return the edit patterns as an array literal. The index side is the original, so its length deltas are zero."""
    num_segments = num_intact + max_edits
    patterns = [
        {
            "segments": num_segments,
            "left_out": [i for i, _ in edits],
            "growth": [delta for _, delta in edits],
        }
        for edits in _enumerate_edit_patterns(num_segments, max_edits)
    ]
    selected = [
        pattern for pattern in patterns if is_probe or not any(pattern["growth"])
    ]
    return F.from_json(
        F.lit(json.dumps(selected)),
        "array<struct<segments:int,left_out:array<int>,growth:array<int>>>",
    )


def _signature(text_col: str, max_edits: int) -> Column:
    """Hash the original string length, the omitted segment indices and the remaining substrings."""
    omitted = F.col("left_out")
    length_deltas = F.col("growth")
    original_length = F.length(text_col) - sum(
        length_deltas[gap] for gap in range(max_edits)
    )

    def get_segment_start(segment: Column) -> Column:
        return F.floor(segment * original_length / F.col("segments")).cast("int")

    starts = [
        F.lit(0),
        *[get_segment_start(omitted[gap] + 1) for gap in range(max_edits)],
    ]
    ends = [
        *[get_segment_start(omitted[gap]) for gap in range(max_edits)],
        original_length,
    ]
    substrings = [
        F.substring(
            text_col,
            1 + start + sum(length_deltas[gap] for gap in range(gaps_before)),
            end - start,
        )
        for gaps_before, (start, end) in enumerate(zip(starts, ends, strict=True))
    ]
    return F.xxhash64(original_length, omitted, *substrings)

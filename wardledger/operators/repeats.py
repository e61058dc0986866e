"""Keep rows with unique keys out of a shuffle.

Merging versions and deduplicating leave these rows unchanged, and they are usually the majority. So only key
hashes are counted, and the duplicated ones are broadcast as a Bloom filter. A false positive is shuffled
unnecessarily, which affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardledger.operators.bloom import BloomFilter
from wardledger.operators.skew import (
    KEY_HASH,
    get_broadcast_limit,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from wardledger.storage.scratch import materialized

# A task sorts this many wide rows in about 100 MB of memory.
SORTED_ROWS_PER_TASK = 200_000

# Hashes don't compress, so their range is reduced until about one key in this many has a hash collision.
HASHES_PER_ROW = 256

_COUNT, _MOST = "_count", "_most"


@contextmanager
def lone_and_repeated(
    rows: DataFrame,
    key: Sequence[str],
    row_count: int,
    thin: Callable[[DataFrame], DataFrame],
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split `row_count` materialized `rows` into those whose key is known to be unique, and possible duplicates.

    Both DataFrames are valid only inside the `with` block. Possible duplicates are range-partitioned by key, so
    aggregations and windows on it need no further shuffle. Rows with hot keys are first pre-aggregated by `thin`,
    which reduces them to a few rows. A small input isn't split: all of it is yielded as possible duplicates.
    """
    spark = rows.sparkSession
    if row_count <= get_broadcast_limit(spark).rows:
        yield rows.limit(0), rows
        return
    bloom = BloomFilter.for_keys(spark, row_count // 2)
    observation = Observation()
    hashed = rows.withColumn(
        KEY_HASH, F.pmod(F.xxhash64(*key), F.lit(row_count * HASHES_PER_ROW))
    )
    duplicate_hashes = (
        hashed.groupBy(KEY_HASH)
        .agg(F.count("*").alias(_COUNT))
        .where(F.col(_COUNT) > 1)
    )
    blocks = bloom.bits(
        duplicate_hashes, F.max(_COUNT).alias(_MOST), F.sum(_COUNT).alias(_COUNT)
    )
    observed = blocks.observe(
        observation, F.sum(_COUNT).alias("rows"), F.max(_MOST).alias("most")
    )
    with materialized(observed.drop(_COUNT)) as bits:
        candidates, unique = bloom.probe(hashed, bits)
        is_hot = F.col(_MOST) > get_hot_key_threshold(spark)
        duplicates = candidates.where(~is_hot).select(*rows.columns)
        if (observation.get["most"] or 0) > get_hot_key_threshold(spark):
            duplicates = duplicates.unionByName(
                thin(candidates.where(is_hot).select(*rows.columns))
            )
        duplicate_count = observation.get["rows"] or 1
        estimated_rows = (
            duplicate_count if duplicate_count // 2 <= bloom.capacity else row_count
        )
        min_partitions = min(
            get_shuffle_partitions(spark),
            ceil(estimated_rows / get_hot_key_threshold(spark)),
        )
        num_partitions = max(
            min_partitions, ceil(estimated_rows / SORTED_ROWS_PER_TASK)
        )
        yield unique.select(*rows.columns), duplicates.repartitionByRange(
            num_partitions, *key
        )

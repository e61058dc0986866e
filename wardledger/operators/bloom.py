"""A Bloom filter stored as a broadcast table, used to avoid shuffling rows whose join key cannot match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators.skew import (
    KEY_HASH,
    get_broadcast_limit,
    fits_broadcast,
    lookup_join,
    with_key_hash,
)
from wardledger.storage.scratch import SizeEstimate, materialize

# A key sets one bit in each word of its block. This many keys per block gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 48

_BLOCK, _BLOCK_BYTES = "_block", 80
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


@dataclass(frozen=True)
class BloomFilter:
    """The layout of a split block Bloom filter.

    Its size is capped at the broadcast limits. Exceeding its capacity raises the false positive rate.
    """

    blocks: int

    @classmethod
    def for_keys(cls, spark: SparkSession, num_keys: int) -> BloomFilter:
        limit = get_broadcast_limit(spark)
        return cls(
            max(
                1,
                min(
                    ceil(num_keys / KEYS_PER_BLOCK),
                    limit.rows,
                    limit.bytes // _BLOCK_BYTES,
                ),
            )
        )

    @property
    def capacity(self) -> int:
        return self.blocks * KEYS_PER_BLOCK

    def bits(self, hashed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Build the bitset for the key hashes in `hashed_df`, with one row per block and any `extra_aggs`."""
        one = F.lit(1).cast("long")
        words = [
            F.bit_or(F.call_function("shiftleft", one, _bit_position(word))).alias(word)
            for word in _WORD_COLUMNS
        ]
        # Repartition first: the raw hashes are smaller to shuffle than each task's partially aggregated blocks.
        return (
            self._with_block(hashed_df)
            .repartition(_BLOCK)
            .groupBy(_BLOCK)
            .agg(*words, *extra_aggs)
        )

    def probe(
        self, hashed_df: DataFrame, bitset_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows by key hash into possible matches and definite non-matches, both with their block's columns."""
        joined_df = self._with_block(hashed_df).join(
            F.broadcast(bitset_df), _BLOCK, "left"
        )
        is_hit = reduce(
            and_, [F.bit_get(word, _bit_position(word)) == 1 for word in _WORD_COLUMNS]
        ).eqNullSafe(True)
        return joined_df.where(is_hit), joined_df.where(~is_hit)

    def divide(
        self, df: DataFrame, key: Sequence[str], bitset_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Hash `key` and split `df` with `probe`, returning only the original columns."""
        candidates_df, unmatched_df = self.probe(with_key_hash(df, key), bitset_df)
        return candidates_df.select(*df.columns), unmatched_df.select(*df.columns)

    def _with_block(self, hashed_df: DataFrame) -> DataFrame:
        return hashed_df.withColumn(_BLOCK, F.pmod(KEY_HASH, F.lit(self.blocks)))


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], keys_size: SizeEstimate
) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`. Duplicate rows may be dropped.

    Both inputs must be materialized, and `keys_size` is an upper bound on the size of `keys_df`.
    If `keys_df` is too large to broadcast, only the rows that pass its Bloom filter are shuffled for the join.
    """
    if fits_broadcast(df.sparkSession, keys_size):
        return lookup_join(df, keys_df, on, "left_anti", keys_size)
    bloom = BloomFilter.for_keys(df.sparkSession, keys_size.rows)
    candidates_df, unmatched_df = bloom.divide(
        df, on, materialize(bloom.bits(with_key_hash(keys_df, on)))
    )
    return lookup_join(candidates_df.distinct(), keys_df, on, "left_anti").unionByName(
        unmatched_df
    )


def _bit_position(word_col: str) -> Column:
    return F.pmod(
        F.xxhash64(KEY_HASH, F.lit(_WORD_COLUMNS.index(word_col))), F.lit(64)
    ).cast("int")

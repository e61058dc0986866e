"""Ordered window functions over partitions that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardledger.functions.columns import ColumnOrName
from wardledger.functions.money import or_zero
from wardledger.operators.skew import (
    KEY_HASH,
    SLICES,
    HotKeys,
    broadcast_if_small,
    get_max_salt_buckets,
    with_key_hash,
)
from wardledger.storage.scratch import materialize

_BLOCK, _CARRY = "_block", "_carry"


@dataclass(frozen=True)
class SkewAwareWindow:
    """Rows partitioned by `key` and sorted by `order`, which must be unique within a key.

    A plain window processes all rows of a key in one task. Here hot keys are split into blocks of consecutive
    rows. Windows run within each block, and values needed from other blocks are carried over through one
    summary row per block: at most one per hot key plus a few per shuffle partition. Other keys stay unsplit
    in block 0, and without hot keys the plan is a plain window.
    """

    blocks: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    is_cut: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> SkewAwareWindow:
        df = materialize(df)
        hot_keys = HotKeys.of(df, key)
        if not hot_keys:
            return cls(with_key_hash(df, key).withColumn(_BLOCK, F.lit(0)), key, order)
        tagged = hot_keys.attach(df, key)
        total_buckets = hot_keys.table.agg(F.sum(SLICES)).first()[0]
        non_hot_df = (
            tagged.where(F.isnull(SLICES)).drop(SLICES).withColumn(_BLOCK, F.lit(0))
        )
        # Range boundaries vary between executions, so materialize to keep the block IDs stable.
        hot_df = materialize(
            tagged.where(F.isnotnull(SLICES))
            .drop(SLICES)
            .repartitionByRange(
                min(total_buckets, get_max_salt_buckets(df.sparkSession)), *key, *order
            )
            .withColumn(_BLOCK, F.spark_partition_id() + 1)
        )
        return cls(non_hot_df.unionByName(hot_df), key, order, is_cut=True)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(KEY_HASH, _BLOCK)

    def where(self, condition: Column) -> SkewAwareWindow:
        """Filter rows. If keys were split, materialize so later carry-overs don't recompute earlier windows."""
        filtered = self.blocks.where(condition)
        return replace(self, blocks=materialize(filtered) if self.is_cut else filtered)

    def with_previous(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the previous row's `value` (lag); null for a key's first row."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the next row's `value` (lead); null for a key's last row."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_running_sum(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the running sum of `value`, including the current row."""
        start = Window.unboundedPreceding
        preceding_blocks_sum = F.sum(F.sum(value)).over(
            self._across_blocks().rowsBetween(start, -1)
        )
        block_running_sum = F.sum(value).over(self._in_block().rowsBetween(start, 0))
        return self._with(
            name, preceding_blocks_sum, or_zero(_CARRY) + or_zero(block_running_sum)
        )

    def with_total(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the sum of `value` over all rows of the key."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        key_total = F.sum(F.sum(value)).over(
            self._across_blocks().rowsBetween(*unbounded_frame)
        )
        block_total = F.sum(value).over(self._in_block().rowsBetween(*unbounded_frame))
        return self._with(name, key_total, F.coalesce(_CARRY, block_total))

    def _with_neighbour(
        self,
        name: str,
        value: ColumnOrName,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> SkewAwareWindow:
        # The struct distinguishes an adjacent row with a null value from no adjacent row in the block.
        wrapped = F.named_struct(F.lit("value"), value)
        carry = offset_fn(boundary_agg(wrapped, F.struct(*self.order))).over(
            self._across_blocks()
        )
        return self._with(
            name,
            carry,
            F.coalesce(offset_fn(wrapped).over(self._in_block()), _CARRY)["value"],
        )

    def _with(self, name: str, carry: Column, result: Column) -> SkewAwareWindow:
        block_key = F.struct(*self.key, _BLOCK)
        carry_df = (
            self.blocks.where(F.col(_BLOCK) > 0)
            .groupBy(*self.key, _BLOCK)
            .agg(carry.alias(_CARRY))
            .select(block_key.alias("_carried_to"), _CARRY)
        )
        carry_df = broadcast_if_small(carry_df) if self.is_cut else carry_df
        joined = self.blocks.join(carry_df, block_key == F.col("_carried_to"), "left")
        return replace(
            self, blocks=joined.withColumn(name, result).drop("_carried_to", _CARRY)
        )

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(KEY_HASH, *self.key, _BLOCK).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(_BLOCK)

"""Incrementally maintained grouped totals over the latest version of each record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from wardledger.functions.columns import alias_columns
from wardledger.functions.money import total
from wardledger.operators.versions import get_max_per_key
from wardledger.storage.partitioning import id_range_partition_expr
from wardledger.storage.scratch import materialized
from wardledger.storage.table import ProgressMarker, Table


def add_to_totals(
    totals: Table,
    deltas_df: DataFrame,
    group_cols: Sequence[str],
    marker: ProgressMarker,
) -> None:
    """Sum the non-grouping columns of `deltas_df` by `group_cols` and add the results to the stored totals."""
    sums = alias_columns(
        {name: total(name) for name in deltas_df.columns if name not in group_cols}
    )

    def sum_by_group(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(*sums)

    totals.merge(sum_by_group(deltas_df), sum_by_group, marker)


@dataclass(frozen=True)
class LiveTotals:
    """An incremental aggregate: `totals` holds the sums of `measures` per `group`, and `latest` their source rows.

    A record's latest row is its maximum by the `order` columns, so changes may arrive out of order. The last
    column of `key` is the record ID.
    """

    latest: Table
    totals: Table
    key: Sequence[str]
    order: Sequence[str]
    group: Sequence[str]
    measures: Mapping[str, Column]

    def apply(self, df: DataFrame, marker: ProgressMarker) -> None:
        """Upsert changed records, retracting their old contributions from the totals and adding the new ones.

        `df` must have one row per key. The totals are committed first. If the job fails before `latest` is
        committed, the retry finds the progress marker on the totals and only updates `latest`.
        """
        if self.latest.has_reached(marker):
            return
        with materialized(df) as changes_df:
            self.latest.create(
                changes_df.schema,
                id_range_partition_expr(df.sparkSession, self.key[-1]),
            )
            partitions = self.latest.partitions_of(changes_df)
            stored_df = self.latest.read(partitions)
            before_df = stored_df.join(changes_df, list(self.key), "left_semi")
            after_df = self._newest(before_df.unionByName(changes_df))
            deltas_df = self._contributions(after_df, 1).unionByName(
                self._contributions(before_df, -1)
            )
            add_to_totals(self.totals, deltas_df, self.group, marker)
            self.latest.publish(
                self.latest.prepare(
                    partitions, self._newest(stored_df.unionByName(changes_df)), marker
                )
            )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_max_per_key(df, self.key, self.order)

    def _contributions(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *self.group,
            *alias_columns(
                {name: value * sign for name, value in self.measures.items()}
            ),
        )

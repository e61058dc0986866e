"""Streaming jobs that maintain an entity's latest rows and SCD Type 2 history from out-of-order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardledger.functions.columns import all_not_null, any_null
from wardledger.model import EXTRACT_DATE, HOSPITAL, TEXT, Entity, to_ddl
from wardledger.operators.frames import union_all
from wardledger.operators.history import (
    build_scd2_versions,
    mark_as_current,
    run_winners,
)
from wardledger.operators.versions import get_max_per_key
from wardledger.silver.conform import HISTORY_SPECS
from wardledger.silver.tables import create_history_table, get_partitions_for_keys
from wardledger.storage.scratch import materialized
from wardledger.storage.table import ProgressMarker
from wardledger.storage.warehouse import Warehouse
from wardledger.streaming.job import ExtractStreams, StreamJob, filter_unseen_rows


class LatestRows(StreamJob):
    """Upserts the latest row for each key. A late-arriving older row never overwrites a newer one."""

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        super().__init__(warehouse)
        self.entity = entity
        self.name = f"latest_{entity.name}"
        schema = to_ddl(
            {entity.id: TEXT, HOSPITAL: TEXT, EXTRACT_DATE: "date"} | entity.types
        )
        self.latest = self.table_by_id(self.name, schema, entity.id)
        self.keyless = warehouse.quarantine(self.name).create(schema)

    def watch(self, source_dir: str, **options: str) -> DataFrame:
        return ExtractStreams(self.spark, source_dir, **options).rows(self.entity)

    def apply(self, batch_df: DataFrame, marker: ProgressMarker) -> None:
        key = self.entity.key
        self.keyless.append(batch_df.where(any_null(key)), marker)
        self.latest.merge(
            self._greatest(batch_df.where(all_not_null(*key))), self._greatest, marker
        )

    def result(self) -> DataFrame:
        return self.latest.read()

    def _greatest(self, df: DataFrame) -> DataFrame:
        return get_max_per_key(
            df, self.entity.key, [EXTRACT_DATE, *self.entity.attributes]
        )


class LiveHistory(StreamJob):
    """Maintains the same SCD Type 2 history as a hospital feed's silver table, regardless of batching.

    A micro-batch may contain only part of an extract, and the remaining rows can change the result. Each
    batch's deduplicated rows are therefore stored, and the history of the keys in a batch is rebuilt from
    all rows stored for those keys.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        super().__init__(warehouse)
        self.history = HISTORY_SPECS[entity]
        self.name = f"live_{entity.name}_history"
        self.versions = create_history_table(
            warehouse.table(self.name), self.history.schema, self.history.key
        )
        self.winners = self.table_by_id(
            f"{self.name}_winners", self.history.schema, self.history.key
        )

    def watch(self, source_dir: str, **options: str) -> DataFrame:
        return self.history.conform(
            ExtractStreams(self.spark, source_dir, **options).rows(self.history.entity)
        )

    def apply(self, batch_df: DataFrame, marker: ProgressMarker) -> None:
        if self.versions.has_reached(marker):
            return
        key = self.history.key
        with materialized(mark_as_current(run_winners(batch_df, key))) as deduped_df:
            self.winners.append(deduped_df, marker)
            keys_df = deduped_df.select(key)
            changes_df = self.winners.lookup(keys_df).select(*batch_df.columns)
            rebuilt_df = build_scd2_versions(
                mark_as_current(run_winners(changes_df, key)), key, self.history.tracked
            )
            partitions = get_partitions_for_keys(
                self.versions, keys_df, key, expired_too=True
            )
            unchanged_df = self.versions.read(partitions).join(
                keys_df, key, "left_anti"
            )
            null_key_df = filter_unseen_rows(
                self.versions, mark_as_current(self.history.keyless(batch_df))
            )
            self.versions.publish(
                self.versions.prepare(
                    partitions,
                    union_all([unchanged_df, rebuilt_df, null_key_df]),
                    marker,
                )
            )

    def result(self) -> DataFrame:
        return self.versions.read()

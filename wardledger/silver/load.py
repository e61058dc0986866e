"""Load the silver tables: a full refresh for reference tables and an SCD Type 2 merge for the rest."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.model import Entity
from wardledger.operators.history import (
    EXPIRED,
    IMMEDIATE,
    IS_CURRENT,
    MergePolicy,
    build_scd2_versions,
    mark_as_current,
    run_winners,
)
from wardledger.operators.repeats import lone_and_repeated
from wardledger.session import run_concurrently
from wardledger.silver.conform import HISTORY_SPECS, conform_list
from wardledger.silver.late_extracts import backfill_late_rows
from wardledger.silver.tables import (
    MERGE_JOB,
    merge_progress_marker,
    get_or_create_silver_table,
    get_key_distribution,
)
from wardledger.sources.extracts import filter_by_extract_date
from wardledger.storage.table import Snapshot, Table
from wardledger.storage.warehouse import Warehouse


def refresh_list(warehouse: Warehouse, entity: Entity, df: DataFrame) -> Table:
    """Overwrite the silver departments or providers table with the conformed extract."""
    return get_or_create_silver_table(warehouse, entity).replace(
        conform_list(df, entity)
    )


def prepare_merge(
    table: Table,
    entity: Entity,
    extracts_df: DataFrame,
    end_date: date,
    policy: MergePolicy = IMMEDIATE,
) -> Snapshot:
    """Stage, without publishing, a merge of the extracts after the last merged date, up to and including `end_date`.

    Each extract date is one run. Only partitions holding the current versions of incoming keys are read and
    rewritten, and only rows with duplicate keys are shuffled, once. Rows for already merged dates are handled
    by `backfill_late_rows`.
    """
    spec = HISTORY_SPECS[entity]
    conformed_df = spec.conform(
        filter_by_extract_date(extracts_df, table.last_day(MERGE_JOB), end_date)
    )
    distribution = get_key_distribution(table, conformed_df, spec.key)
    # An existing version is the only row for its key and run, so deduplication always retains it.
    existing_df = table.read(distribution.partitions).drop(EXPIRED, IS_CURRENT)
    candidates_df = conformed_df.where(F.isnotnull(spec.key)).unionByName(existing_df)
    deduplicate = partial(run_winners, key=spec.key, policy=policy)
    with lone_and_repeated(
        candidates_df, [spec.key], distribution.rows + existing_df.count(), deduplicate
    ) as (unique_df, duplicates_df):
        scd2_df = build_scd2_versions(
            mark_as_current(deduplicate(duplicates_df)), spec.key, spec.tracked, policy
        )
        versions_df = scd2_df.unionByName(
            mark_as_current(unique_df.unionByName(spec.keyless(conformed_df)))
        )
        return table.prepare(
            distribution.partitions,
            versions_df,
            merge_progress_marker(end_date),
            distribution.is_clustered,
        )


def merge_history(
    warehouse: Warehouse,
    entity: Entity,
    extracts_df: DataFrame,
    end_date: date,
    policy: MergePolicy = IMMEDIATE,
) -> Table:
    """Atomically merge all unprocessed extracts, up to and including `end_date`, into the history table."""
    table = get_or_create_silver_table(warehouse, entity)
    if not table.has_reached(merge_progress_marker(end_date)):
        table.publish(prepare_merge(table, entity, extracts_df, end_date, policy))
    return table


def load_silver(
    warehouse: Warehouse, extracts_by_entity: Mapping[Entity, DataFrame]
) -> Warehouse:
    """Update the given entities' silver tables from all of their extracts, including late-arriving rows."""

    def load_entity(entity: Entity) -> None:
        extracts_df = extracts_by_entity[entity]
        if entity not in HISTORY_SPECS:
            refresh_list(warehouse, entity, extracts_df)
        elif pending_dates := backfill_late_rows(warehouse, entity, extracts_df):
            merge_history(warehouse, entity, extracts_df, pending_dates[-1])

    run_concurrently(warehouse.spark, load_entity, extracts_by_entity)
    return warehouse

"""SCD Type 2 history with soft deletes, which can only be detected from a hospital's full extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import run_time
from wardledger.model import EXTRACT_DATE, HOSPITAL, Entity
from wardledger.operators.history import (
    INSERTED,
    build_scd2_versions,
    mark_as_current,
    run_winners,
)
from wardledger.silver.conform import HISTORY_SPECS, HistorySpec
from wardledger.silver.tables import (
    MERGE_JOB,
    create_history_table,
    get_current_partitions,
    merge_progress_marker,
    get_partitions_for_keys,
    get_silver_table_name,
)
from wardledger.sources.extracts import filter_by_extract_date
from wardledger.storage.table import Table
from wardledger.storage.warehouse import Warehouse

IS_DELETED = "is_deleted"


def get_soft_delete_history(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the entity's history table with an `is_deleted` flag, creating it if it doesn't exist."""
    spec = HISTORY_SPECS[entity]
    table = warehouse.table(f"{get_silver_table_name(entity)}_with_deletions")
    return create_history_table(table, f"{spec.schema}, {IS_DELETED} boolean", spec.key)


def merge_with_deletions(
    warehouse: Warehouse,
    entity: Entity,
    incremental_df: DataFrame,
    full_extracts_df: DataFrame,
    end_date: date,
) -> Table:
    """Atomically merge unprocessed incremental and full extracts, up to and including `end_date`.

    A full extract is a complete snapshot of a hospital's table. The hospital's current versions whose key is missing
    from all of that day's rows are expired and flagged as deleted. A deleted key that reappears is inserted as new.
    """
    spec = HISTORY_SPECS[entity]
    table = get_soft_delete_history(warehouse, entity)
    if table.has_reached(merge_progress_marker(end_date)):
        return table
    incremental_df, full_df = (
        filter_by_extract_date(df, table.last_day(MERGE_JOB), end_date)
        for df in (incremental_df, full_extracts_df)
    )
    full_extract_dates = dict(
        full_df.groupBy(HOSPITAL).agg(F.collect_set(EXTRACT_DATE)).collect()
    )
    conformed_df = spec.conform(incremental_df.unionByName(full_df)).withColumn(
        IS_DELETED, F.lit(False)
    )
    affected_partitions = {
        *get_partitions_for_keys(table, conformed_df, spec.key),
        *(get_current_partitions(table) if full_extract_dates else []),
    }
    candidates_df = table.read(affected_partitions).unionByName(
        mark_as_current(run_winners(conformed_df, spec.key))
    )
    versions_df = _build_versions_with_tombstones(
        candidates_df, spec, _full_extract_run_times(full_extract_dates)
    ).unionByName(mark_as_current(spec.keyless(conformed_df)))
    table.publish(
        table.prepare(affected_partitions, versions_df, merge_progress_marker(end_date))
    )
    return table


def _full_extract_run_times(dates_by_hospital: dict[str, list[date]]) -> Column:
    """Return an array column with the run times of the full extracts from each row's hospital."""
    date_exprs = [
        F.when(F.col(HOSPITAL) == hospital, F.lit(dates))
        for hospital, dates in dates_by_hospital.items()
    ]
    return F.transform(F.coalesce(*date_exprs, F.array().cast("array<date>")), run_time)


def _build_versions_with_tombstones(
    candidates_df: DataFrame, spec: HistorySpec, full_run_times: Column
) -> DataFrame:
    """Build SCD2 versions, using a tombstone to expire a version at the first full extract missing its key."""
    key_window = Window.partitionBy(spec.key).orderBy(INSERTED)
    next_full_run = F.array_min(
        F.filter(full_run_times, lambda run_ts: run_ts > F.col(INSERTED))
    )
    deleted_at = F.when(
        F.isnull("_next") | (next_full_run < F.col("_next")), next_full_run
    )
    with_tombstones_df = (
        candidates_df.withColumn("_next", F.lead(INSERTED).over(key_window))
        .select(
            "*",
            F.posexplode(F.array_compact(F.array(INSERTED, deleted_at))).alias(
                "_copy", "_at"
            ),
        )
        .withColumns({INSERTED: F.col("_at"), IS_DELETED: F.col("_copy") == 1})
        .select(*candidates_df.columns)
    )
    return (
        build_scd2_versions(with_tombstones_df, spec.key, [*spec.tracked, IS_DELETED])
        .withColumn("_is_tombstone", F.col(IS_DELETED))
        .withColumn(IS_DELETED, F.lead(IS_DELETED, default=False).over(key_window))
        .where(~F.col("_is_tombstone"))
        .drop("_is_tombstone")
    )

"""Storage and partition layout of the silver tables.

A history table has one partition of current versions and one of expired versions per ID range, plus one per quarter
for versions with a null key. A merge overwrites only current partitions and appends to the others.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import SECONDS_PER_DAY
from wardledger.model import Entity
from wardledger.operators.history import INSERTED, IS_CURRENT
from wardledger.silver.conform import HISTORY_SPECS, LIST_SCHEMAS
from wardledger.storage.partitioning import id_range_partition_expr
from wardledger.storage.table import ProgressMarker, Table
from wardledger.storage.warehouse import Warehouse

MERGE_JOB = "history merge"

_CURRENT = "current"
_EXPIRED = "expired"
_KEYLESS = "keyless"

# Once output files average this many rows, making them larger isn't worth a shuffle.
FILE_ROWS = 20_000


class PartitionDistribution(NamedTuple):
    """The current-version partitions a batch maps to, its row count, and whether the write can skip a shuffle."""

    partitions: list[str]
    rows: int
    is_clustered: bool


def get_silver_table_name(entity: Entity) -> str:
    return f"silver_{entity.name}"


def get_or_create_silver_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the entity's silver table, creating it with its declared schema if it doesn't exist."""
    table = warehouse.table(get_silver_table_name(entity))
    if entity not in HISTORY_SPECS:
        return table.create(LIST_SCHEMAS[entity])
    return create_history_table(
        table, HISTORY_SPECS[entity].schema, HISTORY_SPECS[entity].key
    )


def create_history_table(table: Table, schema: str, key: str) -> Table:
    range_expr = f"concat(if({IS_CURRENT}, '{_CURRENT}', '{_EXPIRED}'), '-', {id_range_partition_expr(table.spark, key)})"
    quarter_expr = (
        f"concat('{_KEYLESS}-', unix_seconds({INSERTED}) div {91 * SECONDS_PER_DAY})"
    )
    return table.create(
        schema, partition_by=f"if({key} IS NULL, {quarter_expr}, {range_expr})"
    )


def get_partitions_for_keys(
    table: Table, df: DataFrame, key: str, expired_too: bool = False
) -> list[str]:
    """Return the current-version partitions for the keys in `df`, plus the expired ones if `expired_too` is set."""
    current_partitions = table.partitions_of(_mark_keys_as_current(df, key))
    return current_partitions + [
        name.replace(_CURRENT, _EXPIRED) for name in current_partitions if expired_too
    ]


def get_key_distribution(
    table: Table, df: DataFrame, key: str
) -> PartitionDistribution:
    """Measure how rows with a non-null key are distributed across table partitions and Spark read tasks."""
    assignments_df = _mark_keys_as_current(df, key).select(
        table.partition_of_row().alias("name"), F.spark_partition_id().alias("task")
    )
    stats_df = assignments_df.groupBy("name").agg(
        F.count("*").alias("rows"), F.size(F.collect_set("task")).alias("tasks")
    )
    stats = stats_df.collect()
    row_count = sum(partition.rows for partition in stats)
    file_count = sum(partition.tasks for partition in stats)
    return PartitionDistribution(
        [partition.name for partition in stats],
        row_count,
        row_count >= file_count * FILE_ROWS,
    )


def get_current_partitions(table: Table) -> list[str]:
    """Return the current-version partitions for all keys."""
    return [name for name in table.partitions() if name.startswith(_CURRENT)]


def read_current_versions(table: Table) -> DataFrame:
    """Read the current versions, including those with a null key. Expired partitions are pruned."""
    return table.read(
        [name for name in table.partitions() if not name.startswith(_EXPIRED)]
    )


def merge_progress_marker(run_date: date) -> ProgressMarker:
    return ProgressMarker.of_day(MERGE_JOB, run_date)


def get_last_merged_date(warehouse: Warehouse, entity: Entity) -> date | None:
    """Return the entity's last merged date, or None before the first merge and for full-refresh tables."""
    return warehouse.table(get_silver_table_name(entity)).last_day(MERGE_JOB)


def _mark_keys_as_current(df: DataFrame, key: str) -> DataFrame:
    scd2_columns = {IS_CURRENT: F.lit(True), INSERTED: F.lit(None).cast("timestamp")}
    return df.where(F.isnotnull(key)).select(key).withColumns(scd2_columns)

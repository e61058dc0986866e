"""Daily incremental load of one entity, from its landing files to its silver history table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.ingest.bronze import bronze_rows, load_bronze_table
from wardledger.model import EXTRACT_DATE, HOSPITAL, HOSPITALS, Entity
from wardledger.operators.history import run_winners
from wardledger.session import run_concurrently
from wardledger.silver.conform import HISTORY_SPECS, IS_QUARANTINED
from wardledger.silver.load import merge_history
from wardledger.silver.tables import read_current_versions, get_or_create_silver_table
from wardledger.storage.warehouse import Warehouse


def merge_landed_files(
    warehouse: Warehouse, entity: Entity, run_date: date
) -> DataFrame:
    """Merge both hospitals' active landing files as a single run, and report the outcome for each incoming key.

    The report has each key's deduplicated row and a `merge_action` of new, changed or unchanged.
    """
    run_concurrently(
        warehouse.spark,
        lambda hospital: load_bronze_table(warehouse, hospital, entity),
        HOSPITALS,
    )
    bronze_df = bronze_rows(warehouse, entity).withColumn(EXTRACT_DATE, F.lit(run_date))
    pre_merge_df = read_current_versions(get_or_create_silver_table(warehouse, entity))
    merge_history(warehouse, entity, bronze_df, run_date)

    spec = HISTORY_SPECS[entity]
    tracked_values = F.struct(*spec.tracked)
    existing_df = pre_merge_df.select(spec.key, tracked_values.alias("stored"))
    action = (
        F.when(F.isnull("stored"), "new")
        .when(F.col("stored") == tracked_values, "unchanged")
        .otherwise("changed")
    )
    return (
        run_winners(spec.conform(bronze_df), spec.key)
        .join(existing_df, spec.key, "left")
        .select(
            HOSPITAL,
            *[F.col(spec.column(name)).alias(name) for name in entity.columns],
            IS_QUARANTINED,
            action.alias("merge_action"),
        )
    )

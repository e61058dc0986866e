"""Silver tables and change reports, built from a directory of extracts.

Queries that persist tables write them under `root`, or to a new warehouse in shared storage if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.model import (
    CLAIMS,
    CPT_CODES,
    DEPARTMENTS,
    ENCOUNTERS,
    PATIENTS,
    PROVIDERS,
    TRANSACTIONS,
    Entity,
)
from wardledger.operators.frames import union_all
from wardledger.operators.history import DEFERRED, IMMEDIATE, MergePolicy
from wardledger.session import run_concurrently
from wardledger.silver import changes
from wardledger.silver.deletions import get_soft_delete_history, merge_with_deletions
from wardledger.silver.late_extracts import backfill_late_rows
from wardledger.silver.load import merge_history, refresh_list
from wardledger.silver.tables import get_or_create_silver_table
from wardledger.sources.extracts import Extracts, get_extract_dates
from wardledger.storage.warehouse import Warehouse


def silver_departments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load both hospitals' departments, with a hospital-qualified ID and a data quality flag."""
    departments_df = Extracts(spark, data_dir).rows(DEPARTMENTS)
    return refresh_list(Warehouse(spark, root), DEPARTMENTS, departments_df).read()


def silver_providers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load both hospitals' deduplicated providers, with a hospital-qualified ID and a data quality flag."""
    providers_df = Extracts(spark, data_dir).rows(PROVIDERS)
    return refresh_list(Warehouse(spark, root), PROVIDERS, providers_df).read()


def silver_patients(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load both hospitals' patients into the common data model, with SCD2 history of address and phone."""
    return _history(spark, data_dir, root, PATIENTS)


def silver_encounters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD2 history of both hospitals' encounters."""
    return _history(spark, data_dir, root, ENCOUNTERS)


def silver_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD2 history of both hospitals' billing transactions."""
    return _history(spark, data_dir, root, TRANSACTIONS)


def silver_claims(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD2 history of the claims files, keeping all values as strings."""
    return _history(spark, data_dir, root, CLAIMS)


def silver_cpt_codes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD2 history of the CPT code list across its editions."""
    return _history(spark, data_dir, root, CPT_CODES)


def silver_encounters_deferred_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build encounter history as one SQL MERGE per run would: changed keys expire and are reinserted in a later run."""
    return _history(spark, data_dir, root, ENCOUNTERS, DEFERRED)


def silver_record_deletions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build encounter history, soft-deleting encounters that are missing from their hospital's full extract."""
    warehouse = Warehouse(spark, root)
    extracts = Extracts(spark, data_dir)
    extract_dfs = extracts.rows(ENCOUNTERS), extracts.table("encounter_full_extracts")
    for end_date in get_extract_dates(*extract_dfs)[-2:]:
        merge_with_deletions(warehouse, ENCOUNTERS, *extract_dfs, end_date)
    return get_soft_delete_history(warehouse, ENCOUNTERS).read()


def deferred_merge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are missing or stale in a warehouse built with the deferred merge."""
    extracts_by_entity = Extracts(spark, data_dir).by_entity(
        PATIENTS, ENCOUNTERS, TRANSACTIONS, CLAIMS
    )
    return union_all(
        changes.find_deferred_merge_losses(df, entity)
        for entity, df in extracts_by_entity.items()
    )


def merge_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming transaction rows by merge outcome, per run and hospital."""
    return changes.count_rows_by_outcome(
        Extracts(spark, data_dir).rows(TRANSACTIONS), TRANSACTIONS
    )


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting rows in a single extract, which the merge had to resolve."""
    extracts_by_entity = Extracts(spark, data_dir).by_entity(
        PATIENTS, ENCOUNTERS, TRANSACTIONS, CLAIMS
    )
    return union_all(
        run_concurrently(
            spark,
            lambda entity: changes.find_key_conflicts(
                extracts_by_entity[entity], entity
            ),
            extracts_by_entity,
        )
    )


def patient_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all field-level changes to patient records, flagging those that the history doesn't retain."""
    return changes.get_field_changes(Extracts(spark, data_dir).rows(PATIENTS), PATIENTS)


def transaction_history_by_source_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each transaction's amounts and payor, ordered by event time rather than arrival time."""
    transactions_df = Extracts(spark, data_dir).rows(TRANSACTIONS)
    return changes.build_event_time_history(
        transactions_df, TRANSACTIONS, ["amount", "paid_amount", "payor_id"]
    )


def encounters_with_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter with the patient's address and phone as of the encounter date."""
    extracts = Extracts(spark, data_dir)
    return changes.contact_details_at_visit(
        extracts.rows(ENCOUNTERS), extracts.rows(PATIENTS)
    )


def financials_as_of_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, paid and outstanding totals as of each run."""
    return changes.restated_financials(Extracts(spark, data_dir).rows(TRANSACTIONS))


def _history(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    entity: Entity,
    policy: MergePolicy = IMMEDIATE,
) -> DataFrame:
    """Merge all but the latest extract in one catch-up batch, then merge the latest as a daily run would."""
    warehouse = Warehouse(spark, root)
    extracts_df = Extracts(spark, data_dir).rows(entity)
    for end_date in backfill_late_rows(warehouse, entity, extracts_df, policy)[-2:]:
        merge_history(warehouse, entity, extracts_df, end_date, policy)
    return get_or_create_silver_table(warehouse, entity).read()

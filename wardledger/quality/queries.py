"""Data quality reports for an extract directory or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.model import (
    CLAIMS,
    CPT_CODES,
    DATABASE_ENTITIES,
    ENCOUNTERS,
    ENTITIES,
    PATIENTS,
    TRANSACTIONS,
)
from wardledger.operators.frames import union_all
from wardledger.quality import billing, feeds, integrity, loads, repair
from wardledger.session import run_concurrently
from wardledger.silver.stored_feeds import open_extracts
from wardledger.storage.warehouse import Warehouse


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which required columns cause rows to be quarantined, per entity and hospital."""
    extracts = open_extracts(spark, data_dir)
    return union_all(
        feeds.count_quarantine_causes(extracts.rows(entity), entity)
        for entity in ENTITIES
    )


def quarantined_charge_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill null foreign keys of quarantined charges from claims and encounters, and release complete charges."""
    entity_dfs = open_extracts(spark, data_dir).by_entity(
        TRANSACTIONS, CLAIMS, ENCOUNTERS
    )
    repairs = repair.store_repairs(
        Warehouse(spark, root), repair.repair_charges(*entity_dfs.values())
    )
    return repairs.select(
        *TRANSACTIONS.key,
        *repair.REFERENCE_COLUMNS,
        "repaired_columns",
        "missing_columns",
        "is_released",
    )


def late_rows_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late rows that a high-water mark would miss and versions that arrived out of order, per extract."""
    entity_dfs = open_extracts(spark, data_dir).by_entity(
        PATIENTS, ENCOUNTERS, TRANSACTIONS
    )
    reports = run_concurrently(
        spark,
        lambda entity: feeds.count_late_and_stale_rows(entity_dfs[entity], entity),
        entity_dfs,
    )
    return union_all(reports)


def transaction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and distinct counts per transaction column and extract, to detect data loss in the feed."""
    return feeds.profile_columns(
        open_extracts(spark, data_dir).rows(TRANSACTIONS), TRANSACTIONS
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records referencing a patient, encounter, charge, provider or department missing from their hospital."""
    return integrity.find_orphan_records(
        open_extracts(spark, data_dir).by_entity(*DATABASE_ENTITIES, CLAIMS)
    )


def cross_hospital_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ids used by both hospitals. Gold tables join on id alone, so collisions mix the hospitals' data."""
    entity_dfs = open_extracts(spark, data_dir).by_entity(*DATABASE_ENTITIES, CLAIMS)
    return union_all(
        integrity.count_id_collisions(df, entity) for entity, df in entity_dfs.items()
    )


def charges_with_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges whose procedure code was unknown or retired on the service date."""
    extracts = open_extracts(spark, data_dir)
    return integrity.find_invalid_codes(
        extracts.rows(TRANSACTIONS), extracts.rows(CPT_CODES)
    )


def claims_typed_and_validated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store and return claims with typed dates and exact amounts, listing parse errors and rule violations."""
    return billing.store_typed_claims(
        Warehouse(spark, root), open_extracts(spark, data_dir).rows(CLAIMS)
    )


def claim_transaction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hospital charges against the claims files and classify each mismatch."""
    extracts = open_extracts(spark, data_dir)
    return billing.reconcile_charges(extracts.rows(TRANSACTIONS), extracts.rows(CLAIMS))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges duplicated under a different transaction id."""
    return billing.find_duplicate_charges(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges of more than five times their procedure's median price."""
    return billing.find_outlier_charges(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def audit_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a table's load was missing, failed or had an anomalous row count."""
    return loads.detect_load_anomalies(open_extracts(spark, data_dir).audit_logs())


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load job events per day and table, including the last error."""
    return loads.summarize_events(open_extracts(spark, data_dir).table("run_logs"))

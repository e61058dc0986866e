"""Report queries that run on an extract directory or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.analytics import (
    patients,
    payors,
    procedures,
    providers,
    revenue,
    worklists,
)
from wardledger.identity.rules import build_master_index
from wardledger.model import (
    CLAIMS,
    CPT_CODES,
    ENCOUNTERS,
    PATIENTS,
    PROVIDERS,
    TRANSACTIONS,
)
from wardledger.silver.stored_feeds import open_extracts
from wardledger.storage.warehouse import Warehouse

# By default, reports use this fiscal year and an as-of date of the day after it ends.
REPORT_YEAR = 2025
REPORT_DATE = date(REPORT_YEAR + 1, 1, 1)


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing, collections and patient counts by hospital, department and month, with subtotals."""
    return revenue.rollup(open_extracts(spark, data_dir).rows(TRANSACTIONS))


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate outstanding balances by hospital, payor and aging bucket."""
    return revenue.compute_receivables_aging(
        open_extracts(spark, data_dir).rows(TRANSACTIONS), as_of
    )


def days_in_receivables(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute month-end days in accounts receivable per hospital, based on recent charges."""
    return revenue.compute_days_outstanding(
        open_extracts(spark, data_dir).rows(TRANSACTIONS), year
    )


def collection_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each month's billing collected after zero to six months."""
    return revenue.compute_collection_cohorts(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month billing changes into volume, mix and price effects."""
    return revenue.compute_revenue_bridge(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def unbilled_encounters(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find encounters older than 30 days that have no positive charge."""
    extracts = open_extracts(spark, data_dir)
    return worklists.find_unbilled_encounters(
        extracts.rows(ENCOUNTERS), extracts.rows(TRANSACTIONS), as_of
    )


def charge_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days from service to charge entry per department."""
    return worklists.compute_charge_entry_lag(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def claim_filing_deadlines(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find unpaid charges with no filed claim, with the days left until the payor's filing deadline."""
    extracts = open_extracts(spark, data_dir)
    return worklists.find_unfiled_charges(
        extracts.rows(TRANSACTIONS), extracts.rows(CLAIMS), as_of
    )


def credit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpaid accounts that are owed a refund."""
    return worklists.find_overpaid_accounts(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def revenue_by_procedure_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing and collections by procedure category and line of business."""
    extracts = open_extracts(spark, data_dir)
    return procedures.summarize_by_category(
        extracts.rows(TRANSACTIONS), extracts.rows(CPT_CODES)
    )


def top_procedures_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five procedures by billed amount per hospital and department."""
    extracts = open_extracts(spark, data_dir)
    return procedures.rank_procedures_by_department(
        extracts.rows(TRANSACTIONS), extracts.rows(CPT_CODES)
    )


def procedures_billed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedure pairs often billed in the same encounter, as candidates for bundling."""
    return procedures.find_co_billed_procedures(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def approx_frequent_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnoses that account for at least half a percent of a hospital's charges."""
    return procedures.find_frequent_diagnoses(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claim status transitions between pending, approved and denied per payor."""
    return payors.compute_status_transitions(
        open_extracts(spark, data_dir).rows(CLAIMS)
    )


def payor_monthly_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the denial rate and denied amount per payor and month, compared with the previous month."""
    return payors.compute_monthly_denials(open_extracts(spark, data_dir).rows(CLAIMS))


def payor_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim adjudication time in days per payor."""
    return payors.compute_claim_turnaround(open_extracts(spark, data_dir).rows(CLAIMS))


def denial_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of denied claims later approved and the amount recovered per payor."""
    return payors.compute_denial_recovery(open_extracts(spark, data_dir).rows(CLAIMS))


def underpaid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved claims whose allowed amount is well below the payor's norm."""
    return payors.find_underpaid_claims(open_extracts(spark, data_dir).rows(CLAIMS))


def approx_claim_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of claim amounts per payor."""
    return payors.estimate_amount_percentiles(
        open_extracts(spark, data_dir).rows(CLAIMS)
    )


def provider_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by collections within their hospital and specialization."""
    extracts = open_extracts(spark, data_dir)
    return providers.rank_within_peer_group(
        extracts.rows(PROVIDERS), extracts.rows(TRANSACTIONS)
    )


def provider_running_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a charge ledger per provider, with running and trailing 30-day totals."""
    return providers.compute_running_charges(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's PageRank in the graph of patient flow between providers."""
    return providers.compute_referral_page_rank(
        open_extracts(spark, data_dir).rows(ENCOUNTERS)
    )


def patient_history_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build patient history, joining each encounter to only its own charges and claims."""
    extracts = open_extracts(spark, data_dir)
    return patients.join_patient_history(
        *map(extracts.rows, (PATIENTS, ENCOUNTERS, TRANSACTIONS, CLAIMS))
    )


def patient_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient summarizing encounters, diagnoses, balance and claims."""
    extracts = open_extracts(spark, data_dir)
    return patients.summarize_accounts(
        *map(extracts.rows, (PATIENTS, ENCOUNTERS, TRANSACTIONS, CLAIMS))
    )


def patient_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient out-of-pocket costs on approved claims by payor type and age."""
    extracts = open_extracts(spark, data_dir)
    return patients.compute_cost_share(extracts.rows(CLAIMS), extracts.rows(PATIENTS))


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day inpatient readmission rate per department."""
    return patients.compute_readmissions(
        open_extracts(spark, data_dir).rows(ENCOUNTERS)
    )


def cross_hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day readmissions per hospital, linking patients across registrations and hospitals."""
    extracts = open_extracts(spark, data_dir)
    return patients.compute_cross_hospital_readmissions(
        extracts.rows(ENCOUNTERS), build_master_index(extracts.rows(PATIENTS))
    )


def approx_patient_volume(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct patients per department and month from stored, mergeable sketches."""
    sketches = patients.patient_sketches(
        open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )
    return patients.estimate_patient_volume(
        Warehouse(spark, root).table("patient_sketches").replace(sketches).read()
    )

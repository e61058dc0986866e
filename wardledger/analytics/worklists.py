"""Billing office worklists for revenue leakage and credit balances."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.revenue import billed_and_paid_aggs
from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import utc_day
from wardledger.functions.money import as_doubles, to_money, or_zero, total
from wardledger.model import CLAIMS, ENCOUNTERS, HOSPITAL, PATIENTS, TRANSACTIONS
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.operators.skew import lookup_join
from wardledger.operators.versions import get_latest_records


def find_unbilled_encounters(
    encounters: DataFrame, transactions: DataFrame, as_of: date, grace_days: int = 30
) -> DataFrame:
    """Find encounters more than `grace_days` before `as_of` that have no positive charge."""
    billed_encounters = (
        get_latest_records(transactions, TRANSACTIONS, "encounter_id", "amount")
        .where(all_not_null("encounter_id") & (to_money("amount") > 0))
        .select(*ENCOUNTERS.key)
        .distinct()
    )
    return (
        get_latest_records(
            encounters,
            ENCOUNTERS,
            "patient_id",
            "provider_id",
            "department_id",
            "encounter_date",
        )
        .withColumn("encounter_day", utc_day("encounter_date"))
        .withColumn(
            "days_unbilled", F.datediff(F.lit(as_of), "encounter_day").cast("bigint")
        )
        .where(F.col("days_unbilled") > grace_days)
        .join(billed_encounters, ENCOUNTERS.key, "left_anti")
        .drop("encounter_date")
    )


def compute_charge_entry_lag(
    transactions: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Compute days from service to charge entry per department, with the exact median and 90th percentile.

    A claim cannot be filed until its charge is entered. Excludes charges with a missing date or a negative lag.
    """
    department_keys = [HOSPITAL, "dept_id"]
    lags = (
        get_latest_records(
            transactions, TRANSACTIONS, "dept_id", "service_date", "insert_date"
        )
        .withColumn(
            "days",
            F.datediff(utc_day("insert_date"), utc_day("service_date")).cast("bigint"),
        )
        .where(F.col("days") >= 0)
    )
    days = F.col("days")
    frequency = F.col("frequency")
    return (
        cumulative_histogram(lags, department_keys, "days")
        .groupBy(*department_keys)
        .agg(
            F.sum(frequency).alias("charge_count"),
            (F.sum(days * frequency) / F.sum(frequency)).alias("mean_days"),
            quantile("days", Fraction(1, 2)).alias("median_days"),
            quantile("days", Fraction(9, 10)).alias("p90_days"),
            total(F.when(days > late_after_days, frequency)).alias("late_charges"),
        )
    )


def find_unfiled_charges(
    transactions: DataFrame, claims: DataFrame, as_of: date, filing_days: int = 90
) -> DataFrame:
    """Find unpaid charges that have a claim ID but appear in no claims file, with the days left to file them.

    A charge counts as filed if a claim from the same hospital matches its transaction ID or claim ID. Claims with
    a null hospital must match on both, since either ID alone could belong to the other hospital.

    Payors reject claims filed more than `filing_days` after the service; `days_left` is negative past that deadline.
    """

    def select_distinct_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
        return df.where(all_not_null(*join_keys)).select(*join_keys).distinct()

    id_cols = [TRANSACTIONS.id, CLAIMS.id]
    unmatched_charges = (
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "claim_id",
            "payor_id",
            "service_date",
            "amount",
            "paid_amount",
        )
        .where(
            all_not_null("claim_id", "service_date")
            & (to_money("amount") > 0)
            & (or_zero(to_money("paid_amount")) == 0)
        )
        .join(
            select_distinct_keys(claims, TRANSACTIONS.key),
            TRANSACTIONS.key,
            "left_anti",
        )
        .join(
            select_distinct_keys(claims.where(F.isnull(HOSPITAL)), id_cols),
            id_cols,
            "left_anti",
        )
    )
    return (
        lookup_join(
            unmatched_charges,
            select_distinct_keys(claims, CLAIMS.key),
            CLAIMS.key,
            "left_anti",
        )
        .withColumn("deadline", F.date_add(utc_day("service_date"), filing_days))
        .select(
            *TRANSACTIONS.key,
            "claim_id",
            "payor_id",
            "amount",
            "deadline",
            F.datediff("deadline", F.lit(as_of)).cast("bigint").alias("days_left"),
        )
    )


def find_overpaid_accounts(transactions: DataFrame) -> DataFrame:
    """Find accounts (patient and payor pairs) that are owed a refund because payments exceed the billed amount.

    Issued refunds are rows with negative amounts and are netted into the totals. Reversals can make the billed
    total negative, so the credit is capped at the amount paid.
    """
    account_keys = [*PATIENTS.key, "payor_id"]
    return (
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "patient_id",
            "payor_id",
            "paid_date",
            "amount",
            "paid_amount",
        )
        .where(F.isnotnull("patient_id"))
        .groupBy(*account_keys)
        .agg(
            *billed_and_paid_aggs(), utc_day(F.max("paid_date")).alias("last_paid_day")
        )
        .withColumn("credit", F.col("paid") - F.greatest("billed", F.lit(0)))
        .where(F.col("credit") > 0)
        .select(*account_keys, *as_doubles("billed", "paid", "credit"), "last_paid_day")
    )

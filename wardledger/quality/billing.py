"""Billing quality checks: claim validation, reconciliation, and duplicate and outlier detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.claims import (
    CLAIM_AMOUNT_COLUMNS,
    KNOWN_STATUSES,
    typed_claim_columns,
)
from wardledger.functions.columns import (
    all_not_null,
    alias_columns,
    concat_matching_names,
)
from wardledger.functions.dates import utc_day
from wardledger.functions.money import (
    as_doubles,
    to_money,
    or_zero,
    safe_divide,
    text_money,
    total,
)
from wardledger.model import CLAIMS, HOSPITAL, TRANSACTIONS
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.operators.skew import (
    lookup_join,
    adaptive_lookup_join,
    drop_unique_keys,
)
from wardledger.operators.versions import get_latest_records
from wardledger.storage.scratch import materialize, materialized
from wardledger.storage.warehouse import Warehouse

TYPED_CLAIMS = "typed_claims"

_PARSED_COLUMNS = ("service_date", "claim_date", *CLAIM_AMOUNT_COLUMNS)


def validate_claims(claims: DataFrame) -> DataFrame:
    """Parse and validate each claim's latest record, with failed checks in `problems` and raw values in `original`."""
    columns = [*_PARSED_COLUMNS, "claim_status"]
    typed_claims = get_latest_records(claims, CLAIMS, *columns).select(
        *CLAIMS.key,
        *alias_columns(typed_claim_columns(*columns)),
        F.struct(*columns).alias("original"),
    )
    paid_amount = F.col("paid_amount")
    error_conditions = {
        **{
            name: F.col("original")[name].isNotNull() & F.isnull(name)
            for name in _PARSED_COLUMNS
        },
        "bad_status": F.isnull("claim_status")
        | ~F.col("claim_status").isin(*KNOWN_STATUSES),
        "filed_before_service": F.col("claim_date") < F.col("service_date"),
        "negative_paid": paid_amount < 0,
        "overpaid": paid_amount > F.col("claim_amount"),
    }
    return typed_claims.withColumn("problems", concat_matching_names(error_conditions))


def store_typed_claims(warehouse: Warehouse, claims: DataFrame) -> DataFrame:
    """Overwrite the typed table with valid claims and quarantine the rest. Return both, with `problems`."""
    is_valid = F.col("problems") == ""
    with materialized(validate_claims(claims)) as validated:
        valid_table = warehouse.table(TYPED_CLAIMS).replace(
            validated.where(is_valid).drop("original", "problems")
        )
        quarantine_table = warehouse.quarantine(TYPED_CLAIMS).replace(
            validated.where(~is_valid)
        )
    return (
        valid_table.read()
        .withColumn("problems", F.lit(""))
        .unionByName(quarantine_table.read().drop("original"))
    )


def reconcile_charges(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """Reconcile each charge against its claim totals and report the first mismatch in `outcome`."""
    charges = get_latest_records(
        transactions, TRANSACTIONS, "claim_id", "amount", "paid_amount"
    ).select(
        *TRANSACTIONS.key,
        F.isnotnull("claim_id").alias("expects_claim"),
        to_money("amount").alias("billed"),
        to_money("paid_amount").alias("received"),
    )
    claim_totals = (
        get_latest_records(
            claims, CLAIMS, "transaction_id", "claim_amount", "paid_amount"
        )
        .where(F.isnotnull("transaction_id"))
        .groupBy(*TRANSACTIONS.key)
        .agg(
            F.count("*").alias("claim_count"),
            total(text_money("claim_amount")).alias("claimed"),
            total(text_money("paid_amount")).alias("claim_paid"),
        )
    )
    claim_count = F.col("claim_count")
    outcome = (
        F.when(F.isnull("expects_claim"), "no_transaction")
        .when((claim_count == 0) & ~F.col("expects_claim"), "not_claimed")
        .when(claim_count == 0, "claim_missing")
        .when(claim_count > 1, "several_claims")
        .when(F.col("billed") != F.col("claimed"), "amount_differs")
        .when(F.col("received") != F.col("claim_paid"), "payment_differs")
        .otherwise("matched")
    )
    metric_columns = ("billed", "received", "claim_count", "claimed", "claim_paid")
    return (
        charges.join(claim_totals, TRANSACTIONS.key, "full")
        .withColumns({name: or_zero(name) for name in metric_columns})
        .select(
            *TRANSACTIONS.key,
            *as_doubles("billed", "received"),
            "claim_count",
            *as_doubles("claimed", "claim_paid"),
            outcome.alias("outcome"),
        )
    )


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find charges with the same patient, provider, procedure, day and amount as a charge with a lower id."""
    match_columns = ["patient_id", "provider_id", "procedure_code"]
    dedup_key = [HOSPITAL, *match_columns, "service_day", "cents"]
    charges = materialize(
        get_latest_records(
            transactions, TRANSACTIONS, *match_columns, "service_date", "amount"
        )
        .withColumns(
            {"service_day": utc_day("service_date"), "cents": to_money("amount")}
        )
        .where(all_not_null(*dedup_key) & (F.col("cents") > 0))
        .drop("service_date")
    )
    candidates = materialize(drop_unique_keys(charges, dedup_key))
    duplicate_groups = (
        candidates.groupBy(*dedup_key)
        .agg(
            F.min(TRANSACTIONS.id).alias("original_id"),
            F.count("*").alias("group_size"),
        )
        .where(F.col("group_size") > 1)
    )
    return (
        lookup_join(candidates, duplicate_groups, dedup_key)
        .where(F.col(TRANSACTIONS.id) != F.col("original_id"))
        .select(*TRANSACTIONS.key, "original_id", "amount", "group_size")
    )


def find_outlier_charges(
    transactions: DataFrame, median_multiplier: int = 5, min_charges: int = 5
) -> DataFrame:
    """Find charges above a multiple of their procedure's exact median, for procedures with at least `min_charges`."""
    procedure_key = ["procedure_code"]
    charges = materialize(
        get_latest_records(
            transactions, TRANSACTIONS, "provider_id", *procedure_key, "amount"
        )
        .withColumn("cents", to_money("amount"))
        .where(all_not_null(*procedure_key) & (F.col("cents") > 0))
    )
    medians = (
        cumulative_histogram(charges, procedure_key, "cents")
        .groupBy(*procedure_key)
        .agg(
            F.sum("frequency").alias("code_charges"),
            quantile("cents", Fraction(1, 2)).alias("median_amount"),
        )
        .where(F.col("code_charges") >= min_charges)
    )
    return (
        adaptive_lookup_join(charges, medians, procedure_key)
        .where(F.col("cents") > F.col("median_amount") * median_multiplier)
        .select(
            *TRANSACTIONS.key,
            "provider_id",
            *procedure_key,
            "amount",
            "code_charges",
            *as_doubles("median_amount"),
            safe_divide("cents", "median_amount").alias("times_median"),
        )
    )

"""Patient history, account, cost-sharing and readmission reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.analytics.revenue import billed_and_paid_aggs
from wardledger.functions.claims import APPROVED, DENIED, COST_SHARE_COLUMNS
from wardledger.functions.columns import all_not_null, alias_columns
from wardledger.functions.dates import age_in_years, utc_day, utc_month
from wardledger.functions.money import (
    as_doubles,
    or_zero,
    safe_divide,
    text_money,
    total,
)
from wardledger.functions.text import folded, full_name, hospital_key
from wardledger.model import (
    CLAIMS,
    ENCOUNTERS,
    HOSPITAL,
    HOSPITALS,
    PATIENTS,
    TRANSACTIONS,
)
from wardledger.operators.skew import fan_out_join, lookup_join
from wardledger.operators.versions import get_latest_claims, get_latest_records
from wardledger.storage.scratch import materialize

# Minimum age of each band, in descending order.
AGE_BANDS = {"65+": 65, "45-64": 45, "18-44": 18, "0-17": 0}

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def join_patient_history(
    patients: DataFrame,
    encounters: DataFrame,
    transactions: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Join patients to their encounters, charges and claims, returning one row per linked combination."""
    latest_encounters = get_latest_records(
        encounters, ENCOUNTERS, "patient_id", "encounter_date", "encounter_type"
    )
    latest_charges = get_latest_records(
        transactions, TRANSACTIONS, "encounter_id", "amount", "paid_amount"
    )
    latest_claims = get_latest_records(
        claims, CLAIMS, "transaction_id", "paid_amount", "claim_status"
    ).withColumnRenamed("paid_amount", "claim_paid_amount")
    history = get_latest_records(patients, PATIENTS, "first_name", "last_name")
    for parent_entity, child_df in (
        (PATIENTS, latest_encounters),
        (ENCOUNTERS, latest_charges),
        (TRANSACTIONS, latest_claims),
    ):
        history = fan_out_join(history, [materialize(child_df)], parent_entity.key)
    return history.select(
        *PATIENTS.key,
        ENCOUNTERS.id,
        TRANSACTIONS.id,
        CLAIMS.id,
        full_name().alias("patient_fullname"),
        utc_day("encounter_date").alias("encounter_date"),
        "encounter_type",
        F.col("amount").alias("amount_billed"),
        "paid_amount",
        "claim_status",
        text_money("claim_paid_amount").cast("double").alias("claim_paid_amount"),
    )


def summarize_accounts(
    patients: DataFrame,
    encounters: DataFrame,
    transactions: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Summarize encounters, balance, diagnoses and claims per patient. Each table is aggregated before the join."""
    encounter_summary = (
        get_latest_records(encounters, ENCOUNTERS, "patient_id", "encounter_date")
        .groupBy(*PATIENTS.key)
        .agg(
            F.count("*").alias("encounter_count"),
            utc_day(F.min("encounter_date")).alias("first_visit"),
            utc_day(F.max("encounter_date")).alias("last_visit"),
        )
    )
    # The collect_set size is bounded by the number of ICD codes, regardless of how many charges a patient has.
    charge_summary = (
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "patient_id",
            "amount",
            "paid_amount",
            "icd_code",
        )
        .groupBy(*PATIENTS.key)
        .agg(
            *billed_and_paid_aggs(),
            F.sort_array(F.collect_set("icd_code")).alias("diagnoses"),
        )
    )
    claim_summary = (
        get_latest_claims(claims, "patient_id", "claim_status")
        .groupBy(*PATIENTS.key)
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(F.col("claim_status") == DENIED).alias("denied_claims"),
        )
    )
    accounts = (
        patients.where(all_not_null(*PATIENTS.key)).select(*PATIENTS.key).distinct()
    )
    for summary in (encounter_summary, charge_summary, claim_summary):
        accounts = accounts.join(summary, PATIENTS.key, "left")
    metric_columns = (
        "encounter_count",
        "billed",
        "paid",
        "claim_count",
        "denied_claims",
    )
    return (
        accounts.withColumns({name: or_zero(name) for name in metric_columns})
        .withColumn("balance", F.col("billed") - F.col("paid"))
        .select(
            *PATIENTS.key,
            "encounter_count",
            "first_visit",
            "last_visit",
            *as_doubles("billed", "paid", "balance"),
            F.coalesce("diagnoses", F.array()).alias("diagnoses"),
            "claim_count",
            "denied_claims",
        )
    )


def compute_cost_share(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Sum patient responsibility and payor payments on approved claims, by payor type and age band at service."""
    amount_columns = ["paid_amount", *COST_SHARE_COLUMNS]
    approved_claims = (
        get_latest_claims(
            claims,
            "patient_id",
            "service_date",
            "claim_status",
            "payor_type",
            *amount_columns,
        )
        .where(F.col("claim_status") == APPROVED)
        .withColumn("owed", sum(map(or_zero, COST_SHARE_COLUMNS)))
        .drop("claim_status", *COST_SHARE_COLUMNS)
    )
    age = age_in_years(utc_day("dob"), "service_date")
    age_band = F.coalesce(
        *[F.when(age >= min_age, label) for label, min_age in AGE_BANDS.items()],
        F.lit("unknown"),
    )
    return (
        lookup_join(
            approved_claims,
            get_latest_records(patients, PATIENTS, "dob"),
            PATIENTS.key,
            "left",
        )
        .groupBy(HOSPITAL, "payor_type", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("claim_count"),
            total("paid_amount").cast("double").alias("payor_paid"),
            total("owed").cast("double").alias("patient_owed"),
            safe_divide(total("owed"), total("owed") + total("paid_amount")).alias(
                "patient_share"
            ),
        )
    )


def compute_readmissions(encounters: DataFrame, within_days: int = 30) -> DataFrame:
    """Compute, per department, the rate of admissions followed by a readmission at most `within_days` later."""
    # Pre-aggregate by day and department so a patient's window partition is bounded by days, not encounters.
    daily_admissions = (
        _get_admissions(encounters)
        .groupBy(*PATIENTS.key, "department_id", "day")
        .count()
    )
    readmitted_count = F.when(F.col("gap") <= within_days, F.col("count"))
    return (
        daily_admissions.withColumn("gap", _days_to_next(PATIENTS.key))
        .groupBy(HOSPITAL, "department_id")
        .agg(
            F.sum("count").alias("admissions"),
            total(readmitted_count).alias("readmitted"),
            (total(readmitted_count) / F.sum("count")).alias("readmission_rate"),
            (F.sum(readmitted_count * F.col("gap")) / F.sum(readmitted_count)).alias(
                "mean_days_to_return"
            ),
        )
    )


def compute_cross_hospital_readmissions(
    encounters: DataFrame, master_index: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute each hospital's rate of readmission to any hospital at most `within_days` later.

    Patients are matched through the master patient index, because single-hospital metrics miss
    readmissions to the other hospital and those under a duplicate registration.
    """
    daily_admissions = (
        _get_admissions(encounters)
        .groupBy(hospital_key(PATIENTS.id).alias("patient_key"), HOSPITAL, "day")
        .count()
        .join(master_index, "patient_key", "left")
        .groupBy(
            F.coalesce("master_key", "patient_key").alias("person"), HOSPITAL, "day"
        )
        .agg(F.sum("count").alias("count"))
    )
    admitting_hospital = F.col(HOSPITAL)
    readmitting_hospitals = [
        F.when(
            _days_to_next(["person"], admitting_hospital == h.code) <= within_days,
            h.code,
        )
        for h in HOSPITALS
    ]
    outcome_conditions = {
        "readmitted_here": F.array_contains("returned_to", admitting_hospital),
        "readmitted_elsewhere": F.exists(
            "returned_to", lambda hospital: hospital != admitting_hospital
        ),
        "readmitted": F.size("returned_to") > 0,
    }
    return (
        daily_admissions.withColumn(
            "returned_to", F.array_compact(F.array(*readmitting_hospitals))
        )
        .groupBy(HOSPITAL)
        .agg(
            F.sum("count").alias("admissions"),
            *alias_columns(
                {
                    name: total(F.when(condition, F.col("count")))
                    for name, condition in outcome_conditions.items()
                }
            ),
        )
        .withColumn("readmission_rate", F.col("readmitted") / F.col("admissions"))
    )


def patient_sketches(transactions: DataFrame) -> DataFrame:
    """Build a fixed-size HyperLogLog sketch of distinct patients per department and month, from all record versions."""
    return (
        transactions.where(all_not_null("patient_id", "dept_id", "service_date"))
        .groupBy("dept_id", utc_month("service_date").alias("service_month"))
        .agg(
            F.hll_sketch_agg(hospital_key("patient_id"), HLL_LG_CONFIG_K).alias(
                "patients"
            )
        )
    )


def estimate_patient_volume(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per month, per department and overall by merging the sketches."""
    rollup_level = F.lit(["month", "department", "total"])[F.bit_count(F.grouping_id())]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("patients"))
    return (
        sketches.rollup("dept_id", "service_month")
        .agg(rollup_level.alias("rollup_level"), estimate.alias("patient_estimate"))
        .select("rollup_level", "dept_id", "service_month", "patient_estimate")
    )


def _get_admissions(encounters: DataFrame) -> DataFrame:
    """Return inpatient encounters, with `day` as days since the Unix epoch."""
    return (
        get_latest_records(
            encounters,
            ENCOUNTERS,
            "patient_id",
            "department_id",
            "encounter_date",
            "encounter_type",
        )
        .where(
            (folded("encounter_type") == "inpatient")
            & all_not_null("patient_id", "encounter_date")
        )
        .withColumn("day", F.unix_date(utc_day("encounter_date")))
    )


def _days_to_next(key: Sequence[str], condition: Column | None = None) -> Column:
    """Return the days until the key's next row on a later day, considering only rows matching `condition` if given."""
    later_days_window = (
        Window.partitionBy(*key)
        .orderBy(F.desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    day = F.col("day")
    return (
        F.min(day if condition is None else F.when(condition, day)).over(
            later_days_window
        )
        - day
    )

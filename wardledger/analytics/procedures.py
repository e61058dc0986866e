"""Billing reports by procedure and diagnosis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.analytics.revenue import billed_and_paid_aggs
from wardledger.functions.columns import all_not_null
from wardledger.functions.money import as_doubles, to_money
from wardledger.functions.text import cpt_code
from wardledger.model import CPT_CODES, ENCOUNTERS, EXTRACT_DATE, HOSPITAL, TRANSACTIONS
from wardledger.operators.baskets import find_frequent_pairs
from wardledger.operators.versions import get_max_per_key, get_latest_records


def summarize_by_category(transactions: DataFrame, codes: DataFrame) -> DataFrame:
    """Sum billed and paid amounts per hospital, procedure category and line of business."""
    code_totals = (
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "amount",
            "paid_amount",
            "procedure_code",
            "line_of_business",
        )
        .groupBy(HOSPITAL, "line_of_business", "procedure_code")
        .agg(F.count("*").alias("charges"), *billed_and_paid_aggs())
    )
    category = F.coalesce("procedure_code_category", F.lit("Unknown")).alias("category")
    return (
        _join_code_descriptions(code_totals, codes)
        .groupBy(HOSPITAL, category, "line_of_business")
        .agg(
            F.sum("charges").alias("transaction_count"),
            F.count("procedure_code").alias("code_count"),
            F.sum("billed").cast("double").alias("billed"),
            F.sum("paid").cast("double").alias("paid"),
        )
    )


def rank_procedures_by_department(
    transactions: DataFrame, codes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each department's `top_n` procedures by billed amount, breaking ties by lowest procedure code."""
    department_key = [HOSPITAL, "dept_id"]
    rank_window = Window.partitionBy(*department_key).orderBy(
        F.desc("billed"), "procedure_code"
    )
    top_procedures = (
        get_latest_records(
            transactions, TRANSACTIONS, "dept_id", "amount", "procedure_code"
        )
        .withColumn("amount", to_money("amount"))
        .where(all_not_null("dept_id", "amount", "procedure_code"))
        .groupBy(*department_key, "procedure_code")
        .agg(F.count("*").alias("transaction_count"), F.sum("amount").alias("billed"))
        .withColumn("billed_rank", F.row_number().over(rank_window))
        .where(F.col("billed_rank") <= top_n)
    )
    return _join_code_descriptions(top_procedures, codes).select(
        *department_key,
        "billed_rank",
        "procedure_code",
        F.col("procedure_code_descriptions").alias("description"),
        "transaction_count",
        *as_doubles("billed"),
    )


def find_co_billed_procedures(
    transactions: DataFrame, min_visits: int = 3
) -> DataFrame:
    """Find procedure pairs billed together in at least `min_visits` encounters, with confidence and lift."""
    charges = get_latest_records(
        transactions, TRANSACTIONS, "encounter_id", "amount", "procedure_code"
    ).where(all_not_null("encounter_id", "procedure_code") & (to_money("amount") > 0))
    confidence = F.col("baskets_both") / F.col("baskets_a")
    return find_frequent_pairs(
        charges, ENCOUNTERS.key, "procedure_code", min_visits
    ).select(
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        F.col("baskets_both").alias("visits_both"),
        F.col("baskets_a").alias("visits_a"),
        F.col("baskets_b").alias("visits_b"),
        confidence.alias("confidence"),
        (confidence * F.col("all_baskets") / F.col("baskets_b")).alias("lift"),
    )


def find_frequent_diagnoses(
    transactions: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find diagnoses that appear on at least `min_share` of a hospital's charges with an ICD code.

    The ICD code set is fixed, so exact per-task counts need no more memory than a sketch would.
    """
    diagnosis_counts = (
        get_latest_records(transactions, TRANSACTIONS, "icd_code")
        .where(F.isnotnull("icd_code"))
        .groupBy(HOSPITAL, "icd_code")
        .agg(F.count("*").alias("estimated_charges"))
    )
    hospital_totals = diagnosis_counts.groupBy(HOSPITAL).agg(
        F.sum("estimated_charges").alias("hospital_charges")
    )
    return diagnosis_counts.join(hospital_totals, HOSPITAL).where(
        F.col("estimated_charges") * min_share.denominator
        >= F.col("hospital_charges") * min_share.numerator
    )


def _join_code_descriptions(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Left-join each `procedure_code` to its attributes from the latest CPT edition that lists it."""
    latest_codes = get_max_per_key(
        codes, [CPT_CODES.id], [EXTRACT_DATE, *CPT_CODES.attributes]
    )
    return df.join(
        latest_codes, cpt_code("procedure_code") == F.col(CPT_CODES.id), "left"
    )

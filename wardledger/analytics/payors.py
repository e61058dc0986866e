"""Payor reports on claim status, denials, turnaround and payments."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.claims import (
    APPROVED,
    DECIDED_STATUSES,
    DENIED,
    KNOWN_STATUSES,
    COST_SHARE_COLUMNS,
    typed_claim_columns,
)
from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import text_date
from wardledger.functions.money import as_doubles, safe_divide, text_money, total
from wardledger.functions.text import folded
from wardledger.model import CLAIMS, EXTRACT_DATE
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.operators.skew import adaptive_lookup_join
from wardledger.operators.versions import (
    extract_order_window,
    get_ordering_columns,
    deduplicate_per_extract,
    get_max_per_key,
    get_latest_claims,
)
from wardledger.storage.scratch import materialize


def compute_status_transitions(claims: DataFrame) -> DataFrame:
    """Count claim status transitions between successive extracts. A claim's first status is a transition from 'new'."""
    normalized_status = F.when(
        folded("claim_status").isin(*KNOWN_STATUSES), folded("claim_status")
    ).otherwise("other")
    return (
        deduplicate_per_extract(
            claims, CLAIMS, "payor_id", "claim_amount", "claim_status"
        )
        .withColumn("to_status", normalized_status)
        .withColumn(
            "from_status",
            F.lag("to_status", default="new").over(extract_order_window(CLAIMS)),
        )
        .where(F.col("from_status") != F.col("to_status"))
        .groupBy("payor_id", "from_status", "to_status")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(*CLAIMS.key).alias("claim_count"),
            total(text_money("claim_amount")).cast("double").alias("claimed_amount"),
        )
    )


def compute_monthly_denials(claims: DataFrame) -> DataFrame:
    """Compute the denial rate and denied amount per payor and filing month, with the previous month's rate."""
    is_denied = F.col("claim_status") == DENIED
    month_window = Window.partitionBy("payor_id").orderBy("claim_month")
    is_consecutive_month = F.lag("claim_month").over(month_window) == F.add_months(
        "claim_month", -1
    )
    return (
        get_latest_claims(
            claims, "claim_date", "payor_id", "claim_amount", "claim_status"
        )
        .where(
            F.isnotnull("claim_date") & F.col("claim_status").isin(*DECIDED_STATUSES)
        )
        .groupBy("payor_id", F.trunc("claim_date", "month").alias("claim_month"))
        .agg(
            F.count("*").alias("decided_claims"),
            F.count_if(is_denied).alias("denied_claims"),
            (F.count_if(is_denied) / F.count("*")).alias("denial_rate"),
            total(F.when(is_denied, F.col("claim_amount")))
            .cast("double")
            .alias("denied_amount"),
        )
        .withColumn(
            "previous_rate",
            F.when(is_consecutive_month, F.lag("denial_rate").over(month_window)),
        )
    )


def compute_claim_turnaround(claims: DataFrame) -> DataFrame:
    """Summarize days from filing to first decision per payor, including the exact median and 90th percentile."""
    decision_date = text_date("modified_date")
    decisions = (
        claims.where(
            all_not_null(*CLAIMS.key) & folded("claim_status").isin(*DECIDED_STATUSES)
        )
        .withColumn("earliness", -F.unix_date(decision_date))
        .withColumn(
            "days", F.datediff(decision_date, text_date("claim_date")).cast("bigint")
        )
        .where(F.col("days") >= 0)
    )
    ordering_columns = [
        "earliness",
        EXTRACT_DATE,
        *get_ordering_columns(CLAIMS, ["payor_id"]),
        "days",
    ]
    first_decisions = get_max_per_key(decisions, CLAIMS.key, ordering_columns)
    days = F.col("days")
    frequency = F.col("frequency")
    decided_count = F.sum("frequency")
    return (
        cumulative_histogram(first_decisions, ["payor_id"], "days")
        .groupBy("payor_id")
        .agg(
            decided_count.alias("decided_claims"),
            (F.sum(days * frequency) / decided_count).alias("mean_days"),
            quantile("days", Fraction(1, 2)).alias("median_days"),
            quantile("days", Fraction(9, 10)).alias("p90_days"),
            (total(F.when(days <= 30, frequency)) / decided_count).alias(
                "share_within_30"
            ),
        )
    )


def compute_denial_recovery(claims: DataFrame) -> DataFrame:
    """Summarize the latest status of claims that were ever denied, per payor, with recovered and lost amounts."""
    columns = ["payor_id", "claim_amount", "paid_amount", "claim_status"]
    deduplicated_claims = deduplicate_per_extract(claims, CLAIMS, *columns).withColumns(
        typed_claim_columns(*columns)
    )
    is_approved, is_denied = (
        F.col("claim_status").eqNullSafe(status) for status in (APPROVED, DENIED)
    )
    return (
        get_max_per_key(
            deduplicated_claims,
            CLAIMS.key,
            [EXTRACT_DATE, *columns],
            F.bool_or(is_denied).alias("was_denied"),
        )
        .where("was_denied")
        .groupBy("payor_id")
        .agg(
            F.count("*").alias("ever_denied"),
            F.count_if(is_approved).alias("recovered"),
            F.count_if(is_denied).alias("still_denied"),
            F.count_if(~is_approved & ~is_denied).alias("still_open"),
            total(F.when(is_approved, F.col("paid_amount")))
            .cast("double")
            .alias("recovered_amount"),
            total(F.when(is_denied, F.col("claim_amount")))
            .cast("double")
            .alias("lost_amount"),
        )
        .withColumn("recovery_rate", F.col("recovered") / F.col("ever_denied"))
    )


def find_underpaid_claims(
    claims: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Find approved claims whose allowed-to-claimed ratio is below `threshold` times the payor's overall ratio."""
    allowed_amount_columns = ["paid_amount", *COST_SHARE_COLUMNS]
    claimed = F.col("claim_amount")
    allowed = F.col("allowed_amount")
    approved_claims = materialize(
        get_latest_claims(
            claims, "payor_id", "claim_amount", "claim_status", *allowed_amount_columns
        )
        .where(
            (F.col("claim_status") == APPROVED)
            & all_not_null("payor_id", *allowed_amount_columns)
        )
        .where((claimed > 0) & (F.least(*allowed_amount_columns) >= 0))
        .select(
            *CLAIMS.key,
            "payor_id",
            claimed,
            sum(map(F.col, allowed_amount_columns)).alias("allowed_amount"),
        )
    )
    payor_totals = approved_claims.groupBy("payor_id").agg(
        F.sum(allowed).alias("payor_allowed"), F.sum(claimed).alias("payor_claimed")
    )
    # Cross-multiply instead of dividing to keep the comparison exact.
    is_underpaid = (
        allowed * F.col("payor_claimed") * threshold.denominator
        < claimed * F.col("payor_allowed") * threshold.numerator
    )
    return (
        adaptive_lookup_join(approved_claims, payor_totals, ["payor_id"])
        .where(is_underpaid)
        .select(
            *CLAIMS.key,
            "payor_id",
            *as_doubles("claim_amount", "allowed_amount"),
            safe_divide("payor_allowed", "payor_claimed").alias("payor_rate"),
        )
        .withColumn("expected_amount", F.col("payor_rate") * claimed)
        .withColumn("shortfall", F.col("expected_amount") - allowed)
    )


def estimate_amount_percentiles(claims: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 claim amounts per payor, with a rank error of at most n / `accuracy`."""
    percentiles = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    estimates = F.percentile_approx(
        F.col("claim_amount").cast("double"), list(percentiles.values()), accuracy
    )
    return (
        get_latest_claims(claims, "payor_id", "claim_amount")
        .where(F.isnotnull("claim_amount"))
        .groupBy("payor_id")
        .agg(
            F.count("*").alias("claim_count"),
            *[estimates[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )

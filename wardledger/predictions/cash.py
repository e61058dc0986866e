"""Forecast cash collections from open charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.analytics.revenue import billed_and_paid_aggs
from wardledger.functions.dates import utc_day
from wardledger.functions.money import to_money, safe_divide, total
from wardledger.model import TRANSACTIONS
from wardledger.operators.versions import get_latest_records
from wardledger.storage.scratch import materialize

# Large charges are settled more slowly than small ones, and claims more slowly than self-pay charges.
_STRATUM_COLUMNS = ["payor_id", "is_claimed", "digits"]


def forecast_cash(
    transactions: DataFrame, first_day: date, weeks: int = 4
) -> DataFrame:
    """Return expected and actual cash per payor and week from `first_day`, for the charges open on that date.

    The probability that a charge is settled at each age comes from a life table (Kaplan and Meier, 1958) stratified
    by payor, charge type and size. Open charges count as right-censored; averaging only settled ones would
    underestimate every payor's time to payment. Payments on or after `first_day` are not used in the forecast.
    """
    cohorts = materialize(_build_cohorts(transactions, first_day))
    open_by_week = (
        cohorts.where(~F.col("settled"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .groupBy(*_STRATUM_COLUMNS, F.col("age").alias("age_at_start"), "week")
        .agg(
            F.sum("billed").alias("billed"),
            total(F.when(F.col("paid_in_week") == F.col("week"), F.col("paid"))).alias(
                "received"
            ),
        )
        .withColumn("age", F.col("age_at_start") + F.col("week"))
    )
    week_window = Window.partitionBy(*_STRATUM_COLUMNS, "age_at_start").orderBy("week")
    survival_prob = F.product(1 - F.col("hazard")).over(
        week_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = (
        F.col("billed")
        * F.coalesce(survival_prob, F.lit(1.0))
        * F.col("hazard")
        * F.col("usual_share")
    )
    return (
        open_by_week.join(
            _build_life_table(cohorts), [*_STRATUM_COLUMNS, "age"], "left"
        )
        .withColumn("expected", expected)
        .groupBy(
            "payor_id",
            F.date_add(F.lit(first_day), F.col("week") * 7).alias("week_start"),
        )
        .agg(
            total("expected").alias("expected_cash"),
            F.sum("received").cast("double").alias("actual_cash"),
        )
    )


def _build_cohorts(transactions: DataFrame, first_day: date) -> DataFrame:
    """Aggregate prior charges by stratum and `age`: whole weeks at payment if `settled`, otherwise at `first_day`.

    A stratum has at most one row per pair of calendar weeks, which keeps all downstream windows and joins small.
    """
    service_date = utc_day("service_date")
    paid_date = utc_day("paid_date")
    start = F.lit(first_day)
    paid_ratio = F.least(
        F.greatest(
            safe_divide(to_money("paid_amount"), to_money("amount")), F.lit(0.0)
        ),
        F.lit(1.0),
    )
    columns = [
        "claim_id",
        "payor_id",
        "service_date",
        "paid_date",
        "amount",
        "paid_amount",
    ]
    return (
        get_latest_records(transactions, TRANSACTIONS, *columns)
        .where(
            F.isnotnull("payor_id") & (service_date < start) & (to_money("amount") > 0)
        )
        .groupBy(
            "payor_id",
            F.isnotnull("claim_id").alias("is_claimed"),
            F.length(F.floor(to_money("amount")).cast("string")).alias("digits"),
            (paid_date < start).eqNullSafe(True).alias("settled"),
            F.greatest(
                _weeks_between(service_date, F.least(paid_date, start)), F.lit(0)
            ).alias("age"),
            F.when(paid_date >= start, _weeks_between(start, paid_date)).alias(
                "paid_in_week"
            ),
        )
        .agg(
            F.count("*").alias("charges"),
            F.sum(paid_ratio).alias("shares"),
            *billed_and_paid_aggs(),
        )
    )


def _build_life_table(cohorts: DataFrame) -> DataFrame:
    """Compute `hazard` (fraction of at-risk charges settled at each age) and `usual_share` (mean paid ratio)."""
    age_desc_window = Window.partitionBy(*_STRATUM_COLUMNS).orderBy(F.desc("age"))
    full_window = age_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_settled = F.col("settled")
    # Open charges haven't completed their current week, so they are excluded from that age's risk set.
    at_risk = (
        F.sum("charges").over(age_desc_window) - F.col("charges") + F.col("settlements")
    )
    return (
        cohorts.groupBy(*_STRATUM_COLUMNS, "age")
        .agg(
            F.sum("charges").alias("charges"),
            total(F.when(is_settled, F.col("charges"))).alias("settlements"),
            F.sum(F.when(is_settled, F.col("shares"))).alias("shares"),
        )
        .select(
            *_STRATUM_COLUMNS,
            "age",
            safe_divide("settlements", at_risk).alias("hazard"),
            safe_divide(
                F.sum("shares").over(full_window),
                F.sum("settlements").over(full_window),
            ).alias("usual_share"),
        )
    )


def _weeks_between(start: Column, end: Column) -> Column:
    return F.floor(F.datediff(end, start) / 7)

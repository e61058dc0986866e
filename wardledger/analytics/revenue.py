"""Billing, collections and receivables reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null, alias_columns
from wardledger.functions.dates import utc_day, utc_month
from wardledger.functions.money import (
    as_doubles,
    decimal_divide_by_count,
    to_money,
    or_zero,
    safe_divide,
    total,
)
from wardledger.model import HOSPITAL, TRANSACTIONS
from wardledger.operators.frames import union_all
from wardledger.operators.versions import get_latest_records

# Inclusive upper bound, in days, of each aging bucket except the last.
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90, "91-120": 120}
OLDEST_BUCKET = "over 120"

RECENT_DAYS = 90


def billed_and_paid_aggs() -> list[Column]:
    """Return the `billed` and `paid` aggregate expressions for transactions, as exact decimal sums."""
    return [
        total(to_money("amount")).alias("billed"),
        total(to_money("paid_amount")).alias("paid"),
    ]


def rollup(transactions: DataFrame) -> DataFrame:
    """Aggregate charges, patients, billing and collections by month, with department, hospital and grand totals."""
    group_cols = [HOSPITAL, "dept_id", "service_month"]
    # Pre-aggregate per patient, since grouping sets replicate their input once per level.
    patient_totals = (
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "patient_id",
            "dept_id",
            "service_date",
            "amount",
            "paid_amount",
        )
        .withColumn("service_month", utc_month("service_date"))
        .groupBy(*group_cols, "patient_id")
        .agg(F.count("*").alias("charges"), *billed_and_paid_aggs())
    )
    subtotals = patient_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.lit(["month", "department", "hospital"])[F.bit_count(F.grouping_id())].alias(
            "rollup_level"
        ),
        F.sum("charges").alias("transaction_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        F.sum("billed").alias("billed"),
        F.sum("paid").alias("paid"),
    )
    # Each patient belongs to one hospital, so distinct patient counts are also additive across hospitals.
    metric_cols = ("transaction_count", "patient_count", "billed", "paid")
    grand_total = subtotals.agg(
        F.lit("total").alias("rollup_level"),
        *alias_columns(
            {
                name: total(F.when(F.col("rollup_level") == "hospital", F.col(name)))
                for name in metric_cols
            }
        ),
    )
    return union_all([subtotals, grand_total]).select(
        "rollup_level",
        *group_cols,
        "transaction_count",
        "patient_count",
        *as_doubles("billed", "paid"),
        safe_divide("paid", "billed").alias("collection_rate"),
    )


def compute_receivables_aging(transactions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open balances per hospital and payor, bucketed by days from the service date to `as_of`."""
    age_days = F.datediff(F.lit(as_of), utc_day("service_date"))
    bucket = F.coalesce(
        *[F.when(age_days <= max_days, name) for name, max_days in AGE_BUCKETS.items()],
        F.when(age_days.isNull(), "unknown").otherwise(OLDEST_BUCKET),
    )
    payor_balance = F.sum("balance").over(Window.partitionBy(HOSPITAL, "payor_id"))
    return (
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "payor_id",
            "service_date",
            "amount",
            "paid_amount",
        )
        .withColumn(
            "balance", or_zero(to_money("amount")) - or_zero(to_money("paid_amount"))
        )
        .where(F.col("balance") > 0)
        .groupBy(HOSPITAL, "payor_id", bucket.alias("age_bucket"))
        .agg(F.count("*").alias("open_charges"), F.sum("balance").alias("balance"))
        .withColumn("payor_share", safe_divide("balance", payor_balance))
        .withColumn("balance", F.col("balance").cast("double"))
    )


def compute_days_outstanding(transactions: DataFrame, year: int) -> DataFrame:
    """Compute days in accounts receivable per hospital at each month end of `year`, based on recent charges."""
    daily_totals = (
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "service_date",
            "paid_date",
            "amount",
            "paid_amount",
        )
        .where(F.isnotnull("service_date"))
        .groupBy(
            HOSPITAL,
            utc_day("service_date").alias("served"),
            utc_month("paid_date").alias("paid_month"),
        )
        .agg(*billed_and_paid_aggs())
    )
    month_ends = F.array(
        *[F.last_day(F.lit(date(year, month, 1))) for month in range(1, 13)]
    )
    paid_to_date = F.when(F.col("paid_month") <= F.col("month_end"), F.col("paid"))
    recent_charges = F.when(
        F.datediff("month_end", "served") < RECENT_DAYS, F.col("billed")
    )
    ar_days = F.when(
        F.col("charges_90_days") > 0,
        safe_divide(F.col("receivables") * RECENT_DAYS, "charges_90_days"),
    )
    served_by_month_end = F.col("served") <= F.col("month_end")
    return (
        daily_totals.withColumn("month_end", F.explode(month_ends))
        .groupBy(HOSPITAL, "month_end")
        .agg(
            total(
                F.when(served_by_month_end, F.col("billed") - or_zero(paid_to_date))
            ).alias("receivables"),
            total(F.when(served_by_month_end, recent_charges)).alias("charges_90_days"),
        )
        .select(
            HOSPITAL,
            "month_end",
            *as_doubles("receivables", "charges_90_days"),
            ar_days.alias("days_in_receivables"),
        )
    )


def compute_collection_cohorts(transactions: DataFrame, months: int = 6) -> DataFrame:
    """Compute cumulative collections for each service-month cohort after 0 to `months` months."""
    cohort_keys = [HOSPITAL, "service_month"]
    paid_by_cutoff = F.col("paid_month") <= F.add_months(
        "service_month", "months_after"
    )
    return (
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "service_date",
            "paid_date",
            "amount",
            "paid_amount",
        )
        .where(F.isnotnull("service_date") & (to_money("amount") > 0))
        .withColumns(
            {
                "service_month": utc_month("service_date"),
                "paid_month": utc_month("paid_date"),
            }
        )
        .groupBy(*cohort_keys, "paid_month")
        .agg(*billed_and_paid_aggs())
        .withColumn("months_after", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .groupBy(*cohort_keys, "months_after")
        .agg(
            F.sum("billed").alias("billed"),
            total(F.when(paid_by_cutoff, F.col("paid"))).alias("collected"),
        )
        .select(
            *cohort_keys,
            "months_after",
            *as_doubles("billed", "collected"),
            safe_divide("collected", "billed").alias("collected_share"),
        )
    )


def compute_revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Decompose each hospital's month-over-month billing change into volume, mix and price effects.

    `volume_effect` is the change in charge count valued at the previous month's mean price. `price_effect` is the
    amount billed above each procedure's previous-month mean price. `mix_effect` is the residual: the shift to
    higher- or lower-priced procedures. Refunds are excluded, as are months whose previous month has no charges.
    """
    month_keys = [HOSPITAL, "service_month"]
    procedure_totals = (
        get_latest_records(
            transactions, TRANSACTIONS, "service_date", "amount", "procedure_code"
        )
        .where(
            all_not_null("service_date", "procedure_code") & (to_money("amount") > 0)
        )
        .groupBy(
            HOSPITAL, utc_month("service_date").alias("service_month"), "procedure_code"
        )
        .agg(
            F.count("*").alias("charge_count"),
            F.sum(to_money("amount")).alias("billed"),
        )
    )
    billed = F.col("billed")
    previous_billed = F.col("previous")["billed"]
    at_previous_price = decimal_divide_by_count(
        previous_billed * F.col("charge_count"), F.col("previous")["charge_count"]
    )
    monthly_totals = (
        procedure_totals.withColumn(
            "previous", _previous_month_totals(HOSPITAL, "procedure_code")
        )
        .groupBy(*month_keys)
        .agg(
            F.sum("charge_count").alias("charge_count"),
            F.sum(billed).alias("billed"),
            total(billed - at_previous_price).alias("price_effect"),
        )
    )
    return (
        monthly_totals.withColumn("previous", _previous_month_totals(HOSPITAL))
        .where(F.isnotnull("previous"))
        .withColumns(
            {
                "billed_change": billed - previous_billed,
                "volume_effect": at_previous_price - previous_billed,
            }
        )
        .withColumn(
            "mix_effect",
            F.col("billed_change") - F.col("volume_effect") - F.col("price_effect"),
        )
        .select(
            *month_keys,
            "charge_count",
            *as_doubles(
                "billed", "billed_change", "volume_effect", "mix_effect", "price_effect"
            ),
        )
    )


def _previous_month_totals(*key: str) -> Column:
    """Return the previous calendar month's `charge_count` and `billed` per key as a struct, or null if missing."""
    window = Window.partitionBy(*key).orderBy("service_month")
    is_consecutive = F.lag("service_month").over(window) == F.add_months(
        "service_month", -1
    )
    return F.when(
        is_consecutive, F.lag(F.struct("charge_count", "billed")).over(window)
    )

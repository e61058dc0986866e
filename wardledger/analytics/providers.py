"""Provider reports on running charge totals, peer rankings and referral networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import utc_day
from wardledger.functions.money import as_doubles, to_money, or_zero, safe_divide, total
from wardledger.functions.text import folded, is_header_row, provider_code
from wardledger.model import ENCOUNTERS, HOSPITAL, PATIENTS, TRANSACTIONS
from wardledger.operators.page_rank import page_rank
from wardledger.operators.sequences import SkewAwareWindow
from wardledger.operators.skew import lookup_join
from wardledger.operators.versions import get_latest_records
from wardledger.storage.scratch import materialize

PROVIDER_KEY = [HOSPITAL, "provider_code"]


def get_distinct_providers(providers: DataFrame) -> DataFrame:
    """Return one row per hospital and provider code, with the provider's normalized specialization."""
    return (
        providers.where(~is_header_row())
        .groupBy(HOSPITAL, provider_code("provider_id").alias("provider_code"))
        .agg(F.min(folded("specialization")).alias("specialization"))
        .where(F.isnotnull("provider_code"))
    )


def peer_group_key() -> Column:
    """Build a null-safe join key from hospital and specialization, so null specializations form their own group."""
    return F.struct(HOSPITAL, "specialization")


def rank_within_peer_group(providers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rank providers by collections within each hospital and specialization."""
    collections = (
        get_latest_records(transactions, TRANSACTIONS, "provider_id", "paid_amount")
        .groupBy(HOSPITAL, F.col("provider_id").alias("provider_code"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(to_money("paid_amount")).alias("paid"),
        )
    )
    provider_totals = materialize(
        get_distinct_providers(providers)
        .join(collections, PROVIDER_KEY, "left")
        .withColumns({name: or_zero(name) for name in ("transaction_count", "paid")})
        .withColumn("peers", peer_group_key())
    )
    # Providers with equal collections share a rank, so rank the distinct amounts and join them back.
    peer_stats = (
        SkewAwareWindow.of(
            provider_totals.groupBy("peers", "paid").count(), ["peers"], ["paid"]
        )
        .with_running_sum("at_or_below", "count")
        .with_total("peer_count", "count")
        .with_total("peer_paid", F.col("paid") * F.col("count"))
    )
    return lookup_join(provider_totals, peer_stats.rows, ["peers", "paid"]).select(
        *PROVIDER_KEY,
        "specialization",
        "transaction_count",
        *as_doubles("paid"),
        "peer_count",
        safe_divide("peer_paid", "peer_count").alias("peer_mean_paid"),
        (F.col("peer_count") - F.col("at_or_below") + 1).alias("peer_rank"),
    )


def compute_running_charges(transactions: DataFrame) -> DataFrame:
    """Return each charge with its provider's running total and rolling 30-day total through the service day.

    Multi-day windows run over daily aggregates. Individual charges are only sorted within each day.
    """
    provider_key = [HOSPITAL, "provider_id"]
    provider_day_key = [*provider_key, "service_day"]
    charges = (
        get_latest_records(
            transactions, TRANSACTIONS, "provider_id", "service_date", "amount"
        )
        .withColumns(
            {"service_day": utc_day("service_date"), "cents": to_money("amount")}
        )
        .where(all_not_null(*provider_day_key, "cents"))
        .drop("service_date")
    )
    intraday_window = SkewAwareWindow.of(charges, provider_day_key, [TRANSACTIONS.id])
    daily_window = Window.partitionBy(*provider_key).orderBy(F.unix_date("service_day"))
    daily_totals = (
        intraday_window.rows.groupBy(*provider_day_key)
        .agg(F.sum("cents").alias("that_day"))
        .select(
            *provider_day_key,
            or_zero(
                F.sum("that_day").over(
                    daily_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ).alias("before"),
            F.sum("that_day")
            .over(daily_window.rangeBetween(-29, 0))
            .alias("billed_30_days"),
        )
    )
    return (
        lookup_join(
            intraday_window.with_running_sum("so_far", "cents").rows,
            daily_totals,
            provider_day_key,
        )
        .withColumn("running_billed", F.col("before") + F.col("so_far"))
        .select(
            *TRANSACTIONS.key,
            "provider_id",
            "service_day",
            "amount",
            *as_doubles("running_billed", "billed_30_days"),
        )
    )


def compute_referral_page_rank(
    encounters: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute each provider's PageRank in the referral graph, with inbound and outbound referral counts.

    A patient's next encounter counts as a referral if it is with another provider and at most `within_days` later.
    """
    latest_encounters = (
        get_latest_records(
            encounters, ENCOUNTERS, "patient_id", "provider_id", "encounter_date"
        )
        .select(
            *ENCOUNTERS.key,
            "patient_id",
            "provider_id",
            utc_day("encounter_date").alias("day"),
        )
        .where(all_not_null("patient_id", "provider_id", "day"))
    )
    patient_window = SkewAwareWindow.of(
        latest_encounters, PATIENTS.key, ["day", ENCOUNTERS.id]
    )
    previous = F.col("before")
    is_referral = (previous["provider_id"] != F.col("provider_id")) & (
        F.datediff("day", previous["day"]) <= within_days
    )
    # Non-referral encounters get a null source, so their providers still appear as nodes in the graph.
    edges = materialize(
        patient_window.with_previous("before", F.struct("provider_id", "day"))
        .rows.groupBy(
            F.when(
                is_referral,
                F.struct(HOSPITAL, previous["provider_id"].alias("provider_id")),
            ).alias("source"),
            F.struct(HOSPITAL, "provider_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    referral_edges = edges.where(F.isnotnull("source"))
    inbound_counts = edges.groupBy(F.col("target").alias("node")).agg(
        total(F.when(F.isnotnull("source"), F.col("weight"))).alias("referrals_in")
    )
    outbound_counts = referral_edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("sent")
    )
    return (
        inbound_counts.join(
            page_rank(inbound_counts.select("node"), referral_edges), "node"
        )
        .join(outbound_counts, "node", "left")
        .select(
            "node.*", "referrals_in", or_zero("sent").alias("referrals_out"), "score"
        )
    )

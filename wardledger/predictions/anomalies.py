"""Detect providers whose billing is anomalous within their peer group, as candidates for audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.providers import (
    PROVIDER_KEY,
    peer_group_key,
    get_distinct_providers,
)
from wardledger.functions.claims import DECIDED_STATUSES, DENIED
from wardledger.functions.columns import all_not_null, alias_columns
from wardledger.functions.money import to_money, or_zero, safe_divide
from wardledger.model import HOSPITAL, TRANSACTIONS
from wardledger.operators.skew import lookup_join, adaptive_lookup_join
from wardledger.operators.versions import get_latest_claims, get_latest_records
from wardledger.storage.scratch import materialize

SIGNALS = ("price", "mix", "denial")

# Some variation between providers is legitimate. This fraction of the per-charge variance is allowed between
# provider means, so that a large practice isn't flagged for a tiny difference.
PROVIDER_VARIANCE_SHARE = 0.01

# Variance floor that keeps scores finite when all peers bill identically.
MIN_VARIANCE = 0.01


def score_billing_anomalies(
    providers: DataFrame, transactions: DataFrame, claims: DataFrame
) -> DataFrame:
    """Score each provider against peers with the same hospital and specialization.

    There are three z-scores, positive when the provider is above their peers and null when there is no data:

    - `price_z`: the amount charged, relative to each procedure's average price;
    - `mix_z`: the average price of the procedures billed, which upcoding raises;
    - `denial_z`: the denial rate among decided claims.

    `anomaly_score` is their Euclidean norm, and `main_signal` names the largest by absolute value.
    """
    provider_cols = [HOSPITAL, F.col("provider_id").alias("provider_code")]
    prices = materialize(
        get_latest_records(
            transactions, TRANSACTIONS, "provider_id", "amount", "procedure_code"
        )
        .where(all_not_null("provider_id", "procedure_code") & (to_money("amount") > 0))
        .withColumn("log_price", F.log("amount"))
    )
    avg_log_prices = prices.groupBy("procedure_code").agg(
        F.avg("log_price").alias("usual")
    )
    charge_stats = (
        adaptive_lookup_join(prices, avg_log_prices, ["procedure_code"])
        .groupBy(*provider_cols)
        .agg(
            *_moments("price", F.col("log_price") - F.col("usual")),
            *_moments("mix", F.col("usual")),
        )
    )
    denial_stats = (
        get_latest_claims(claims, "provider_id", "claim_status")
        .where(F.col("claim_status").isin(*DECIDED_STATUSES))
        .groupBy(*provider_cols)
        .agg(*_moments("denial", (F.col("claim_status") == DENIED).cast("double")))
    )
    moment_cols = [
        f"{signal}_{moment}"
        for signal in SIGNALS
        for moment in ("count", "sum", "squares")
    ]
    provider_stats = materialize(
        get_distinct_providers(providers)
        .join(charge_stats, PROVIDER_KEY, "left")
        .join(denial_stats, PROVIDER_KEY, "left")
        .fillna(0, moment_cols)
        .withColumn("peers", peer_group_key())
    )
    group_stats = provider_stats.groupBy("peers").agg(
        F.count("*").alias("peer_count"),
        *alias_columns({f"group_{name}": F.sum(name) for name in moment_cols}),
    )
    abs_z_scores = {signal: F.abs(f"{signal}_z") for signal in SIGNALS}
    max_abs_z = F.greatest(*abs_z_scores.values())
    return (
        lookup_join(provider_stats, group_stats, ["peers"])
        .select(
            *PROVIDER_KEY,
            "specialization",
            "peer_count",
            F.col("price_count").alias("charge_count"),
            F.col("denial_count").alias("decided_claims"),
            *alias_columns({f"{signal}_z": _z_score(signal) for signal in SIGNALS}),
        )
        .withColumn(
            "anomaly_score", F.sqrt(sum(or_zero(z * z) for z in abs_z_scores.values()))
        )
        .withColumn(
            "main_signal",
            F.coalesce(
                *[F.when(z == max_abs_z, name) for name, z in abs_z_scores.items()]
            ),
        )
    )


def _moments(signal: str, value: Column) -> list[Column]:
    moments = {
        "count": F.count(value),
        "sum": F.sum(value),
        "squares": F.sum(value * value),
    }
    return alias_columns(
        {f"{signal}_{name}": moment for name, moment in moments.items()}
    )


def _z_score(signal: str) -> Column:
    """Return the provider's mean minus the mean of the rest of the peer group, in standard errors."""

    def provider_stat(moment: str) -> Column:
        return F.col(f"{signal}_{moment}")

    def peer_stat(moment: str) -> Column:
        return F.col(f"group_{signal}_{moment}") - provider_stat(moment)

    def group_mean(moment: str) -> Column:
        return safe_divide(f"group_{signal}_{moment}", f"group_{signal}_count")

    variance = F.greatest(
        group_mean("squares") - group_mean("sum") ** 2, F.lit(MIN_VARIANCE)
    )
    scale = (
        safe_divide(F.lit(1), provider_stat("count"))
        + safe_divide(F.lit(1), peer_stat("count"))
        + PROVIDER_VARIANCE_SHARE
    )
    diff = safe_divide(provider_stat("sum"), provider_stat("count")) - safe_divide(
        peer_stat("sum"), peer_stat("count")
    )
    return diff / F.sqrt(variance * scale)

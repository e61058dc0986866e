"""Entry points that train and apply the models on a directory of extracts or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardledger.model import CLAIMS, ENCOUNTERS, PROVIDERS, TRANSACTIONS
from wardledger.predictions.anomalies import score_billing_anomalies
from wardledger.predictions.cash import forecast_cash
from wardledger.predictions.claim_outcomes import predict_denials, predict_payments
from wardledger.predictions.forecast import forecast_visits
from wardledger.predictions.segments import segment_patients
from wardledger.silver.stored_feeds import open_extracts
from wardledger.storage.warehouse import Warehouse

# By default, the models train on data before these dates.
CLAIMS_CUT_OFF = date(2025, 10, 1)
FORECAST_START = date(2025, 11, 1)


def claim_denial_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cut_off: date = CLAIMS_CUT_OFF,
) -> DataFrame:
    """Predict each recent claim's denial probability from features known at filing time."""
    return predict_denials(
        Warehouse(spark, root), open_extracts(spark, data_dir).rows(CLAIMS), cut_off
    )


def expected_payment_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cut_off: date = CLAIMS_CUT_OFF,
) -> DataFrame:
    """Predict the payor's payment on each recent claim, assuming it is approved."""
    return predict_payments(
        Warehouse(spark, root), open_extracts(spark, data_dir).rows(CLAIMS), cut_off
    )


def patient_billing_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster patients into five segments by utilization, billing and outstanding balance."""
    return segment_patients(
        Warehouse(spark, root), open_extracts(spark, data_dir).rows(TRANSACTIONS)
    )


def department_visit_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily visits per department, alongside actuals."""
    return forecast_visits(open_extracts(spark, data_dir).rows(ENCOUNTERS), first_day)


def cash_collection_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of cash collections from each payor's open charges, alongside actuals."""
    return forecast_cash(open_extracts(spark, data_dir).rows(TRANSACTIONS), first_day)


def provider_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each provider's prices, procedure mix and denial rate relative to their peers."""
    return score_billing_anomalies(
        *map(open_extracts(spark, data_dir).rows, (PROVIDERS, TRANSACTIONS, CLAIMS))
    )

"""Tests that models beat their baselines on holdout data, avoid target leakage, and handle edge cases."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.awkward_extracts import EXTRACT_DAYS, millis, write_extracts
from tests.support import fetch_sql_rows
from wardledger.predictions import queries
from wardledger.predictions.queries import FORECAST_START
from wardledger.predictions.saved_models import load_model

LATEST_CLAIMS_SQL = """
    SELECT *, if(hospital_source = 'hos_a', 'hospital1.csv', 'hospital2.csv') AS source_file FROM claim_latest
"""
DAILY_VISITS_SQL = """
    SELECT hospital_source, department_id, encounter_day, count(*) AS visits FROM encounter_latest GROUP BY ALL
"""
PRIOR_CHARGES_SQL = f"""
    SELECT payor_id, claim_id, service_day, paid_day, exact_amount::DOUBLE, coalesce(exact_paid, 0)::DOUBLE
    FROM transaction_latest
    WHERE payor_id IS NOT NULL AND exact_amount > 0 AND service_day < DATE '{FORECAST_START}'
"""


def test_denial_model_beats_baseline(spark, warehouse, sample_dir):
    scores = queries.claim_denial_model(spark, sample_dir, warehouse.root).collect()
    denied, approved = (
        np.array([row[3] for row in scores if row.was_denied is outcome])
        for outcome in (True, False)
    )
    roc_auc = (denied[:, None] > approved).mean()
    metrics = warehouse.table("claim_denial_quality").read().first()
    assert roc_auc >= 0.68
    assert metrics.roc_area == pytest.approx(roc_auc, abs=0.005)
    assert metrics.log_loss < metrics.baseline_log_loss


def test_payment_model_beats_baseline(spark, warehouse, sample_dir):
    scores = queries.expected_payment_model(spark, sample_dir, warehouse.root).collect()
    errors = [
        abs(row.predicted_paid - row.actual_paid)
        for row in scores
        if row.actual_paid is not None
    ]
    metrics = warehouse.table("expected_payment_quality").read().first()
    assert metrics.mean_absolute_error == pytest.approx(np.mean(errors))
    assert metrics.mean_absolute_error <= 0.8 * metrics.baseline_mean_absolute_error


def test_patient_segments_form_five_compact_clusters(spark, warehouse, sample_dir):
    patients = queries.patient_billing_segments(
        spark, sample_dir, warehouse.root
    ).collect()
    features = np.log1p(
        np.maximum([[row.visit_count, row.billed, row.balance] for row in patients], 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in patients])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    saved_centroids = (
        load_model(warehouse, "patient_segments").stages[-1].clusterCenters()
    )
    assert np.allclose(saved_centroids, centroids, atol=0.02)


def test_patients_with_identical_features_share_a_segment(spark, tmp_path):
    charges = [
        {"hospital_source": "hos_a", "transaction_id": name, "patient_id": name}
        for name in "abc"
    ]
    segments = queries.patient_billing_segments(
        spark, write_extracts(tmp_path, billing_transactions=charges)
    )
    assert [row.segment for row in segments.collect()] == [0, 0, 0]


def test_visit_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    visits = defaultdict(
        int,
        {
            tuple(row.values())[:3]: row["visits"]
            for row in fetch_sql_rows(sample_dir, DAILY_VISITS_SQL)
        },
    )
    forecast = queries.department_visit_forecast(spark, sample_dir).collect()

    def shift_to_last_training_week(day):
        return FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)

    actual, predicted = np.array([row[3:] for row in forecast]).T
    baseline = np.array(
        [
            visits[*row[:2], shift_to_last_training_week(row.forecast_day)]
            for row in forecast
        ]
    )
    assert list(actual) == [visits[row[:3]] for row in forecast]
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(baseline - actual)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.35)


def test_visit_forecast_extends_weekly_pattern_without_holdout_leakage(spark, tmp_path):
    days = [FORECAST_START - timedelta(weeks=weeks) for weeks in (1, 1, 2, 2, 3, 3)] + [
        FORECAST_START
    ] * 50
    encounters = [
        {
            "hospital_source": "hos_a",
            "encounter_id": str(i),
            "department_id": "D",
            "encounter_date": millis(day),
        }
        for i, day in enumerate(days)
    ]
    forecast = queries.department_visit_forecast(
        spark, write_extracts(tmp_path, encounters=encounters)
    )
    assert [
        row.predicted_visits for row in sorted(forecast.collect())
    ] == pytest.approx([2, 0, 0, 0, 0, 0, 0] * 4)


def test_cash_forecast_is_close_to_actual_collections(spark, data_root):
    forecast = queries.cash_collection_forecast(
        spark, str(data_root / "sf0.1")
    ).collect()
    expected, actual = np.array([row[2:] for row in forecast]).sum(axis=0)
    assert expected == pytest.approx(actual, rel=0.25)


def test_injected_billing_anomalies_score_highest(spark, tmp_path):
    # Three of these synthetic providers are anomalous; each one's code names its anomaly type.
    rng, charges, claims = random.Random(1), [], []
    codes = ["price", "mix", "denial", *[f"honest{i}" for i in range(30)]]
    for code in codes:
        for i in range(60):
            procedure = rng.choice([3] if code == "mix" else [1, 2, 3])
            amount = (
                10**procedure * rng.uniform(0.8, 1.2) * (2 if code == "price" else 1)
            )
            status = (
                "Denied"
                if rng.random() < (0.8 if code == "denial" else 0.1)
                else "Approved"
            )
            ids = {
                "transaction_id": f"{code}/{i}",
                "claim_id": f"{code}/{i}",
                "provider_id": code,
            }
            source = {
                "hospital_source": "hos_a",
                "source_file": "hospital1.csv",
                "extract_date": EXTRACT_DAYS[0],
            }
            charges.append(
                ids | source | {"procedure_code": procedure, "amount": amount}
            )
            claims.append(ids | source | {"claim_status": status})
    providers = [
        {"hospital_source": "hos_a", "provider_id": f"H1-{code}"}
        for code in [*codes, "idle"]
    ]
    data_dir = write_extracts(
        tmp_path, providers=providers, billing_transactions=charges, claims=claims
    )

    ranked = (
        queries.provider_billing_anomalies(spark, data_dir)
        .orderBy("anomaly_score")
        .collect()
    )
    assert {row.provider_code: row.main_signal for row in ranked[-3:]} == {
        code: code for code in codes[:3]
    }
    assert (
        ranked[0].provider_code,
        ranked[0].anomaly_score,
        ranked[0].main_signal,
    ) == ("idle", 0, None)

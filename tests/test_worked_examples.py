"""Tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.awkward_extracts import millis, write_extracts
from tests.support import collect_sorted_rows, side_by_side
from tests.worked_reports import EXAMPLES, ROW_DEFAULTS
from wardledger.analytics import queries as analytics
from wardledger.catalog import discover_queries
from wardledger.model import ENTITIES
from wardledger.silver.load import load_silver
from wardledger.silver.queries import deferred_merge_losses
from wardledger.sources.extracts import Extracts
from wardledger.storage.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def write_example_extracts(folder, **tables):
    return write_extracts(
        folder,
        **{name: [ROW_DEFAULTS | row for row in rows] for name, rows in tables.items()},
    )


def numbered(charges):
    return [charge | {"transaction_id": f"T{i}"} for i, charge in enumerate(charges)]


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_report(name):
        example = EXAMPLES[name]
        result = discover_queries()[name](
            spark, write_example_extracts(base_dir / name, **example.tables)
        )
        return collect_sorted_rows(
            result.where(example.where).selectExpr(*example.shown.split(", "))
        )

    with side_by_side(request, run_report) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_calculated_result(reports, name):
    assert reports[name].result() == EXAMPLES[name].expected


@pytest.fixture(scope="module")
def one_patient(spark, tmp_path_factory):
    """Load silver with two visits, a charge of 100 (80 paid on claim approval) and a quarantined charge of 50."""
    data_dir = write_example_extracts(
        tmp_path_factory.mktemp("one_patient"),
        departments=[{"dept_name": "Imaging"}],
        providers=[
            {"provider_id": "H1-PROV1", "first_name": "Ann", "last_name": "Example"}
        ],
        patients_a=[{}],
        encounters=[{}, {"encounter_id": "E2"}],
        billing_transactions=[
            {"transaction_id": "T1", "amount": 100.0, "paid_amount": 0.0},
            {
                "transaction_id": "T1",
                "amount": 100.0,
                "paid_amount": 80.0,
                "extract_date": FEBRUARY,
            },
            {
                "transaction_id": "T2",
                "amount": 50.0,
                "paid_amount": 0.0,
                "payor_id": None,
            },
        ],
        claims=[
            {"claim_id": "C1", "transaction_id": "T1"} | state
            for state in (
                {"claim_status": "Pending"},
                {
                    "claim_status": "Approved",
                    "paid_amount": "80.00",
                    "extract_date": FEBRUARY,
                },
            )
        ],
    )
    return load_silver(Warehouse(spark), Extracts(spark, data_dir).by_entity(*ENTITIES))


def test_deferred_merge_loses_update_until_record_is_resent(spark, tmp_path):
    department_histories = {
        "steady": ["D1", "D1"],
        "moved": ["D1", "D2"],
        "sent again": ["D1", "D2", "D2"],
        "filled in": [None, "D1"],
    }
    encounters = [
        {"encounter_id": name, "department_id": department, "extract_date": day}
        for name, history in department_histories.items()
        for day, department in zip((JANUARY, FEBRUARY, MARCH), history)
    ]
    losses = deferred_merge_losses(
        spark, write_example_extracts(tmp_path, encounters=encounters)
    )
    assert collect_sorted_rows(losses, "record_id", "loss") == [
        ("filled in", "outdated"),
        ("moved", "missing"),
    ]


def test_revenue_bridge_separates_volume_mix_and_price_effects(spark, tmp_path):
    sales = [
        (JANUARY, 1, 10.0),
        (JANUARY, 2, 30.0),
        (FEBRUARY, 1, 11.0),
        (FEBRUARY, 2, 30.0),
        (FEBRUARY, 2, 30.0),
    ]
    charges = [
        {"service_date": millis(day), "procedure_code": code, "amount": amount}
        for day, code, amount in sales
    ]
    bridge = analytics.revenue_bridge(
        spark, write_example_extracts(tmp_path, billing_transactions=numbered(charges))
    )
    assert collect_sorted_rows(
        bridge, "billed_change", "volume_effect", "mix_effect", "price_effect"
    ) == [(31, 20, 10, 1)]


def test_aging_bucket_upper_bounds_are_inclusive(spark, tmp_path):
    amounts_by_age = {-1: 1.0, 30: 2.0, 31: 4.0, 120: 8.0, 121: 16.0}
    charges = [
        {"service_date": millis(MARCH - timedelta(age)), "amount": amount}
        for age, amount in amounts_by_age.items()
    ]
    undated_and_overpaid = [{"amount": 32.0}, {"amount": 1.0, "paid_amount": 2.0}]
    data_dir = write_example_extracts(
        tmp_path, billing_transactions=numbered(charges + undated_and_overpaid)
    )
    balances = dict(
        collect_sorted_rows(
            analytics.receivables_aging(spark, data_dir, MARCH), "age_bucket", "balance"
        )
    )
    assert balances == {
        "0-30": 3,
        "31-60": 4,
        "91-120": 8,
        "over 120": 16,
        "unknown": 32,
    }


def test_cross_hospital_readmission_is_matched_by_ssn(spark, tmp_path):
    stays = [("hos_a", "P1", 0), ("hos_b", "P9", 30), ("hos_b", "P1", 10)]
    encounters = [
        {
            "hospital_source": hospital,
            "patient_id": patient,
            "encounter_id": f"E{day}",
            "encounter_type": "Inpatient",
        }
        | {"encounter_date": millis(JANUARY + timedelta(day))}
        for hospital, patient, day in stays
    ]
    patients_a = [{"ssn": "900-00-0001"}]
    patients_b = [{"id": "P9", "ssn": "900000001"}, {"id": "P1"}]
    data_dir = write_example_extracts(
        tmp_path, encounters=encounters, patients_a=patients_a, patients_b=patients_b
    )
    assert collect_sorted_rows(
        analytics.cross_hospital_readmissions(spark, data_dir)
    ) == [
        ("hos_a", 1, 0, 1, 1, 1.0),
        ("hos_b", 2, 0, 0, 0, 0.0),
    ]

"""Tests that streaming results are correct regardless of batch boundaries or failures. All data is synthetic."""

from __future__ import annotations

import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_extracts import build_arrow_table, millis
from tests.support import collect_sorted_rows, settings, write_files
from wardledger.catalog import STREAM_JOBS
from wardledger.operators.frames import create_small_df
from wardledger.storage.partitioning import IDS_PER_PARTITION_SETTING
from wardledger.storage.table import FOLDED_AT, ProgressMarker, Table

DATED_TABLES = (
    "patients_a",
    "patients_b",
    "encounters",
    "billing_transactions",
    "claims",
)


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


def write_to_inbox(inbox, **tables):
    """Write one Parquet file to the inbox folder of each given table."""
    for name in DATED_TABLES:
        folder = Path(inbox, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        if name in tables:
            defaults = {
                "hospital_source": "hos_a",
                "source_file": "hospital1.csv",
                "extract_date": day(0),
            }
            arrow_table = build_arrow_table(
                name, [defaults | row for row in tables[name]]
            )
            pq.write_table(arrow_table, folder / f"{uuid.uuid4().hex}.parquet")


@pytest.fixture
def feed(warehouse, tmp_path):
    """Return a helper that writes rows to the inbox, then runs and returns a new instance of the named job."""

    def run_job(name, **tables):
        write_to_inbox(tmp_path / "inbox", **tables)
        job = STREAM_JOBS[name](warehouse)
        job.drain(str(tmp_path / "inbox"))
        return job

    return run_job


def test_job_fails_to_restart_if_checkpoint_is_missing(warehouse):
    job = STREAM_JOBS["bronze_claims"](warehouse)
    job.claims.append(job.result(), ProgressMarker(job.name, 0))
    with pytest.raises(FileNotFoundError, match="checkpoints"):
        job.drain(warehouse.root)


def test_rows_scanned_per_batch_do_not_grow_with_history(spark, warehouse, monkeypatch):
    with settings(spark, {IDS_PER_PARTITION_SETTING: "100"}):
        job = STREAM_JOBS["care_episodes"](warehouse)
    rows_scanned, original_read = [], Table.read

    def counting_read(table, partitions=None):
        df = original_read(table, partitions)
        rows_scanned[-1] += sum(
            pq.read_metadata(file).num_rows for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Table, "read", counting_read)
    for batch_id in range(20):
        visits = [
            ("hos_a", f"P{i}", f"E{i}", day(batch_id))
            for i in range(10 * batch_id, 10 * batch_id + 10)
        ]
        rows_scanned.append(0)
        schema = (
            "hospital_source string, patient_id string, encounter_id string, day date"
        )
        job.apply(
            create_small_df(spark, visits, schema).coalesce(1),
            ProgressMarker(job.name, batch_id),
        )
    assert rows_scanned[10:] == rows_scanned[:10]
    assert all(
        len(job.visits.read([name]).inputFiles()) <= FOLDED_AT
        for name in job.visits.partitions()
    )
    assert job.result().count() == 200


def test_late_arriving_row_does_not_overwrite_newer_row(feed):
    feed(
        "latest_transactions",
        billing_transactions=[{"transaction_id": "T", "extract_date": day(2)}],
    )
    job = feed(
        "latest_transactions",
        billing_transactions=[{"transaction_id": "T", "amount": 5.0}, {"amount": 7.0}],
    )
    assert collect_sorted_rows(job.result(), "extract_date", "amount") == [
        (day(2), None)
    ]
    assert collect_sorted_rows(job.keyless.read(), "amount") == [(7.0,)]


def test_later_batch_of_same_extract_can_retract_version(feed):
    patient = {"patient_id": "P", "address": "Zinnia Way"}
    address_update = patient | {"extract_date": day(1), "address": "Aster Lane"}
    assert (
        feed("live_patients_history", patients_a=[patient, address_update])
        .result()
        .count()
        == 2
    )
    job = feed("live_patients_history", patients_a=[patient | {"extract_date": day(1)}])
    assert collect_sorted_rows(job.result(), "address", "is_current") == [
        ("Zinnia Way", True)
    ]


def test_payor_change_retracts_claim_from_previous_payor(feed):
    pending = {
        "claim_id": "C",
        "payor_id": "first",
        "claim_status": "Pending",
        "claim_amount": "9.00",
    }
    approved = pending | {
        "extract_date": day(1),
        "payor_id": None,
        "claim_status": " APPROVED",
        "paid_amount": "4.5",
    }
    initial_df = feed("payor_claim_status", claims=[pending]).result()
    assert collect_sorted_rows(initial_df) == [("hos_a", "first", 1, 0, 0, 1, 0.0, 9.0)]
    assert collect_sorted_rows(
        feed("payor_claim_status", claims=[approved]).result()
    ) == [("hos_a", None, 1, 1, 0, 0, 4.5, 0.0)]


def test_payments_are_deduplicated_and_counted_only_within_allowed_lateness(feed):
    def make_payment(transaction_id, extract_day):
        paid = {"paid_date": millis(day(0)), "paid_amount": 2.5}
        return paid | {
            "transaction_id": transaction_id,
            "extract_date": day(extract_day),
        }

    feed(
        "daily_collections",
        billing_transactions=[
            make_payment("resent", 1),
            make_payment("old", 1) | {"paid_date": 0},
        ],
    )
    second_batch = [
        make_payment("resent", 62),
        make_payment("just in time", 62),
        make_payment("too late", 63),
    ]
    job = feed("daily_collections", billing_transactions=second_batch)
    assert collect_sorted_rows(job.result()) == [
        ("hos_a", date(1970, 1, 1), 1, 2.5),
        ("hos_a", day(0), 2, 5.0),
    ]
    assert collect_sorted_rows(job.too_late.read(), "transaction_id") == [("too late",)]


def test_charges_and_claims_match_regardless_of_arrival_order(feed):
    def make_charge(transaction_id):
        return {
            "transaction_id": transaction_id,
            "claim_id": "C",
            "service_date": millis(day(0)),
        }

    def make_claim(transaction_id, filing_day):
        return {
            "transaction_id": transaction_id,
            "claim_id": "C",
            "claim_date": day(filing_day).isoformat(),
        }

    feed(
        "charge_claim_matches",
        billing_transactions=[make_charge("T1"), make_charge("T2")],
        claims=[make_claim("T3", 0)],
    )
    later_claims = [
        make_claim("T1", 30),
        make_claim("T2", 31),
        make_claim("T2", -1),
        make_claim("T3", 0),
    ]
    job = feed(
        "charge_claim_matches",
        billing_transactions=[make_charge("T3")],
        claims=later_claims,
    )
    assert collect_sorted_rows(job.result(), "transaction_id", "days_to_file") == [
        ("T1", 30),
        ("T2", None),
        ("T3", 0),
    ]


def test_overdue_pending_claim_alerts_once_after_extract_completes(feed):
    pending = {"claim_status": "Pending", "claim_date": day(0).isoformat()}
    feed(
        "pending_claim_alerts",
        claims=[pending | {"claim_id": "silent"}, pending | {"claim_id": "decided"}],
    )
    job = feed(
        "pending_claim_alerts",
        claims=[{"extract_date": day(60)}, {"extract_date": day(61)}],
    )
    assert job.result().isEmpty()
    decision = {
        "claim_id": "decided",
        "claim_status": "Denied",
        "extract_date": day(61),
    }
    job = feed(
        "pending_claim_alerts",
        claims=[decision, pending | {"claim_id": "silent", "extract_date": day(90)}],
    )
    job.finish_extract()
    assert collect_sorted_rows(
        job.result(), "claim_id", "alert_date", "days_pending"
    ) == [("silent", day(61), 61)]


def test_late_arriving_visit_merges_adjacent_episodes(feed):
    def make_visits(*day_offsets):
        return [
            {
                "patient_id": "P",
                "encounter_id": f"E{n}",
                "encounter_date": millis(day(n)),
            }
            for n in day_offsets
        ]

    assert (
        feed("care_episodes", encounters=make_visits(0, 60, 91)).result().count() == 3
    )
    episodes = feed("care_episodes", encounters=make_visits(30, 60)).result()
    assert collect_sorted_rows(episodes, "first_day", "last_day", "visit_count") == [
        (day(0), day(60), 3),
        (day(91), day(91), 1),
    ]


def test_bronze_transactions_records_source_file_and_quarantines_bad_lines(warehouse):
    path = "landing/hospital-b/transactions/_02012026.json"
    write_files(
        warehouse.root,
        {
            path: '{"TransactionID": "T", "ProcedureCode": 12.0}\n\n{"PaidDate": 1e-30}\n'
        },
    )
    job = STREAM_JOBS["bronze_transactions"](warehouse)
    job.drain(warehouse.root)
    assert collect_sorted_rows(
        job.result(), "hospital_source", "file_path", "file_date", "procedure_code"
    ) == [("hos_b", path, date(2026, 1, 2), 12)]
    assert collect_sorted_rows(job.bad_lines.read()) == [(path, '{"PaidDate": 1e-30}')]

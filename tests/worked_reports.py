"""Synthetic edge-case input rows and hand-calculated expected results for each report."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

from tests.awkward_extracts import millis

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))

# Default column values, which individual rows can override.
ROW_DEFAULTS = {
    "hospital_source": "hos_a",
    "source_file": "hospital1.csv",
    "extract_date": JAN,
    "patient_id": "P1",
    "encounter_id": "E1",
    "provider_id": "PROV1",
    "dept_id": "D1",
    "department_id": "D1",
    "payor_id": "PAY1",
    "procedure_code": 1,
    "amount_type": "Insurance",
}


class Example(NamedTuple):
    """A report test case. `expected` is the result filtered by `where`, projected to `shown` and sorted nulls first."""

    tables: dict[str, list[dict]]
    shown: str
    expected: list[tuple]
    where: str = "true"


def table(
    name: str,
    columns: str,
    rows: tuple,
    id_column: str = "row",
    id_prefix: str = "",
    **same: object,
) -> dict:
    """Build a test table with `same` applied to every row. IDs default to `id_prefix` plus the 1-based row number."""
    records = [
        dict(
            zip(columns.split(), row if isinstance(row, tuple) else (row,), strict=True)
        )
        for row in rows
    ]
    return {
        name: [
            {id_column: f"{id_prefix}{row_number}"} | same | record
            for row_number, record in enumerate(records, 1)
        ]
    }


def charges(columns: str, *rows: object, **same: object) -> dict:
    return table("billing_transactions", columns, rows, "transaction_id", "T", **same)


def claims(columns: str, *rows: object, **same: object) -> dict:
    return table("claims", columns, rows, "claim_id", "C", **same)


def visits(columns: str, *rows: object, **same: object) -> dict:
    return table("encounters", columns, rows, "encounter_id", "E", **same)


def patients(columns: str, *rows: object, **same: object) -> dict:
    return table("patients_a", columns, rows, "patient_id", "P", **same)


def millis_at_day(days: int, start_date: date = JAN) -> int:
    return millis(start_date + timedelta(days))


QUALITY_EXAMPLES = {
    "quarantine_summary": Example(
        table(
            "departments", "dept_id dept_name", (("D1", ""), ("D1", None), (None, None))
        ),
        "column_name, total_rows, quarantined_rows, null_rows, sole_cause_rows",
        [("dept_id", 3, 2, 1, 0), ("dept_name", 3, 2, 2, 1)],
    ),
    "quarantined_charge_repair": Example(
        charges(
            "encounter_id payor_id",
            (None, "X"),
            ("E9", None),
            patient_id=None,
            amount=1.0,
            paid_amount=0.0,
        )
        | claims(
            "transaction_id payor_id",
            ("T1", "Y"),
            ("T2", "Y"),
            ("T2", "y"),
            patient_id=None,
        )
        | visits("patient_id", "P7"),
        "patient_id, payor_id, repaired_columns, missing_columns, is_released",
        [
            (None, None, "", "patient_id,payor_id", False),
            ("P7", "X", "encounter_id,patient_id", "", True),
        ],
    ),
    "late_rows_by_extract": Example(
        visits(
            "extract_date modified_date",
            (JAN, millis_at_day(0)),
            *[
                (FEB, ts)
                for ts in (
                    millis_at_day(0),
                    millis_at_day(0) + 1,
                    millis_at_day(-3),
                    None,
                )
            ],
        )
        | charges(
            "extract_date modified_date",
            (JAN, millis_at_day(5)),
            (FEB, millis_at_day(5)),
            (FEB, millis_at_day(4)),
            transaction_id="T",
        ),
        "entity, row_count, undated_rows, late_rows, max_days_late, stale_rows",
        [("encounters", 4, 1, 2, 3, 0), ("transactions", 2, 0, 0, None, 1)],
        where="month(extract_date) = 2",
    ),
    "transaction_column_profile": Example(
        charges(
            "extract_date icd_code",
            (JAN, None),
            (JAN, ""),
            (JAN, "a"),
            (JAN, "A"),
            (MAR, None),
        ),
        "row_count, null_count, distinct_count, null_share, previous_null_share",
        [(1, 1, 0, 1.0, 0.25), (4, 1, 3, 0.25, None)],
        where="column_name = 'icd_code'",
    ),
    "orphan_references": Example(
        visits("patient_id department_id", ("P1", None), (None, "DeptID"))
        | table("patients_b", "id", ("P1",))
        | table("providers", "provider_id", ("H1-PROV1",))
        | table("departments", "dept_id", ("DeptID",)),
        "record_id, column_name, missing_id",
        [("E1", "patient_id", "P1"), ("E2", "department_id", "DeptID")],
    ),
    "cross_hospital_id_collisions": Example(
        patients("patient_id", "P1", "P1", "p2", None)
        | table("patients_b", "id", ("P1", "P2", "P3", None)),
        "entity, ids_a, ids_b, shared_ids, affected_rows",
        [("patients", 2, 3, 1, 3)],
        where="ids_a > 0",
    ),
    "charges_with_invalid_codes": Example(
        charges(
            "procedure_code service_date",
            (1, millis_at_day(-9)),
            (1, millis_at_day(0, FEB) - 1),
            (1, millis_at_day(0, FEB)),
            (2, millis_at_day(0)),
        )
        | table(
            "cpt_codes",
            "extract_date code_status",
            ((JAN, None), (FEB, " RETIRED")),
            cpt_code="00001",
        ),
        "transaction_id, cpt_code, edition_date, reason",
        [("T3", "00001", FEB, "retired"), ("T4", "00002", JAN, "unknown")],
    ),
    "claims_typed_and_validated": Example(
        claims(
            "claim_amount paid_amount claim_status",
            ("5", "5.0", "Denied"),
            ("5", "5.01", None),
            ("$5", "-1", ""),
        ),
        "claim_id, problems",
        [
            ("C1", ""),
            ("C2", "bad_status,overpaid"),
            ("C3", "bad_status,claim_amount,negative_paid"),
        ],
    ),
    "claim_transaction_reconciliation": Example(
        charges(
            "claim_id paid_amount",
            (None, 0.0),
            *[("C", None)] * 4,
            ("C", 0.01),
            amount=5.0,
        )
        | claims(
            "transaction_id claim_amount",
            *[(f"T{n}", "5") for n in (3, 3, 4, 6, 7)],
            ("T5", "5.01"),
        ),
        "transaction_id, outcome",
        [
            ("T1", "not_claimed"),
            ("T2", "claim_missing"),
            ("T3", "several_claims"),
            ("T4", "matched"),
            ("T5", "amount_differs"),
            ("T6", "payment_differs"),
            ("T7", "no_transaction"),
        ],
    ),
    "duplicate_charges": Example(
        charges(
            "transaction_id service_date",
            ("T9", 0),
            ("T9", 0),
            ("T10", 86_399_999),
            ("T2", -1),
            amount=5.0,
        ),
        "transaction_id, original_id, group_size",
        [("T9", "T10", 2)],
    ),
    "charge_outliers": Example(
        charges(
            "procedure_code amount",
            *[(1, n) for n in (1, 2, 2, 3, 10, 10.01)],
            *[(2, n) for n in (1, 1, 1, 99)],
        ),
        "amount, code_charges, median_amount",
        [(10.01, 6, 2.0)],
    ),
    "audit_load_alerts": Example(
        {
            "audit_logs": [
                {
                    "datasource": "db",
                    "tablename": "t",
                    "loadtimestamp": datetime(2025, 1, day),
                    "recordcount": record_count,
                }
                | {
                    "loadtype": "full",
                    "status": "SUCCESS" if record_count else "FAILED",
                }
                for day, record_count in [(1, 30), (2, 10), (4, None), (5, 61), (6, 11)]
            ]
        },
        "day(load_day), alert, rows_loaded",
        [(3, "missing", None), (4, "failed", None), (5, "high", 61), (6, "low", 11)],
    ),
    "run_log_summary": Example(
        table(
            "run_logs",
            "event_time event_message",
            (
                ("2025-01-01T05:00:00", "z"),
                *[("2025-01-01T05:00:00.5", message) for message in ("a", "b\nc", "a")],
                ("", ""),
            ),
            event_type="ERROR",
        ),
        "event_day, event_table, event_count, error_count, last_error",
        [(JAN, None, 3, 3, "b")],
    ),
}

_REVISED_CHARGES = charges(
    "transaction_id extract_date amount provider_id",
    *[("T1", JAN, 5.0, "A"), ("T2", JAN, 1.0, None), ("T2", FEB, 1.0, None)],
    *[
        ("T1", FEB, 6.0, "B"),
        ("T1", FEB, 7.0, "B"),
        ("T1", FEB, 7.0, "B"),
        (None, FEB, 9.0, "B"),
    ],
)

CHANGE_EXAMPLES = {
    "merge_run_counts": Example(
        _REVISED_CHARGES,
        "source_rows, repeated_rows, null_key_rows, superseded_rows, new_keys, changed_keys, unchanged_keys",
        [(2, 0, 0, 0, 2, 0, 0), (5, 1, 1, 1, 0, 1, 1)],
    ),
    "merge_key_conflicts": Example(
        _REVISED_CHARGES,
        "record_id, variants, differing_columns",
        [("T1", 2, "amount")],
    ),
    "financials_as_of_each_run": Example(
        _REVISED_CHARGES,
        "as_of_date, transaction_count, outstanding, outstanding_change",
        [(JAN, 2, 6, None), (FEB, 2, 8, 2)],
    ),
    "gold_provider_totals_incremental": Example(
        _REVISED_CHARGES,
        "provider_id, transaction_count, billed, count_change, billed_change",
        [(None, 1, 1, 0, 0), ("A", 0, 0, -1, -5), ("B", 1, 7, 1, 7)],
    ),
    "patient_change_log": Example(
        patients(
            "extract_date first_name",
            *[(JAN, "Al"), (FEB, "AL"), (MAR, None)],
            **{
                "patient_id": "P1",
                "last_name": "Example",
                "ssn": "900-00-0001",
                "dob": 0,
            },
        ),
        "extract_date, old_value, new_value, is_untracked",
        [(FEB, "Al", "AL", True), (MAR, "AL", None, False)],
    ),
    "transaction_history_by_source_time": Example(
        charges(
            "modified_date amount",
            (millis_at_day(2), 2),
            (millis_at_day(0) * 10**6, 3),
            (millis_at_day(0), 1),
            (millis_at_day(1), 1),
            transaction_id="T",
        ),
        "version_number, amount, valid_from IS NULL, is_current",
        [(1, 1, False, False), (2, 2, False, False), (3, 3, True, True)],
    ),
    "encounters_with_patient_as_of": Example(
        visits(
            "encounter_date",
            millis_at_day(-1),
            millis_at_day(0),
            millis_at_day(1),
            None,
        )
        | patients(
            "modified_date address",
            (millis_at_day(1) - 1, "old"),
            (millis_at_day(1), "new"),
            patient_id="P1",
        ),
        "encounter_id, address",
        [("E1", None), ("E2", "old"), ("E3", "new"), ("E4", None)],
    ),
}

_APPEALED_CLAIMS = claims(
    "claim_id extract_date claim_status",
    *[
        ("C1", JAN, "Denied"),
        ("C1", FEB, " denied"),
        ("C1", MAR, "Approved"),
        ("C2", JAN, "Denied"),
        ("C2", FEB, None),
    ],
    claim_amount="10",
    paid_amount="8",
)

ANALYTICS_EXAMPLES = {
    "monthly_revenue_rollup": Example(
        charges(
            "service_date amount paid_amount",
            (None, -4.0, 1.0),
            (millis_at_day(30), 4.0, 2.0),
            dept_id=None,
        ),
        "rollup_level, service_month, transaction_count, patient_count, collection_rate",
        [
            ("department", None, 2, 1, None),
            ("month", None, 1, 1, -0.25),
            ("month", JAN, 1, 1, 0.5),
        ],
        where="rollup_level IN ('department', 'month')",
    ),
    "days_in_receivables": Example(
        charges(
            "service_date paid_date",
            (millis_at_day(-1), millis_at_day(89)),
            (millis_at_day(0), millis_at_day(90)),
            (millis_at_day(90), None),
            amount=10,
            paid_amount=5,
        ),
        "receivables, charges_90_days, days_in_receivables",
        [(15, 10, 135)],
        where="month(month_end) = 3",
    ),
    "collection_cohorts": Example(
        charges(
            "paid_date",
            millis_at_day(-40),
            millis_at_day(0, MAR),
            millis_at_day(300),
            None,
            service_date=millis_at_day(30),
            amount=1.0,
            paid_amount=1.0,
        ),
        "months_after, collected_share",
        [(0, 0.25), (1, 0.25), (2, 0.5), (3, 0.5), (4, 0.5), (5, 0.5), (6, 0.5)],
    ),
    "unbilled_encounters": Example(
        visits(
            "encounter_date",
            millis_at_day(334),
            millis_at_day(334),
            millis_at_day(334),
            millis_at_day(335),
        )
        | charges(
            "encounter_id amount hospital_source",
            ("E1", 0.01, "hos_a"),
            ("E2", 0, "hos_a"),
            ("E3", 1, "hos_b"),
        ),
        "encounter_id, days_unbilled",
        [("E2", 31), ("E3", 31)],
    ),
    "charge_entry_lag": Example(
        charges(
            "insert_date",
            millis_at_day(-1),
            millis_at_day(0),
            millis_at_day(1),
            millis_at_day(7),
            millis_at_day(8),
            None,
            service_date=millis_at_day(0),
        ),
        "charge_count, mean_days, median_days, p90_days, late_charges",
        [(4, 4, 1, 8, 1)],
    ),
    "claim_filing_deadlines": Example(
        charges(
            "claim_id",
            "C1",
            "C2",
            "C3",
            "C4",
            "C5",
            "C6",
            service_date=millis_at_day(275),
            amount=1.0,
        )
        | claims(
            "transaction_id source_file",
            *[
                (None, "hospital1.csv"),
                ("mistyped", "hospital1.csv"),
                ("T3", "clearinghouse.csv"),
            ],
            *[("another", "clearinghouse.csv"), ("T5", "hospital2.csv")],
        ),
        "transaction_id, days_left",
        [("T4", 0), ("T5", 0), ("T6", 0)],
    ),
    "credit_balances": Example(
        charges(
            "patient_id amount paid_amount",
            ("even", 5, 5),
            ("over", 5, 5.01),
            ("refund", -9, 0),
            ("void", -9, 2),
        ),
        "patient_id, credit",
        [("over", 0.01), ("void", 2)],
    ),
    "revenue_by_procedure_category": Example(
        charges("procedure_code", 1, 2, None, amount=1.0)
        | table(
            "cpt_codes",
            "extract_date procedure_code_category",
            ((JAN, "Old"), (FEB, "New")),
            cpt_code="00001",
        ),
        "category, line_of_business, transaction_count, code_count, billed",
        [("New", None, 1, 1, 1), ("Unknown", None, 2, 1, 2)],
    ),
    "top_procedures_per_department": Example(
        charges(
            "procedure_code amount",
            *[(code, 1.0) for code in range(2, 8)],
            (9, 1.01),
            (1, 9.0),
            (1, -8.5),
        ),
        "billed_rank, procedure_code",
        [(1, 9), (2, 2), (3, 3), (4, 4), (5, 5)],
    ),
    "procedures_billed_together": Example(
        charges(
            "encounter_id procedure_code",
            *[
                (f"E{n}", int(code))
                for n, codes in enumerate(["123", "1233", "12", "1", "4", "4"])
                for code in codes
            ],
            amount=1.0,
        ),
        "code_a, code_b, visits_both, confidence, lift",
        [(1, 2, 3, 0.75, 1.5)],
    ),
    "approx_frequent_diagnoses": Example(
        charges("icd_code", *["common"] * 397, "edge", "edge", "rare", None),
        "icd_code, estimated_charges, hospital_charges",
        [("common", 397, 400), ("edge", 2, 400)],
    ),
    "claim_status_transitions": Example(
        _APPEALED_CLAIMS,
        "from_status, to_status, move_count, claimed_amount",
        [
            ("denied", "approved", 1, 10),
            ("denied", "other", 1, 10),
            ("new", "denied", 2, 20),
        ],
    ),
    "denial_recovery": Example(
        _APPEALED_CLAIMS,
        "ever_denied, recovered, still_denied, still_open, recovered_amount",
        [(2, 1, 0, 1, 8)],
    ),
    "payor_monthly_denials": Example(
        claims(
            "claim_date claim_status",
            *[
                ("2025-01-01", "Denied"),
                ("2025-01-31", "approved"),
                ("2025-02-01", "Denied"),
                ("2025-04-01", "Denied"),
            ],
        ),
        "month(claim_month), denial_rate, denied_amount, previous_rate",
        [(1, 0.5, 0, None), (2, 1, 0, 0.5), (4, 1, 0, None)],
    ),
    "payor_turnaround": Example(
        claims(
            "claim_id modified_date",
            *[
                ("C1", "2024-12-31"),
                ("C1", "2025-01-31"),
                ("C1", "2025-06-01"),
                ("C2", "2025-02-01"),
            ],
            claim_date="2025-01-01",
            claim_status="Denied",
        ),
        "decided_claims, mean_days, median_days, p90_days, share_within_30",
        [(2, 30.5, 30, 31, 0.5)],
    ),
    "underpaid_claims": Example(
        claims(
            "paid_amount",
            *["37.50", "37.49", "75.01"],
            **dict.fromkeys(("deductible", "coinsurance", "copay"), "0"),
            claim_amount="100",
            claim_status="Approved",
        ),
        "claim_id, payor_rate, expected_amount",
        [("C2", 0.5, 50)],
    ),
    "provider_peer_ranking": Example(
        table(
            "providers",
            "provider_id specialization",
            (("H-A", "x"), ("H-B", " X"), ("H-C", "x"), ("H-D", None)),
        )
        | charges("provider_id", "A", "B", paid_amount=3.0),
        "provider_code, peer_count, peer_mean_paid, peer_rank",
        [("A", 3, 2, 1), ("B", 3, 2, 1), ("C", 3, 2, 3), ("D", 1, 0, 1)],
    ),
    "provider_running_charges": Example(
        charges(
            "service_date amount",
            (millis_at_day(0), 1),
            (millis_at_day(29), 2),
            (millis_at_day(29), 4),
            (millis_at_day(30), -7),
            (millis_at_day(99), 1e17),
        ),
        "transaction_id, running_billed, billed_30_days",
        [("T1", 1, 1), ("T2", 3, 7), ("T3", 7, 7), ("T4", 0, -1), ("T5", 1e17, 1e17)],
    ),
    "patient_history_linked": Example(
        patients("patient_id", "P1", "P2")
        | visits("patient_id", "P1", "P1", "nobody")
        | charges("encounter_id", "E1", "E1")
        | claims("transaction_id", "T2"),
        "patient_id, encounter_id, transaction_id, claim_id",
        [
            ("P1", "E1", "T1", None),
            ("P1", "E1", "T2", "C1"),
            ("P1", "E2", None, None),
            ("P2", None, None, None),
        ],
    ),
    "patient_account_summary": Example(
        patients("patient_id", "P1", "P2")
        | visits("encounter_date", millis_at_day(0), None)
        | charges("icd_code", "b", "B", "b", None, amount=2.0, paid_amount=0.5),
        "encounter_count, last_visit, balance, diagnoses, claim_count",
        [(0, None, 0, [], 0), (2, JAN, 6, ["B", "b"], 0)],
    ),
    "patient_cost_share": Example(
        patients("dob", millis(date(2008, 2, 29)))
        | claims(
            "service_date copay",
            ("2026-02-28", "1"),
            ("2026-03-01", "$1"),
            ("", "2"),
            claim_status="approved",
        ),
        "age_band, patient_owed, patient_share",
        [("0-17", 1, 1), ("18-44", 0, None), ("unknown", 2, 1)],
    ),
    "readmissions_30_day": Example(
        visits(
            "encounter_date",
            millis_at_day(0),
            millis_at_day(0),
            millis_at_day(30),
            millis_at_day(61),
            encounter_type=" INPATIENT",
            department_id=None,
        ),
        "department_id, admissions, readmitted, mean_days_to_return",
        [(None, 4, 2, 30)],
    ),
}

EXAMPLES = QUALITY_EXAMPLES | CHANGE_EXAMPLES | ANALYTICS_EXAMPLES

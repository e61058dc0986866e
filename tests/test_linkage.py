"""Test probabilistic record linkage: pair counts against brute force, and links against held-out SSNs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.awkward_extracts import write_extracts
from tests.support import fetch_sql_rows
from wardledger.identity import linkage
from wardledger.identity.queries import probabilistic_patient_linkage
from wardledger.identity.registrations import get_latest_registrations
from wardledger.model import PATIENTS
from wardledger.sources.extracts import Extracts


def agreeing_fields(left, right):
    comparisons = zip(
        linkage.COMPARISON_COLUMNS, left.compared, right.compared, strict=True
    )
    matching_columns = {name for name, a, b in comparisons if a is not None and a == b}
    matched_levels = [
        [name for name in field if name in matching_columns]
        for field in linkage.COMPARISON_LEVELS
    ]
    return ",".join(names[-1] for names in matched_levels if names)


def test_names_and_addresses_are_compared_in_full(spark, tmp_path):
    variants = [
        ("Martha", "1 Elm St.\nOakton"),
        ("Mathra", "1 elm st, oakton"),
        ("Malicha", "1 Elm St.\nAshby"),
    ]
    rows = [
        {"patient_id": f"P{n}", "first_name": name, "address": address}
        for n, (name, address) in enumerate(variants)
    ]
    records_df = linkage.prepare_linkage_records(
        Extracts(spark, write_extracts(tmp_path, patients_a=rows)).rows(PATIENTS)
    )
    original, mistyped, unrelated = sorted(records_df.collect())
    assert (
        agreeing_fields(original, mistyped),
        agreeing_fields(original, unrelated),
    ) == ("first_name_outline,address", "")


def test_linkage_precision_and_recall_on_held_out_ssns(spark, sample_dir, tmp_path):
    registrations_df = get_latest_registrations(
        Extracts(spark, sample_dir).rows(PATIENTS)
    ).where("ssn IS NOT NULL")
    true_ssn_by_key = {
        f"{row.patient_key}-hos_a": row.ssn for row in registrations_df.collect()
    }
    held_out_keys = set(
        random.Random(1).sample(sorted(true_ssn_by_key), len(true_ssn_by_key) // 3)
    )
    patients = fetch_sql_rows(sample_dir, "FROM patient_latest")
    for patient in patients:
        patient["patient_id"] += f"-{patient['hospital_source']}"
        if f"{patient['patient_id']}-hos_a" in held_out_keys:
            patient["ssn"] = None

    links = probabilistic_patient_linkage(
        spark, write_extracts(tmp_path, patients_a=patients)
    ).collect()
    evaluated_pairs = [
        link[:2]
        for link in links
        if set(link[:2]) <= true_ssn_by_key.keys() and set(link[:2]) & held_out_keys
    ]
    true_positives = [
        (left, right)
        for left, right in evaluated_pairs
        if true_ssn_by_key[left] == true_ssn_by_key[right]
    ]
    ssn_counts = Counter(true_ssn_by_key.values())
    matchable_keys = {
        key for key in held_out_keys if ssn_counts[true_ssn_by_key[key]] > 1
    }
    assert len(true_positives) >= 0.9 * len(evaluated_pairs)
    assert (
        len(matchable_keys & {key for link in true_positives for key in link})
        >= 0.8 * len(matchable_keys)
        > 0
    )

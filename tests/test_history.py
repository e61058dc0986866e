"""Test the SCD Type 2 merge against a sequential Python reference and on stored tables."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward_extracts import EXTRACT_DAYS, write_extracts
from tests.support import CLUSTER_LIKE_CONF, collect_sorted_rows, settings, write_files
from wardledger.functions.dates import run_time_for_day
from wardledger.ingest.journal import get_audit_table
from wardledger.model import CPT_CODES, ENCOUNTERS
from wardledger.operators.frames import create_small_df
from wardledger.operators.history import (
    MergePolicy,
    build_scd2_versions,
    mark_as_current,
    run_winners,
)
from wardledger.silver.from_landing import merge_landed_files
from wardledger.silver.late_extracts import backfill
from wardledger.silver.load import load_silver
from wardledger.silver.queries import silver_record_deletions
from wardledger.silver.stored_feeds import open_extracts
from wardledger.silver.tables import get_or_create_silver_table
from wardledger.sources.extracts import Extracts
from wardledger.storage.partitioning import IDS_PER_PARTITION_SETTING


def make_extracts_df(spark, rows):
    df = create_small_df(
        spark, rows, "key string, inserted_date bigint, tracked int, note int"
    )
    return df.withColumn("inserted_date", F.timestamp_seconds("inserted_date"))


def nulls_first(values):
    return [(value is not None, value) for value in values]


def replay_merges(rows, policy):
    """Merge runs sequentially and return the versions as (key, inserted, tracked, note, expired) tuples."""
    versions, current_by_key = [], {}
    for run_time in sorted({row[1] for row in rows}):
        incoming_by_key = {
            row[0]: row
            for row in sorted(rows, key=nulls_first)
            if row[1] == run_time and row[0] is not None
        }
        for key, incoming_row in incoming_by_key.items():
            if key in current_by_key:
                old_value = current_by_key[key][2]
                new_value = incoming_row[2]
                if old_value == new_value or (
                    not policy.null_safe and None in (old_value, new_value)
                ):
                    continue
                current_by_key.pop(key)[4] = run_time
                if policy.deferred:
                    continue
            current_by_key[key] = [*incoming_row, None]
            versions.append(current_by_key[key])
    return sorted(map(tuple, versions), key=nulls_first)


@pytest.mark.parametrize("deferred", [False, True])
@pytest.mark.parametrize("null_safe", [False, True])
def test_single_pass_merge_matches_sequential_merges(spark, deferred, null_safe):
    choice = random.Random(1).choice
    keys = [None, *["hot"] * 20, *[f"k{number}" for number in range(40)]]
    rows = [
        (choice(keys), choice(range(6)), choice([None, 1, 2]), choice([None, 1, 2]))
        for _ in range(400)
    ]
    policy = MergePolicy(deferred, null_safe)
    scd2_df = build_scd2_versions(
        mark_as_current(run_winners(make_extracts_df(spark, rows), "key")),
        "key",
        ["tracked"],
        policy,
    )
    versions_df = scd2_df.withColumns(
        {name: F.unix_seconds(name) for name in ("inserted_date", "modified_date")}
    )
    assert collect_sorted_rows(versions_df) == [
        (*version, version[4] is None) for version in replay_merges(rows, policy)
    ]


def test_strict_merge_accepts_exact_duplicates_but_rejects_conflicts(spark):
    strict_policy = MergePolicy(reject_conflicts=True)
    rows_with_duplicates = [("a", 1, None, 1), ("a", 1, None, 1), ("a", 2, 5, 1)]
    assert (
        len(
            run_winners(
                make_extracts_df(spark, rows_with_duplicates), "key", strict_policy
            ).collect()
        )
        == 2
    )
    with pytest.raises(Exception, match="differing rows for key a"):
        run_winners(
            make_extracts_df(spark, [*rows_with_duplicates, ("a", 1, 7, 1)]),
            "key",
            strict_policy,
        ).collect()


def visits(*rows):
    return [
        {
            "encounter_id": encounter_id,
            "hospital_source": "hos_a",
            "extract_date": date(2025, month, 1),
            "department_id": department_id,
        }
        for encounter_id, month, department_id in rows
    ]


def test_backfill_reports_corrections_and_is_idempotent(spark, warehouse, tmp_path):
    on_time_rows = visits(
        ("earlier", 1, "A"),
        ("earlier", 3, "B"),
        ("blip", 1, "A"),
        ("blip", 3, "A"),
        ("outranked", 2, "A"),
    )
    late_rows = visits(
        ("earlier", 2, "B"),
        ("blip", 2, "B"),
        ("outranked", 2, "B"),
        (None, 2, "A"),
        (None, 2, "A"),
    )
    on_time_df, late_df = (
        Extracts(spark, write_extracts(tmp_path / name, encounters=rows)).rows(
            ENCOUNTERS
        )
        for name, rows in (("timely", on_time_rows), ("delayed", late_rows))
    )
    corrections_df = backfill(
        load_silver(warehouse, {ENCOUNTERS: on_time_df}),
        ENCOUNTERS,
        late_df,
        on_time_df,
    )
    month_exprs = [
        f"month({name}_date + INTERVAL 1 DAY)"
        for name in ("inserted", "old_modified", "new_modified")
    ]
    assert collect_sorted_rows(
        corrections_df.selectExpr("src_encounter_id", *month_exprs, "correction")
    ) == [
        (None, 2, None, None, "added"),
        ("blip", 1, None, 2, "redated"),
        ("blip", 2, None, 3, "added"),
        ("blip", 3, None, None, "added"),
        ("earlier", 1, 3, 2, "redated"),
        ("earlier", 2, None, None, "added"),
        ("earlier", 3, None, None, "removed"),
        ("outranked", 2, None, None, "revised"),
    ]
    assert backfill(warehouse, ENCOUNTERS, late_df, on_time_df).isEmpty()
    assert collect_sorted_rows(get_audit_table(warehouse).read(), "recordcount") == [
        (5,)
    ]


def test_backfill_of_many_keys_does_not_shuffle_unaffected_versions(
    spark, warehouse, tmp_path, written_plans
):
    keys = [f"E{number:03}" for number in range(300)]
    extract_rows = visits(
        *[(key, 2, "A") for key in keys], *[(key, 1, "B") for key in keys[::3]]
    )
    encounters_df = Extracts(
        spark, write_extracts(tmp_path / "extracts", encounters=extract_rows)
    ).rows(ENCOUNTERS)
    late_df = encounters_df.where("department_id = 'B'")
    on_time_df = encounters_df.where("department_id = 'A'")
    with settings(spark, CLUSTER_LIKE_CONF | {IDS_PER_PARTITION_SETTING: "100"}):
        backfill(
            load_silver(warehouse, {ENCOUNTERS: on_time_df}),
            ENCOUNTERS,
            late_df,
            on_time_df,
        )
    expected = sorted(
        [(key, True) for key in keys] + [(key, False) for key in keys[::3]]
    )
    assert (
        collect_sorted_rows(
            get_or_create_silver_table(warehouse, ENCOUNTERS).read(),
            "src_encounter_id",
            "is_current",
        )
        == expected
    )
    (correction_plan,) = [plan for plan in written_plans if "LeftAnti" in plan]
    assert "Exchange" not in correction_plan.partition("FileScan")[0]


def test_encounter_is_soft_deleted_only_by_full_extract_from_same_hospital(
    spark, tmp_path
):
    hospital_b_row = {
        "encounter_id": "elsewhere",
        "hospital_source": "hos_b",
        "extract_date": date(2025, 1, 1),
    }
    changes = visits(
        *[(key, 1, "A") for key in ("stays", "gone", "back", None)],
        ("back", 3, "A"),
        ("new", 2, "A"),
    )
    data_dir = write_extracts(
        tmp_path,
        encounters=[*changes, hospital_b_row],
        encounter_full_extracts=visits(("stays", 2, "A")),
    )
    assert collect_sorted_rows(
        silver_record_deletions(spark, data_dir),
        "src_encounter_id",
        "is_current",
        "is_deleted",
    ) == [
        (None, True, False),
        ("back", False, True),
        ("back", True, False),
        ("elsewhere", True, False),
        ("gone", False, True),
        ("new", True, False),
        ("stays", True, False),
    ]


def test_stored_cpt_codes_are_read_as_full_snapshots(spark, warehouse, tmp_path):
    first_date, second_date = EXTRACT_DAYS[:2]
    snapshot_rows = [
        (first_date, "1", "Active"),
        (first_date, "2", "Active"),
        (second_date, "1", "Active"),
        (second_date, "2", "Retired"),
    ]
    columns = ["extract_date", "cpt_code", "code_status"]
    data_dir = write_extracts(
        tmp_path / "extracts",
        cpt_codes=[dict(zip(columns, row)) for row in snapshot_rows],
    )
    load_silver(warehouse, Extracts(spark, data_dir).by_entity(CPT_CODES))
    assert (
        collect_sorted_rows(
            open_extracts(spark, warehouse.root).rows(CPT_CODES), *columns
        )
        == snapshot_rows
    )


def test_merges_landed_files_and_reports_action_per_key(warehouse):
    def write_landing_file(*records):
        lines = [
            json.dumps(
                {"PatientID": "P", "EncounterDate": 0, "EncounterType": "Checkup"}
                | record
            )
            for record in records
        ]
        write_files(
            warehouse.root,
            {
                "landing/hospital-b/encounters/new.json": "\n".join(
                    [*lines, '{"cut off']
                )
            },
        )

    write_landing_file(
        {"EncounterID": "same"}, {"EncounterID": "moved"}, {"EncounterID": "absent"}
    )
    merge_landed_files(warehouse, ENCOUNTERS, date(2026, 1, 1))
    write_landing_file(
        {"EncounterID": "same", "PatientID": "untracked change"},
        {"EncounterID": "moved", "DepartmentID": "D2"},
        {"EncounterID": "first"},
        {"EncounterID": None},
    )
    report_df = merge_landed_files(warehouse, ENCOUNTERS, date(2026, 1, 2))

    actions = dict(collect_sorted_rows(report_df, "encounter_id", "merge_action"))
    assert actions == {"first": "new", "moved": "changed", "same": "unchanged"}
    assert collect_sorted_rows(
        get_or_create_silver_table(warehouse, ENCOUNTERS).read(),
        "encounter_key",
        "is_current",
        "is_quarantined",
    ) == [
        (None, True, True),
        ("absent-hos_b", True, False),
        ("first-hos_b", True, False),
        ("moved-hos_b", False, False),
        ("moved-hos_b", True, False),
        ("same-hos_b", True, False),
    ]
    assert collect_sorted_rows(
        warehouse.quarantine("bronze_encounters_hb").read(), "line_text"
    ) == [('{"cut off',)]

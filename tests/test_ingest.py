"""Tests for source-to-landing and landing-to-bronze ingestion. All data is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.awkward_extracts import millis
from tests.support import collect_sorted_rows
from wardledger.functions.dates import run_time_for_day
from wardledger.ingest.text_watermark import extract_since_watermark
from wardledger.operators.frames import create_small_df

FIRST_RUN = date(2026, 1, 2)
SECOND_RUN = date(2026, 1, 4)

SOURCE_TABLES = {
    "departments": [
        {"dept_id": dept_id, "hospital_source": hospital}
        for dept_id, hospital in [
            ("D1", "hos_b"),
            ("DeptID", "hos_b"),
            (None, "hos_b"),
            ("D2", "hos_a"),
        ]
    ],
    "patients_b": [
        {"id": "early", "modified_date": millis(date(2026, 1, 1))},
        {"id": "late", "modified_date": millis(date(2026, 1, 3))},
        {"id": "undated"},
    ],
}


def test_text_watermark_ignores_invalid_dates_and_advances_to_max_date(
    spark, warehouse
):
    date_strings = [
        "2025-12-01",
        " 2025-12-05 ",
        "2025-12-09",
        "0000-00-00",
        "2025-13-01",
        "31/12/2025",
        None,
    ]

    def extract(*extra_dates):
        source_df = create_small_df(
            spark, [(text,) for text in [*date_strings, *extra_dates]], "changed string"
        )
        extracted_df = extract_since_watermark(
            warehouse, "claims", source_df, "changed", date(2025, 12, 1)
        )
        return collect_sorted_rows(extracted_df, "changed", "next_watermark")

    assert extract() == [
        (" 2025-12-05 ", date(2025, 12, 9)),
        ("2025-12-09", date(2025, 12, 9)),
    ]
    assert extract() == []
    assert extract("2025-12-10") == [("2025-12-10", date(2025, 12, 10))]

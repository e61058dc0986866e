"""Tests for CSV, JSON Lines and JDBC sources. The malformed lines and the password are synthetic test data."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta, timezone

import pytest

from tests.awkward_extracts import MILLIS_PER_DAY
from tests.support import (
    largest_partition_share,
    create_embedded_database,
    physical_plan,
    collect_sorted_rows,
    settings,
)
from wardledger.functions.dates import EPOCH
from wardledger.ingest.schema_drift import infer_fields
from wardledger.model import HOSPITAL_A, TRANSACTIONS
from wardledger.operators.frames import create_small_df
from wardledger.sources.database import Database
from wardledger.sources.watermark import Watermark

TYPES = {"dept_id": "string", "npi": "bigint", "amount": "double"}

COLUMN_TYPES = {
    '{"DeptID": "D1", "NPI": 9007199254740993, "Amount": 1.5}': ("D1", 2**53 + 1, 1.5),
    '  {"NPI": 12.0, "Amount": 3, "New": [1]}\r': (None, 12, 3.0),
    '{"NPI": 1e3, "Amount": null, "deptid": "wrong case"}': (None, 1000, None),
    '{"DeptID": {"a":1}}': ('{"a":1}', None, None),
    '{"NPI": "given twice", "NPI": 2}': (None, 2, None),
    '{"NPI": 5, "New": {"a": 1, "a": 2}}': (None, 5, None),
    "{}": (None, None, None),
}
BAD_LINES = [
    '{"NPI": "12"}',
    '{"NPI": 12.5}',
    '{"NPI": 1e-30}',
    '{"NPI": 12.0000000000000000001}',
    '{"NPI": 1e19}',
    '{"NPI": 9223372036854775808}',
    '{"Amount": true}',
    '{"Amount": NaN}',
    '{"Amount": "NaN"}',
    '{"DeptID": "cut off',
    "{} trailing",
    "{}{}",
    "{},{}",
    '{}],"complete":true}',
    "[{}]",
    "null",
    "{'DeptID': 'D1'}",
]


def test_schema_inference_includes_line_with_duplicate_nested_keys(spark):
    line = r'{"Code": 5, "X": {"a": 1, "a": 2}, "Text": "\"5", "Big": 9223372036854775808, "Exp": 1e3, "None": null}'
    lines = create_small_df(
        spark,
        [("landing/hospital-a/patients/x.json", line)],
        "file_path string, line_text string",
    )
    expected = {
        "Code": "bigint",
        "X": "struct",
        "Text": "string",
        "Big": "double",
        "Exp": "double",
        "None": "string",
    }
    assert (
        dict(collect_sorted_rows(infer_fields(lines), "field_name", "inferred_type"))
        == expected
    )


@pytest.fixture(scope="module")
def database(spark):
    """Create a database with ten daily transactions, each duplicated, and two rows without a valid date."""
    url = create_embedded_database(spark)
    timestamps = [datetime(1970, 1, 1) + timedelta(i) for i in range(10)]
    records = [
        (i * MILLIS_PER_DAY, ts.date(), ts, f" {ts.date()}", i)
        for i, ts in enumerate(timestamps)
    ] * 2
    undated = [
        (None, None, None, "0000-00-00", -1),
        (None, None, None, "9999-99-99", -2),
    ]
    schema = "AsMillis bigint, AsDate date, AsTime timestamp_ntz, AsText string, Id int"
    create_small_df(spark, records + undated, schema).write.jdbc(url, TRANSACTIONS.name)
    prefix = "spark.wardledger.database.hospital_a_db"
    with settings(spark, {f"{prefix}.url": url, f"{prefix}.numPartitions": "3"}):
        return Database.from_settings(spark, HOSPITAL_A)


@pytest.mark.parametrize("column", ["as_millis", "as_date", "as_time", "as_text"])
def test_incremental_read_includes_watermark_boundary_only_for_day_precision_columns(
    database, column
):
    first_id = 2 if column in ("as_date", "as_text") else 3
    df = database.read(
        TRANSACTIONS, Watermark(column, datetime(1970, 1, 3, tzinfo=timezone.utc))
    )
    assert collect_sorted_rows(df, "Id") == sorted(
        [(i,) for i in range(first_id, 10)] * 2
    )
    assert df.rdd.getNumPartitions() == 3
    assert "FROM transactions WHERE" in physical_plan(df)


@pytest.mark.parametrize(
    "watermark, bound", [(None, "1900-01-01"), (Watermark("day", EPOCH), "1970-01-01")]
)
def test_date_partition_bounds_exclude_zero_dates(spark, monkeypatch, watermark, bound):
    ddl = 'CREATE TABLE transactions ("Day" DATE)'
    url = create_embedded_database(spark, ddl)
    statements = []
    load = Database._load
    monkeypatch.setattr(
        Database,
        "_load",
        lambda self, sql, *args: statements.append(sql) or load(self, sql, *args),
    )
    Database(spark, {"url": url}).read(TRANSACTIONS, watermark)
    (bounds_query,) = [statement for statement in statements if "MIN(" in statement]
    assert f"""FROM transactions WHERE "Day" >= '{bound}')""" in bounds_query


def test_full_read_is_partitioned_without_dropping_or_duplicating_rows(database):
    df = database.read(TRANSACTIONS)
    assert collect_sorted_rows(df, "Id") == [
        (i,) for i in sorted([-2, -1, *range(10), *range(10)])
    ]
    assert largest_partition_share(df) < 0.4


def test_database_requires_url_and_hides_password_in_repr(spark):
    with pytest.raises(LookupError, match="hospital_a_db.url"):
        Database.from_settings(spark, HOSPITAL_A)
    assert "made-up" not in repr(Database(spark, {"password": "made-up"}))

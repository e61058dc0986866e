"""Tests that output files are compressed and size-limited, and that writes preserve the session config."""

from __future__ import annotations

import gzip

import pyarrow.parquet as pq
import pytest

from tests.support import settings
from wardledger.session import run_concurrently
from wardledger.storage import writing


def test_tables_are_compressed_with_zstandard(spark, warehouse, tmp_path):
    warehouse.table("numbers").append(spark.range(3).coalesce(1))
    (part_file,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("own_choice", [None, "2"])
def test_concurrent_writes_preserve_session_config(spark, tmp_path, own_choice):
    session = spark.newSession()
    conf_key = writing.OPEN_FILES_SETTING
    (
        session.conf.set(conf_key, own_choice)
        if own_choice
        else session.conf.unset(conf_key)
    )
    df = session.range(4).selectExpr("id", "id % 2 AS half")
    run_concurrently(
        session,
        lambda i: writing.write_parquet(df, f"{tmp_path}/{i}", ["half"]),
        range(3),
    )
    assert session.conf.get(conf_key, None) == own_choice

"""Tests that table writes are atomic and scratch storage uses the cluster's configured shared directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, settings
from wardledger.operators.frames import create_small_df
from wardledger.storage import scratch
from wardledger.storage import table as table_module
from wardledger.storage.partitioning import (
    ID_RANGES,
    IDS_PER_PARTITION_SETTING,
    id_range_partition_expr,
)
from wardledger.storage.table import ProgressMarker
from wardledger.streaming.job import without

SCHEMA = "key string, amount bigint"


@pytest.fixture
def table(warehouse):
    return warehouse.table("totals").create(SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, records, SCHEMA).coalesce(1)


def add_up(amounts):
    return amounts.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("key", "string"), ("amount", "bigint")]
    assert table.read().isEmpty()


def test_reading_a_missing_table_fails(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_append_aligns_columns_to_schema_by_name(spark, table):
    assert collect_sorted_rows(
        table.append(spark.sql("SELECT 1 AS amount, 2 AS surplus, 'a' AS key")).read()
    ) == [("a", 1)]
    with pytest.raises(ValueError, match="amount"):
        table.append(spark.sql("SELECT 'a' AS key"))


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.replace(rows(("a", 1))).read()
    table.replace(rows(("b", 2))).create(SCHEMA)
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    assert table.superseded_folders() == [
        str(Path(snapshot_df.inputFiles()[0].removeprefix("file:")).parent)
    ]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("lost"))).alias("key"), "id"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("key", "amount"))
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_write_is_skipped_if_progress_marker_already_reached(table, rows):
    for marker in (
        ProgressMarker("job", 0),
        ProgressMarker("job", 1),
        ProgressMarker("job", 1),
        ProgressMarker("job", 0),
        ProgressMarker("other job", 0),
    ):
        table.append(rows((marker.job, marker.position)), marker)
    assert collect_sorted_rows(table.read()) == [
        ("job", 0),
        ("job", 1),
        ("other job", 0),
    ]


def test_appending_commits_only_if_block_succeeds(table, rows):
    table.append(rows(("old", 1)))
    with pytest.raises(ZeroDivisionError), table.appending(rows(("lost", 2))):
        raise ZeroDivisionError
    with table.appending(rows(("new", 3))) as staged_df:
        assert collect_sorted_rows(staged_df) == [("new", 3)]
        assert collect_sorted_rows(table.read()) == [("old", 1)]
    assert collect_sorted_rows(table.read()) == [("new", 3), ("old", 1)]


def test_commit_from_stale_snapshot_is_rejected(table, rows):
    pending_commit = table.prepare([], rows(("slow", 1)))
    table.append(rows(("fast", 2)))
    with pytest.raises(FileExistsError):
        table.publish(pending_commit)
    assert collect_sorted_rows(table.read()) == [("fast", 2)]


def test_id_range_partitioning_handles_any_id_format(spark, rows):
    expected = {
        None: 0,
        "": 0,
        "T9": 0,
        "T010": 1,
        "H1-PROV25-hos_a": 2,
        "9" * 30: (10**17 - 1) % ID_RANGES,
    }
    with settings(spark, {IDS_PER_PARTITION_SETTING: "10"}):
        assert (
            dict(
                rows(*expected.items())
                .selectExpr("key", id_range_partition_expr(spark, "key"))
                .collect()
            )
            == expected
        )


def test_merge_does_not_read_or_rewrite_unaffected_partitions(warehouse, rows):
    table = warehouse.table("parted").create(
        SCHEMA, partition_by="coalesce(left(key, 1), 'none')"
    )
    table.append(rows(("a1", 1), ("b1", 1), ("b2", 1), (None, 1)))
    (unaffected_file,) = [
        Path(file.removeprefix("file:")) for file in table.read(["a"]).inputFiles()
    ]
    content = unaffected_file.read_bytes()
    unaffected_file.write_bytes(
        b"deliberately corrupted, so that reading it would fail"
    )
    table.merge(rows(("b1", 10), ("c1", 10), (None, 10)), add_up)
    assert collect_sorted_rows(table.lookup(rows(("b2", 0)).select("key"))) == [
        ("b2", 1)
    ]
    unaffected_file.write_bytes(content)
    assert collect_sorted_rows(table.read()) == [
        (None, 11),
        ("a1", 1),
        ("b1", 11),
        ("b2", 1),
        ("c1", 10),
    ]


def test_merge_evaluates_source_once(spark, warehouse):
    call_count = spark.sparkContext.accumulator(0)
    key_udf = F.udf(lambda value: call_count.add(1) or f"k{value}")
    table = warehouse.table("parted").create(SCHEMA, partition_by="key")
    table.merge(
        spark.range(6).select(key_udf("id").alias("key"), F.col("id").alias("amount")),
        add_up,
    )
    assert table.read().count() == len(table.partitions()) == call_count.value == 6


def test_append_compacts_only_small_folders(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "SMALL_FOLDER_BYTES", 2000)
    monkeypatch.setattr(table_module, "FOLDED_AT", 2)
    (large_file,) = (
        table.append(rows(*[(f"k{i}", i) for i in range(1000)])).read().inputFiles()
    )
    for batch_id in range(6):
        table.append(rows(("a", 1)), ProgressMarker("job", batch_id))
    files = table.read().inputFiles()
    assert len(files) == 3 and large_file in files
    assert table.read().count() == 1006 and table.has_reached(ProgressMarker("job", 5))


def test_without_uses_null_safe_equality(rows):
    assert collect_sorted_rows(
        without(rows((None, 1), (None, None), ("a", 1)), rows((None, 1), ("a", None)))
    ) == [
        (None, None),
        ("a", 1),
    ]


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark, warehouse):
    with scratch.materialized(spark.range(3).coalesce(1)) as materialized_df:
        (file,) = materialized_df.inputFiles()
        assert scratch.get_shared_folder(spark).removeprefix("file:") in file
        assert materialized_df.count() == 3
    assert not warehouse.files.exists(file)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark, warehouse):
    checkpointer = scratch.IterationCheckpointer(spark)
    first = checkpointer.materialize(spark.range(3).coalesce(1))
    second = checkpointer.materialize(first.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(second) == [(1,), (2,), (3,)]
    assert not warehouse.files.exists(*first.inputFiles())


def test_local_mode_falls_back_to_sql_warehouse_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/data/sql"}, sparkContext=context
    )
    assert scratch.get_shared_folder(session) == "file:/data/sql/checkpoints"


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))

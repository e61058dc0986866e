"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.crosscheck import with_shared_views
from wardledger.sources.extracts import EXTRACT_SCHEMAS
from wardledger.storage.table import Snapshot, Table
from wardledger.storage.warehouse import Warehouse

# Without these settings, Spark broadcasts the small test inputs or coalesces them into one partition.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


class FaultyWarehouse(Warehouse):
    """A warehouse that injects a failure between writing data and publishing the snapshot when `fails` returns True."""

    def __init__(
        self, spark: SparkSession, root: str, fails: Callable[[Table, Snapshot], bool]
    ) -> None:
        super().__init__(spark, root)
        self.fails = fails

    def table(self, name: str) -> Table:
        return self._faulty(super().table(name))

    def quarantine(self, name: str) -> Table:
        return self._faulty(super().quarantine(name))

    def _faulty(self, table: Table) -> Table:
        def publish(snapshot: Snapshot) -> None:
            if self.fails(table, snapshot):
                raise OSError(f"{table.name} could not be published")
            Table.publish(table, snapshot)

        table.publish = publish
        return table


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement with the extract tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in EXTRACT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(statement))


def fetch_sql_rows(data_dir: str | Path, statement: str) -> list[dict]:
    """Run a statement with the shared cross-check views available and return its rows as dicts."""
    return run_sql(data_dir, with_shared_views(statement)).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, (got, wanted) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert _values_match(got, wanted), (
                name,
                actual.slice(i, 1).to_pylist(),
                expected.slice(i, 1).to_pylist(),
            )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            (
                spark.conf.set(name, original_conf[name])
                if name in original_conf
                else spark.conf.unset(name)
            )


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run `compute` concurrently for the `name` parameter of each selected test that uses the calling fixture.

    A query on a few rows barely saturates one core, so concurrency saves most of the wall-clock time.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    names = dict.fromkeys(
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(compute, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        row.task for row in df.select(F.spark_partition_id().alias("task")).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def create_embedded_database(spark: SparkSession, *statements: str) -> str:
    """Create an in-memory Derby database in the driver JVM (no open port), run `statements` and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)
    return url


def write_files(base_dir: str | Path, files: dict[str, str]) -> None:
    """Write text files under `base_dir` from a mapping of relative path to content."""
    for relative_path, text in files.items():
        path = Path(base_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8", newline="")


def _to_csv_text(rows: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.cast(
        pa.schema(
            (field.name, _normalize_arrow_type(field.type)) for field in table.schema
        )
    )
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _normalize_arrow_type(arrow_type: pa.DataType) -> pa.DataType:
    """Normalize timestamps to timezone-naive UTC to match the SQL results, and make list elements nullable."""
    if pa.types.is_timestamp(arrow_type):
        return pa.timestamp("us")
    return (
        pa.list_(arrow_type.value_type) if pa.types.is_list(arrow_type) else arrow_type
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

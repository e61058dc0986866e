"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wardledger.storage.files import HadoopFileSystem
from wardledger.storage.writing import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Fixed size of each field in Spark's row format, excluding string, binary and array contents.
_SLOT_BYTES = 8


class SizeEstimate(NamedTuple):
    """A row count and the approximate in-memory size in bytes."""

    rows: int
    bytes: int


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Local mode falls back to the SQL warehouse folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder on shared storage that lasts for the lifetime of the application."""
    scratch_root = _get_scratch_root(spark)
    return HadoopFileSystem(spark, scratch_root).session_folder(scratch_root)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to shared storage and read them back.

    This truncates the lineage, pins nondeterministic values across retries, and gives the planner accurate
    size statistics. The files are kept for the lifetime of the application.
    """
    return _write_and_read_back(create_scratch_folder(rows.sparkSession), rows)


def materialize_and_measure(rows: DataFrame) -> tuple[DataFrame, SizeEstimate]:
    """Materialize `rows` and return them with a size estimate collected during the write."""
    observation = Observation()
    row_bytes = sum(
        _estimate_bytes(rows[i], field.dataType) for i, field in enumerate(rows.schema)
    )
    materialized_df = materialize(
        rows.observe(
            observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    return materialized_df, SizeEstimate(
        observation.get["rows"], observation.get["bytes"] or 0
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits."""
    scratch_root = _get_scratch_root(rows.sparkSession)
    with HadoopFileSystem(rows.sparkSession, scratch_root).staging_folder(
        scratch_root
    ) as folder:
        yield _write_and_read_back(folder, rows)


class IterationCheckpointer:
    """Materializes the state of an iterative algorithm, deleting the previous checkpoint after each write."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = _get_scratch_root(spark)
        self._files = HadoopFileSystem(spark, self._parent)
        self._newest: str | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._newest = self._newest, self._files.session_folder(
            self._parent
        )
        materialized_df = _write_and_read_back(self._newest, rows)
        if previous_folder:
            self._files.discard(previous_folder)
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside the block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/wardledger"


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    write_parquet(rows, f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(slot_bytes + F.octet_length(column), slot_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        return F.coalesce(
            F.aggregate(
                column,
                slot_bytes,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            slot_bytes,
        )
    return slot_bytes

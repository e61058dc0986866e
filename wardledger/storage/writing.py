"""Writers for compressed, partitioned output that avoid sorting the rows first."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_OPEN_FILES = 32

TEXT_COMPRESSION_SETTING = "spark.wardledger.landingCompression"
DEFAULT_TEXT_COMPRESSION = "gzip"

# A compressed part file is read by a single task, so cap its size regardless of the table's.
ROWS_PER_TEXT_PART = 250_000

_active_writes: Counter[SparkSession] = Counter()
_lock = Lock()


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new folder. Zstandard compresses IDs and amounts much better than the default Snappy."""
    with _enable_concurrent_writers(rows.sparkSession):
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")


def write_text(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    **options: str | bool,
) -> None:
    """Write compressed part files to a new folder. `file_format` is json or csv."""
    compression = rows.sparkSession.conf.get(
        TEXT_COMPRESSION_SETTING, DEFAULT_TEXT_COMPRESSION
    )
    writer = rows.write.format(file_format).options(
        compression=compression, maxRecordsPerFile=ROWS_PER_TEXT_PART, **options
    )
    with _enable_concurrent_writers(rows.sparkSession):
        writer.partitionBy(*partition_by).save(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per partition, avoiding a sort of its output that could spill.

    Spark only supports this setting at session level. An existing value is respected; a value set here is
    reference-counted and unset when the last concurrent write finishes.
    """
    with _lock:
        if (
            owns_setting := spark in _active_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, DEFAULT_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            if owns_setting:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)

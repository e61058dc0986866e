"""Utilities for running NumPy code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.storage.files import HadoopFileSystem
from wardledger.storage.scratch import create_scratch_folder

SLICE_BYTES = 2**20

_ARCHIVE_NAME = "wardledger-sources.zip"
_ship_lock = threading.Lock()

Batches = Iterator[pa.RecordBatch]


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of the `text` column of `docs` as an Arrow UDF. No other column leaves the JVM."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    ship_library(docs.sparkSession)
    return F.arrow_udf(apply_in_slices, return_type)(docs["text"])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in slices of about `slice_bytes`. Texts are never split, and nulls become empty bytes.

    Per-word arrays are many times larger than the text, so slicing is what bounds a task's memory usage.
    """
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    slice_ids = np.cumsum(pc.binary_length(binary_texts).to_numpy()) // slice_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(binary_texts)]
    ):
        yield binary_texts[start:stop].to_pylist()
        # Arrow's allocator would otherwise retain about 200 MB for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array of the segments between consecutive `offsets`, without copying `data`."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Group `values` into `num_groups` lists, where list i holds the values with group ID i."""
    offsets = sizes_to_offsets(np.bincount(group_ids, minlength=num_groups)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(group_ids, kind="stable"))
    )


def ship_library(spark: SparkSession) -> None:
    """Send the library's sources to the Python workers, once, unless it already runs from a `--py-files` archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_scratch_folder(spark)}/{_ARCHIVE_NAME}"
        HadoopFileSystem(spark, path).create(path, buffer.getvalue())
        sc.addPyFile(path)

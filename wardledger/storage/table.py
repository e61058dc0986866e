"""Parquet tables with atomic, snapshot-based commits.

Plain Parquet has no MERGE, and overwriting a folder briefly exposes an empty table to readers. Instead, Spark
writes every change to new partition folders, and a small versioned JSON snapshot lists the folders that make up
the table. Output of a failed job is never referenced and so never read. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardledger.operators.frames import create_empty_df
from wardledger.storage.files import HadoopFileSystem
from wardledger.storage.scratch import materialized
from wardledger.storage.writing import write_parquet

# An append compacts a partition's latest folders into one if this many consecutive folders are small.
FOLDED_AT = 8
SMALL_FOLDER_BYTES = 64 * 2**20

# Rebalance before writing to more partitions than this, or every task would write a file per partition.
FEW_PARTITIONS = 4

_PARTITION, _ONLY_PARTITION = "partition", "all"


class ProgressMarker(NamedTuple):
    """A job's progress, as an ISO run date or a sequence number.

    It is committed atomically with the data, which makes reruns idempotent.
    """

    job: str
    position: str | int

    @classmethod
    def of_day(cls, job: str, run_date: date) -> ProgressMarker:
        return cls(job, run_date.isoformat())


class Snapshot(NamedTuple):
    """The metadata of one table version. `partition_by` is the SQL expression for a row's partition value."""

    version: int
    schema: dict
    partition_by: str | None
    folders: dict[str, list[str]]
    marks: dict[str, str | int]

    @classmethod
    def empty(
        cls, version: int, schema: StructType, partition_by: str | None = None
    ) -> Snapshot:
        return cls(version, schema.toNullable().jsonValue(), partition_by, {}, {})

    def folders_of(self, partitions: Iterable[str]) -> list[str]:
        return [
            folder
            for partition in partitions
            for folder in self.folders.get(partition, [])
        ]

    def without(self, excluded: Iterable[str]) -> Snapshot:
        excluded = set(excluded)
        remaining = {
            partition: [path for path in paths if path not in excluded]
            for partition, paths in self.folders.items()
        }
        return self._replace(
            folders={
                partition: paths for partition, paths in remaining.items() if paths
            }
        )

    def successor(
        self, new_folders: Iterable[str], *marks: ProgressMarker | None
    ) -> Snapshot:
        folders = {partition: list(paths) for partition, paths in self.folders.items()}
        for folder in new_folders:
            folders.setdefault(folder.rpartition("=")[2], []).append(folder)
        return self._replace(
            version=self.version + 1,
            folders=folders,
            marks=self.marks | dict(filter(None, marks)),
        )


class Table:
    """A versioned Parquet table at `path`. Its schema is declared by `create` or taken from the first write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rsplit("/", 1)[-1]
        self._files = HadoopFileSystem(spark, path)

    def create(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> Table:
        """Create an empty table if none exists. Partition values must be non-null and use only letters, digits and dashes."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self.publish(Snapshot.empty(1, struct_type, partition_by))
        return self

    def exists(self) -> bool:
        return self._has_version(1)

    def marks(self) -> dict[str, str | int]:
        snapshot = self._latest()
        return snapshot.marks if snapshot else {}

    def has_reached(self, mark: ProgressMarker | None) -> bool:
        position = self.marks().get(mark.job) if mark else None
        return position is not None and position >= mark.position

    def last_day(self, job: str) -> date | None:
        """Return the last run date that a daily `job` committed to this table."""
        position = self.marks().get(job)
        return date.fromisoformat(position) if position else None

    def record(self, *marks: ProgressMarker) -> None:
        """Commit progress markers without changing any data."""
        self.publish(self._latest().successor([], *marks))

    def partitions(self) -> list[str]:
        return list(self._latest().folders)

    def partition_of_row(self) -> Column:
        """Return a column expression for each row's partition value."""
        return F.expr(self._latest().partition_by or f"'{_ONLY_PARTITION}'").cast(
            "string"
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows` without scanning the table."""
        partition_by = self._latest().partition_by
        if partition_by is None:
            return [_ONLY_PARTITION]
        return [
            partition
            for (partition,) in rows.select(F.expr(partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` so that they are clustered by table partition."""
        return (
            rows.withColumn(_PARTITION, self.partition_of_row())
            .hint("rebalance", _PARTITION)
            .drop(_PARTITION)
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `partitions`. Later commits don't affect the DataFrame."""
        snapshot = self._latest()
        if snapshot is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(
            snapshot,
            snapshot.folders_of(snapshot.folders if partitions is None else partitions),
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on all of its columns, scanning only the partitions of those keys."""
        return self.read(self.partitions_of(keys_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def replace(self, rows: DataFrame, mark: ProgressMarker | None = None) -> Table:
        """Overwrite all rows."""
        if not self.has_reached(mark):
            base = self._base(rows)._replace(folders={})
            self.publish(base.successor(self._write(base, rows), mark))
        return self

    def recreate(self, rows: DataFrame) -> Table:
        """Overwrite the table's data and schema with those of `rows`."""
        base = Snapshot.empty(self._base(rows).version, rows.schema)
        self.publish(base.successor(self._write(base, rows)))
        return self

    def append(self, rows: DataFrame, mark: ProgressMarker | None = None) -> Table:
        if not self.has_reached(mark):
            base = self._base(rows)
            self.publish(self._extended(base, self._write(base, rows), mark))
        return self

    @contextmanager
    def appending(
        self, rows: DataFrame, mark: ProgressMarker | None = None
    ) -> Iterator[DataFrame]:
        """Stage `rows` and yield the staged data. The append is committed only if the block succeeds."""
        base = self._base(rows)
        new_folders = self._write(base, rows)
        yield self._scan(base, new_folders)
        if not self.has_reached(mark):
            self.publish(self._extended(base, new_folders, mark))

    def adopt(
        self, folder: str, keep_rows: bool, mark: ProgressMarker | None = None
    ) -> None:
        """Move a Parquet folder, if it exists, into the table. Append if `keep_rows` is set; otherwise overwrite."""
        if self.has_reached(mark):
            return
        base, new_folders = self._latest(), []
        if self._files.exists(folder):
            new_folders.append(
                f"data/{uuid.uuid4().hex}/{_PARTITION}={_ONLY_PARTITION}"
            )
            self._files.move(folder, f"{self.path}/{new_folders[0]}")
        self.publish(
            self._extended(
                base if keep_rows else base._replace(folders={}), new_folders, mark
            )
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        mark: ProgressMarker | None = None,
    ) -> Table:
        """Rewrite the affected partitions by applying `merge_fn` to the union of their rows and `changes_df`."""
        if not self.has_reached(mark):
            is_read_twice = (
                self.create(changes_df.schema)._latest().partition_by is not None
            )
            with (
                materialized(changes_df) if is_read_twice else nullcontext(changes_df)
            ) as rows:
                affected_partitions = self.partitions_of(rows)
                self.publish(
                    self.prepare(
                        affected_partitions,
                        merge_fn(self.read(affected_partitions).unionByName(rows)),
                        mark,
                    )
                )
        return self

    def prepare(
        self,
        replaced_partitions: Collection[str],
        rows: DataFrame,
        mark: ProgressMarker | None = None,
        clustered: bool = False,
    ) -> Snapshot:
        """Stage an overwrite of `replaced_partitions` without committing it. Rows in other partitions are appended.

        Set `clustered` if `rows` are already clustered by partition, to skip the shuffle.
        """
        base = self._latest()
        new_folders = self._write(
            base,
            rows,
            to_few_partitions=clustered or len(replaced_partitions) <= FEW_PARTITIONS,
        )
        return self._extended(
            base.without(base.folders_of(replaced_partitions)), new_folders, mark
        )

    def publish(self, snapshot: Snapshot) -> None:
        """Commit `snapshot` as the current version. Fails if the table has changed since it was prepared."""
        self._files.create_text(
            self._snapshot_path(snapshot.version), json.dumps(snapshot._asdict())
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current snapshot doesn't reference, for use by a retention job.

        This includes folders from in-progress writes and folders that readers of older snapshots may still use.
        """
        snapshot = self._latest()
        write_ids = self._files.names(f"{self.path}/data")
        all_folders = {
            folder
            for write_id in write_ids
            for folder in self._partition_folders(f"data/{write_id}")
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(
                all_folders - set(snapshot.folders_of(snapshot.folders))
            )
        ]

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/snapshots/{version:010d}.json"

    def _has_version(self, version: int) -> bool:
        return self._files.exists(self._snapshot_path(version))

    def _latest(self) -> Snapshot | None:
        """Return the latest snapshot. Versions are contiguous, so binary search avoids a large directory listing."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._has_version(n),
        )
        return (
            Snapshot(
                **json.loads(self._files.read_text(self._snapshot_path(latest_version)))
            )
            if latest_version
            else None
        )

    def _base(self, rows: DataFrame) -> Snapshot:
        return self._latest() or Snapshot.empty(0, rows.schema)

    def _scan(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _write(
        self, base: Snapshot, rows: DataFrame, to_few_partitions: bool = False
    ) -> list[str]:
        """Write `rows` to one new folder per partition and return the folders' relative paths."""
        write_folder = f"data/{uuid.uuid4().hex}"
        schema = StructType.fromJson(base.schema)
        if missing := set(schema.names) - set(rows.columns):
            raise ValueError(
                f"the rows for {self.name} lack the columns {sorted(missing)}"
            )
        if base.partition_by is None:
            write_parquet(
                rows.to(schema),
                f"{self.path}/{write_folder}/{_PARTITION}={_ONLY_PARTITION}",
            )
        else:
            output_df = rows.to(schema).withColumn(
                _PARTITION, F.expr(base.partition_by)
            )
            output_df = (
                output_df
                if to_few_partitions
                else output_df.hint("rebalance", _PARTITION)
            )
            write_parquet(output_df, f"{self.path}/{write_folder}", [_PARTITION])
        return self._partition_folders(write_folder)

    def _partition_folders(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in self._files.names(f"{self.path}/{write_folder}")
            if name.startswith(_PARTITION)
        ]

    def _extended(
        self, base: Snapshot, new_folders: list[str], mark: ProgressMarker | None
    ) -> Snapshot:
        """Return `base` with `new_folders` added, compacting the runs of small folders that precede them."""
        small_folders = []
        for folder in new_folders:
            latest_folders = base.folders.get(folder.rpartition("=")[2], [])[
                -FOLDED_AT:
            ]
            if len(latest_folders) == FOLDED_AT and all(
                map(self._is_small, latest_folders)
            ):
                small_folders += latest_folders
        compacted_folders = (
            self._write(base, self._scan(base, small_folders).hint("rebalance"))
            if small_folders
            else []
        )
        return base.without(small_folders).successor(
            compacted_folders + new_folders, mark
        )

    def _is_small(self, folder: str) -> bool:
        return self._files.size(f"{self.path}/{folder}") < SMALL_FOLDER_BYTES

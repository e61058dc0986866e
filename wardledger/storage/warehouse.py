"""The storage layout under the warehouse root folder."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from wardledger.storage.files import HadoopFileSystem
from wardledger.storage.scratch import create_scratch_folder
from wardledger.storage.table import ProgressMarker, Table
from wardledger.storage.writing import write_parquet


class Warehouse:
    """Landing files, tables, quarantined rows, logs, models and stream checkpoints under `root`.

    Without a root, an empty temporary warehouse is created on shared storage for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_folder(spark)
        self.files = HadoopFileSystem(spark, self.root)

    def exists(self) -> bool:
        """Return whether any table has been written to this warehouse."""
        return self.files.exists(self.path("tables"))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path("tables", name))

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected from the table `name`."""
        return Table(self.spark, self.path("quarantine", name))

    def sort_into(
        self,
        name: str,
        rows: DataFrame,
        is_valid: Column,
        keep_rows: bool = False,
        mark: ProgressMarker | None = None,
    ) -> None:
        """Route valid `rows` to the table `name` and invalid ones to its quarantine table in a single pass.

        Both tables must exist and be unpartitioned, and each exposes only the columns in its own schema. Appends
        if `keep_rows` is set; otherwise overwrites both.
        """
        with self.staging_folder() as staging_path:
            write_parquet(
                rows.withColumn("_sound", is_valid), f"{staging_path}/rows", ["_sound"]
            )
            self.quarantine(name).adopt(
                f"{staging_path}/rows/_sound=false", keep_rows, mark
            )
            self.table(name).adopt(f"{staging_path}/rows/_sound=true", keep_rows, mark)

    def staging_folder(self) -> AbstractContextManager[str]:
        """Provide a temporary folder for staging files before they are published. It is deleted when the block exits."""
        return self.files.staging_folder(self.root)

    def table_names(self) -> list[str]:
        return [
            name
            for name in self.files.names(self.path("tables"))
            if self.table(name).exists()
        ]

    def all_tables(self) -> list[Table]:
        """Return all tables, including quarantine tables."""
        quarantine_tables = map(
            self.quarantine, self.files.names(self.path("quarantine"))
        )
        return [
            *map(self.table, self.table_names()),
            *filter(Table.exists, quarantine_tables),
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)

"""Incremental ingestion of new files into bronze tables."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.ingest.csv_feeds import BRONZE_NAMES, CLAIMS_HEADER, label_claims
from wardledger.model import CLAIMS, HOSPITAL, TEXT, TRANSACTIONS, to_ddl
from wardledger.sources.csv_files import csv_pattern, read_csv_files
from wardledger.sources.delivered_files import FILE_PATH, LINE_TEXT, Arrivals
from wardledger.sources.json_lines import IS_GOOD, parse_lines, without_good_text
from wardledger.sources.landing import (
    file_date,
    hospital_code,
    landed_lines,
    live_pattern,
)
from wardledger.storage.scratch import materialized
from wardledger.storage.table import ProgressMarker
from wardledger.storage.warehouse import Warehouse
from wardledger.streaming.job import StreamJob, filter_unseen_rows


class FileStreamJob(StreamJob):
    """Streams the paths of new files. Each micro-batch loads them with the batch readers, so the same rules apply."""

    @abstractmethod
    def pattern(self, folder: str) -> str:
        """Return the glob pattern of the files to ingest."""

    @abstractmethod
    def take_in(self, paths: list[str], mark: ProgressMarker) -> None:
        """Ingest the new files at `paths`."""

    def watch(self, folder: str, **options: str) -> DataFrame:
        return self._arrivals(folder).watch(**options)

    def look_again(self, folder: str) -> None:
        self._arrivals(folder).look_again()

    def apply(self, batch_df: DataFrame, mark: ProgressMarker) -> None:
        self.take_in([row[FILE_PATH] for row in batch_df.collect()], mark)

    def _arrivals(self, folder: str) -> Arrivals:
        return Arrivals(
            self.spark,
            self.pattern(folder),
            self.warehouse.path("checkpoints", f"{self.name}_notes"),
        )


class BronzeClaims(FileStreamJob):
    """Appends rows from new claims files to the bronze table, skipping duplicates."""

    name = BRONZE_NAMES[CLAIMS]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.claims = self.table_by_id(
            self.name, to_ddl(CLAIMS.types | {HOSPITAL: TEXT}), CLAIMS.id
        )

    def pattern(self, folder: str) -> str:
        return csv_pattern(folder)

    def take_in(self, paths: list[str], mark: ProgressMarker) -> None:
        with materialized(
            label_claims(read_csv_files(self.spark, paths, CLAIMS_HEADER)).distinct()
        ) as incoming_df:
            self.claims.append(filter_unseen_rows(self.claims, incoming_df), mark)

    def result(self) -> DataFrame:
        return self.claims.read()


class BronzeTransactions(FileStreamJob):
    """Parses both hospitals' landed transaction files into one typed table and quarantines malformed lines."""

    name = "bronze_transactions"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        lineage_types = {HOSPITAL: TEXT, FILE_PATH: TEXT, "file_date": "date"}
        self.transactions = warehouse.table(self.name).create(
            to_ddl(lineage_types | TRANSACTIONS.types)
        )
        self.bad_lines = warehouse.quarantine(self.name).create(
            to_ddl({FILE_PATH: TEXT, LINE_TEXT: TEXT})
        )

    def pattern(self, folder: str) -> str:
        """Return the glob pattern of the live files under `<folder>/landing`. `folder` is usually the warehouse root."""
        return live_pattern(folder, table=TRANSACTIONS.name)

    def take_in(self, paths: list[str], mark: ProgressMarker) -> None:
        parsed_df = without_good_text(
            parse_lines(landed_lines(self.spark, paths), TRANSACTIONS.types)
        )
        with_lineage_df = parsed_df.withColumns(
            {HOSPITAL: hospital_code(), "file_date": file_date()}
        )
        self.warehouse.sort_into(
            self.name, with_lineage_df, F.col(IS_GOOD), keep_rows=True, mark=mark
        )

    def result(self) -> DataFrame:
        return self.transactions.read()

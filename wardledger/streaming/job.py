"""Shared streaming components: the extract source and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.sources.extracts import EXTRACT_SCHEMAS, Extracts
from wardledger.storage.partitioning import id_range_partition_expr
from wardledger.storage.table import ProgressMarker, Table
from wardledger.storage.warehouse import Warehouse

POLL_INTERVAL_SECONDS = 60


class ExtractStreams(Extracts):
    """Streaming variant of `Extracts` that reads files as they arrive in each table's folder."""

    def __init__(self, spark: SparkSession, folder: str, **options: str) -> None:
        super().__init__(spark, folder)
        self.options = options

    def table(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(EXTRACT_SCHEMAS[name]).options(
            **self.options
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to tables in `warehouse`, which also stores the checkpoint.

    On restart, Spark replays the last unfinished batch with the same batch ID. Every table write uses that
    ID as its progress marker, so writes that were already committed are skipped.
    """

    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def watch(self, folder: str, **options: str) -> DataFrame:
        """Return the job's input stream over the files arriving in `folder`.

        A batch's scan is planned before `apply` runs, so only the projections and filters here are pushed down.
        """

    @abstractmethod
    def apply(self, batch_df: DataFrame, mark: ProgressMarker) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's latest committed output."""

    def table_by_id(self, name: str, schema: str, id_column: str) -> Table:
        """Get or create a table partitioned by ID range, so that a batch reads and rewrites only affected partitions."""
        return self.warehouse.table(name).create(
            schema, id_range_partition_expr(self.spark, id_column)
        )

    def look_again(self, folder: str) -> None:
        """Hook called periodically while the job runs, to check for files that the stream can't detect itself."""

    def start(
        self, folder: str, every: str | None = None, **options: str
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. `every` is the trigger interval, such as '5 minutes'.

        Without an interval, the query processes all available data and stops. `options` are passed to Spark's
        file source, for example `maxBytesPerTrigger`.
        """
        checkpoint_path = self.warehouse.path("checkpoints", self.name)
        has_run = self.warehouse.table(self.name).has_reached(
            ProgressMarker(self.name, 0)
        )
        if has_run and not self.warehouse.files.exists(checkpoint_path):
            raise FileNotFoundError(
                f"without {checkpoint_path}, new batches would be mistaken for finished ones"
            )
        return (
            self.watch(folder, **options)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, ProgressMarker(self.name, batch_id)
                )
            )
            .option("checkpointLocation", checkpoint_path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def run(self, folder: str, every: str | None = None, **options: str) -> None:
        """Start the query and block until it terminates."""
        query = self.start(folder, every, **options)
        while not query.awaitTermination(POLL_INTERVAL_SECONDS):
            self.look_again(folder)

    def drain(self, folder: str, **options: str) -> None:
        """Process all available data, then stop."""
        self.run(folder, None, **options)


def without(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Anti-join `df` against `existing_df` on all columns of `df`, using null-safe equality."""
    join_key = F.struct(*df.columns)
    return df.join(
        existing_df.select(join_key.alias("_known")),
        join_key == F.col("_known"),
        "left_anti",
    )


def filter_unseen_rows(seen_table: Table, df: DataFrame) -> DataFrame:
    """Return the rows of `df` that are not yet in `seen_table`, scanning only the partitions they map to."""
    return without(df, seen_table.read(seen_table.partitions_of(df)))


def deduplicate_across_batches(
    seen_table: Table, df: DataFrame, mark: ProgressMarker
) -> AbstractContextManager[DataFrame]:
    """Yield the distinct rows of `df` that are not yet in `seen_table`, and append them to it if the block succeeds.

    Because the append is committed last, a replayed batch identifies the same rows as new.
    """
    return seen_table.appending(filter_unseen_rows(seen_table, df.distinct()), mark)

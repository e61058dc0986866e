"""JDBC reader for a hospital's relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wardledger.model import Entity, Hospital
from wardledger.sources.fields import find_name
from wardledger.sources.watermark import INITIAL_WATERMARK, TIMESTAMP_TYPES, Watermark

SETTINGS_PREFIX = "spark.wardledger.database"
DEFAULT_CONNECTIONS = 8

_BACKTICK_DIALECTS = ("jdbc:mysql:", "jdbc:mariadb:")
_TIME_TYPES = ("date", *TIMESTAMP_TYPES)
_PARTITION_COLUMN_TYPES = ("int", "bigint", *_TIME_TYPES)


@dataclass(frozen=True)
class Database:
    """A source database. `options` are Spark JDBC options; `numPartitions` limits the connections per table."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, hospital: Hospital) -> Database:
        """Read the URL and credentials from the `spark.wardledger.database.<datasource>.<option>` settings."""
        prefix = f"{SETTINGS_PREFIX}.{hospital.datasource}."
        options = {
            name.removeprefix(prefix): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(prefix)
        }
        if "url" not in options:
            raise LookupError(f"{prefix}url is not set")
        return cls(spark, options)

    def read(self, entity: Entity, watermark: Watermark | None = None) -> DataFrame:
        """Read a full table, or its rows past `watermark`. Predicate pushdown excludes older rows and zero dates.

        The read is range-partitioned across connections on the watermark column, falling back to the table's first
        integer, date or timestamp column. A table with no suitable partition column is read over one connection.
        """
        table_df = self._load(entity.name)
        column_types = dict(table_df.dtypes)
        source = entity.name
        partition_column = next(
            (
                name
                for name, dtype in column_types.items()
                if dtype in _PARTITION_COLUMN_TYPES
            ),
            None,
        )
        if watermark:
            watermark_column = find_name(watermark.column, column_types)
            source = self._past(
                watermark, source, watermark_column, watermark.column_type(table_df)
            )
            partition_column = (
                watermark_column
                if column_types[watermark_column] in _PARTITION_COLUMN_TYPES
                else partition_column
            )
        df = self._load(
            source,
            (
                self._spans(source, partition_column, column_types[partition_column])
                if partition_column
                else None
            ),
        )
        return watermark.new_rows(df) if watermark else df

    def _past(
        self, watermark: Watermark, source: str, column: str, column_type: str
    ) -> str:
        return f"(SELECT * FROM {source} WHERE {watermark.sql_condition(self._quoted(column), column_type)}) changed"

    def _spans(self, source: str, column: str, column_type: str) -> list[str] | None:
        """Build predicates that split the column into equal-width ranges. Every row matches exactly one."""
        quoted_column = self._quoted(column)
        if column_type in _TIME_TYPES:
            source = self._past(
                Watermark(column, INITIAL_WATERMARK), source, column, column_type
            )
        low, high = self._load(
            f"(SELECT MIN({quoted_column}) AS lo, MAX({quoted_column}) AS hi FROM {source}) extremes"
        ).first()
        num_partitions = int(self.options.get("numPartitions", DEFAULT_CONNECTIONS))
        if high is None or high <= low or num_partitions == 1:
            return None
        split_points = sorted(
            {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
        )
        bounds = [
            point if isinstance(point, int) else f"'{point}'" for point in split_points
        ]
        return [
            f"{quoted_column} < {bounds[0]} OR {quoted_column} IS NULL",
            *[
                f"{quoted_column} >= {lower} AND {quoted_column} < {upper}"
                for lower, upper in pairwise(bounds)
            ],
            f"{quoted_column} >= {bounds[-1]}",
        ]

    def _quoted(self, column: str) -> str:
        return (
            f"`{column}`"
            if self.options["url"].startswith(_BACKTICK_DIALECTS)
            else f'"{column}"'
        )

    def _load(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        if options["url"].startswith("jdbc:mysql:"):
            # Columns other than the watermark may hold zero dates too, which MySQL's connector would reject.
            options.setdefault("zeroDateTimeBehavior", "CONVERT_TO_NULL")
        return self.spark.read.jdbc(
            options.pop("url"), source, predicates=predicates, properties=options
        )

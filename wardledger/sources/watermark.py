"""Watermark filtering for incremental extracts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import epoch_millis, text_date
from wardledger.sources.fields import find_name

# The watermark of a table that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=timezone.utc)

DATE_TYPES = ("date", "string")
TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz")


@dataclass(frozen=True)
class Watermark:
    """Selects rows whose `column` is strictly later than the timestamp `after`.

    A date column is too coarse to order rows within a day, so rows on the watermark date are read again.
    """

    column: str
    after: datetime

    @property
    def day(self) -> date:
        return self.after.astimezone(timezone.utc).date()

    def column_type(self, df: DataFrame) -> str:
        column_type = dict(df.dtypes)[find_name(self.column, df.columns)]
        if column_type not in ("bigint", *DATE_TYPES, *TIMESTAMP_TYPES):
            raise TypeError(
                f"{self.column} is of type {column_type} and can't serve as a watermark"
            )
        return column_type

    def new_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows past the watermark, excluding nulls, zero dates and other unparseable strings."""
        name = find_name(self.column, df.columns)
        column_type = self.column_type(df)
        if column_type in DATE_TYPES:
            return df.where(
                (text_date(name) if column_type == "string" else F.col(name))
                >= self.day
            )
        watermark_utc = self.after.astimezone(timezone.utc)
        threshold = (
            epoch_millis(watermark_utc)
            if column_type == "bigint"
            else watermark_utc.isoformat()
        )
        return df.where(F.col(name) > F.lit(threshold).cast(column_type))

    def sql_condition(self, quoted_column: str, column_type: str) -> str:
        """Build a SQL predicate matching all new rows and no zero dates. Timestamp bounds allow for any time zone."""
        if column_type == "bigint":
            return f"{quoted_column} > {epoch_millis(self.after)}"
        if column_type in TIMESTAMP_TYPES:
            return f"{quoted_column} >= '{self.day - timedelta(1)} 00:00:00'"
        # ISO dates sort lexicographically. Unparseable strings that also pass this filter are dropped by `new_rows`.
        date_expr = (
            f"TRIM(CAST({quoted_column} AS CHAR(254)))"
            if column_type == "string"
            else quoted_column
        )
        return f"{date_expr} >= '{self.day}'"

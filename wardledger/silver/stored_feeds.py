"""Adapter that lets reports written for source extracts also run on a warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.functions.dates import utc_day
from wardledger.functions.text import hospital_from_label
from wardledger.model import CLAIMS, CPT_CODES, EXTRACT_DATE, HOSPITAL, Entity
from wardledger.operators.history import EXPIRED, INSERTED
from wardledger.silver.conform import HISTORY_SPECS
from wardledger.silver.tables import get_silver_table_name
from wardledger.sources.extracts import Extracts, get_extract_dates
from wardledger.storage.warehouse import Warehouse


class SilverExtracts(Extracts):
    """Exposes a warehouse's silver tables as extracts, using each version's insert date as its extract date.

    Data dropped by the merges is unavailable: duplicates, lower-ranked rows and changes to untracked columns.
    """

    def table(self, name: str) -> DataFrame:
        return Warehouse(self.spark, self.folder).table(name).read()

    def rows(self, entity: Entity) -> DataFrame:
        silver_df = self.table(get_silver_table_name(entity))
        if entity not in HISTORY_SPECS:
            return silver_df.select(
                F.col(f"src_{entity.id}").alias(entity.id), *entity.attributes, HOSPITAL
            )
        columns = [
            F.col(HISTORY_SPECS[entity].column(name)).alias(name)
            for name in entity.columns
        ]
        silver_df = silver_df.withColumn(EXTRACT_DATE, _to_utc_date(INSERTED))
        if entity is CPT_CODES:
            return _expand_versions_to_editions(silver_df).select(
                *columns, EXTRACT_DATE
            )
        hospital = (
            hospital_from_label(HOSPITAL) if entity is CLAIMS else F.col(HOSPITAL)
        )
        return silver_df.select(*columns, hospital.alias(HOSPITAL), EXTRACT_DATE)

    def audit_logs(self) -> DataFrame:
        return self.table("audit_logs")


def open_extracts(spark: SparkSession, path: str) -> Extracts:
    """Return a reader for `path`, which is either a directory of extracts or a warehouse root."""
    return (SilverExtracts if Warehouse(spark, path).exists() else Extracts)(
        spark, path
    )


def _to_utc_date(timestamp_column: str) -> Column:
    return utc_day(F.unix_millis(timestamp_column))


def _expand_versions_to_editions(versions_df: DataFrame) -> DataFrame:
    """Explode each version into one row per edition until it expires, since every edition is a full snapshot."""

    def is_effective_on(day: Column) -> Column:
        return (day >= F.col(EXTRACT_DATE)) & (
            F.isnull(EXPIRED) | (day < _to_utc_date(EXPIRED))
        )

    edition_dates = F.lit(get_extract_dates(versions_df)).cast("array<date>")
    return versions_df.withColumn(
        EXTRACT_DATE, F.explode(F.filter(edition_dates, is_effective_on))
    )

"""Readers for a directory of source extracts, with one Parquet file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.functions.dates import ntz_to_utc_timestamp
from wardledger.functions.text import hospital_from_file_name
from wardledger.model import (
    CLAIMS,
    CPT_CODES,
    DEPARTMENTS,
    ENCOUNTERS,
    EXTRACT_DATE,
    HOSPITAL,
    HOSPITALS,
    PATIENTS,
    PROVIDERS,
    TRANSACTIONS,
    Entity,
    Hospital,
    to_ddl,
)
from wardledger.operators.frames import union_all
from wardledger.sources.fields import field_name
from wardledger.sources.watermark import Watermark

SOURCE_FILE = "source_file"

_HOSPITAL_FIELD = {HOSPITAL: "string"}
_EXTRACT_DATE_FIELD = {EXTRACT_DATE: "date"}

EXTRACT_SCHEMAS = {
    "departments": to_ddl(DEPARTMENTS.types | _HOSPITAL_FIELD),
    "providers": to_ddl(PROVIDERS.types | _HOSPITAL_FIELD),
    **{
        hospital.patients_table: to_ddl(
            hospital.column_types(PATIENTS) | _EXTRACT_DATE_FIELD
        )
        for hospital in HOSPITALS
    },
    "encounters": to_ddl(ENCOUNTERS.types | _HOSPITAL_FIELD | _EXTRACT_DATE_FIELD),
    "encounter_full_extracts": to_ddl(
        ENCOUNTERS.types | _HOSPITAL_FIELD | _EXTRACT_DATE_FIELD
    ),
    "billing_transactions": to_ddl(
        TRANSACTIONS.types | _HOSPITAL_FIELD | _EXTRACT_DATE_FIELD
    ),
    "claims": to_ddl(CLAIMS.types | _EXTRACT_DATE_FIELD | {SOURCE_FILE: "string"}),
    "cpt_codes": to_ddl(CPT_CODES.types | _EXTRACT_DATE_FIELD),
    "landing_lines": "line_id bigint, file_path string, line_text string",
    "load_config": (
        "db_name string, datasource string, tablename string, loadtype string, watermark_column string, "
        "is_active string, targetpath string"
    ),
    "audit_logs": (
        "datasource string, tablename string, loadtype string, recordcount bigint, "
        "loadtimestamp timestamp_ntz, status string"
    ),
    "run_logs": "event_time string, event_type string, event_message string, event_table string",
}


class Extracts:
    """Reads `<folder>/<table>.parquet`, in its source schema or in the common data model."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table in its source schema."""
        return self.spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def rows(self, entity: Entity) -> DataFrame:
        """Read all extract rows for `entity` with the common column names, tagged with their hospital code."""
        if entity is PATIENTS:
            return union_all(
                standardize_schema(self.table(h.patients_table), h, entity)
                for h in HOSPITALS
            )
        if entity is CLAIMS:
            return tag_claims_with_hospital(self.table("claims"))
        return self.table(
            "billing_transactions" if entity is TRANSACTIONS else entity.name
        )

    def by_entity(self, *entities: Entity) -> dict[Entity, DataFrame]:
        return {entity: self.rows(entity) for entity in entities}

    def audit_logs(self) -> DataFrame:
        """Read the audit table, converting load times to UTC timestamps to match the warehouse schema."""
        return self.table("audit_logs").withColumn(
            "loadtimestamp", ntz_to_utc_timestamp("loadtimestamp")
        )


@dataclass(frozen=True)
class HospitalExtracts:
    """Reads one hospital's extract rows, using the column names of its source database."""

    extracts: Extracts
    hospital: Hospital

    def dated(self, entity: Entity) -> DataFrame:
        """Read all of the hospital's rows with its source field names, including the extract date if present."""
        hospital_df = (
            self.extracts.rows(entity)
            .where(F.col(HOSPITAL) == self.hospital.code)
            .drop(HOSPITAL)
        )
        source_names = self.hospital.column_names(entity)
        return hospital_df.withColumnsRenamed(
            {name: field_name(source_names[name]) for name in entity.columns}
        )

    def read(self, entity: Entity, watermark: Watermark | None = None) -> DataFrame:
        """Read a full table, or its rows past `watermark`."""
        df = self.dated(entity).drop(EXTRACT_DATE)
        return watermark.new_rows(df) if watermark else df


def standardize_schema(df: DataFrame, hospital: Hospital, entity: Entity) -> DataFrame:
    """Rename a hospital's source columns to the common names and add its hospital code."""
    common_names = {
        source_name: name for name, source_name in hospital.column_names(entity).items()
    }
    return df.withColumnsRenamed(common_names).withColumn(
        HOSPITAL, F.lit(hospital.code)
    )


def tag_claims_with_hospital(claims_df: DataFrame) -> DataFrame:
    """Derive each claim's hospital code from its source file name, then drop the file name column."""
    return claims_df.withColumn(HOSPITAL, hospital_from_file_name(SOURCE_FILE)).drop(
        SOURCE_FILE
    )


def get_extract_dates(*dfs: DataFrame) -> list[date]:
    """Return the distinct extract dates in `dfs`, ascending. At most one row per calendar day is collected."""
    dates_df = union_all(df.select(EXTRACT_DATE) for df in dfs).distinct()
    return sorted(row[EXTRACT_DATE] for row in dates_df.collect())


def filter_by_extract_date(
    df: DataFrame, after_date: date | None, end_date: date
) -> DataFrame:
    """Keep rows with `after_date` < extract date <= `end_date`. There is no lower bound if `after_date` is None."""
    df = df.where(F.col(EXTRACT_DATE) <= end_date)
    return df.where(F.col(EXTRACT_DATE) > after_date) if after_date else df

"""Silver table schemas and the transformations that conform source rows to them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import any_null
from wardledger.functions.dates import run_time
from wardledger.functions.text import claims_label, hospital_key, is_header_row
from wardledger.model import (
    CLAIMS,
    CPT_CODES,
    DEPARTMENTS,
    ENCOUNTERS,
    EXTRACT_DATE,
    HOSPITAL,
    PATIENTS,
    PROVIDERS,
    TRANSACTIONS,
    Entity,
    to_ddl,
)
from wardledger.operators.history import EXPIRED, INSERTED, IS_CURRENT

IS_QUARANTINED = "is_quarantined"

LIST_SCHEMAS = {
    DEPARTMENTS: (
        "src_dept_id string, dept_name string, hospital_source string, dept_id string, is_quarantined boolean"
    ),
    PROVIDERS: (
        "npi bigint, specialization string, dept_id string, last_name string, first_name string, "
        "src_provider_id string, hospital_source string, provider_id string, is_quarantined boolean"
    ),
}

# Source audit columns are prefixed to distinguish them from the history table's own timestamps.
_SOURCE_DATE_COLUMNS = ("modified_date", "inserted_date", "insert_date")


@dataclass(frozen=True)
class HistorySpec:
    """SCD Type 2 table definition: its key and the columns excluded from change detection."""

    entity: Entity
    key: str
    untracked: tuple[str, ...] = ()

    @property
    def per_hospital(self) -> bool:
        """Whether the key is scoped to a hospital. False for shared reference data, which is keyed by id alone."""
        return self.key != self.entity.id

    @property
    def tracked(self) -> list[str]:
        return [
            self.column(name)
            for name in [*self.entity.attributes, IS_QUARANTINED]
            if name not in self.untracked
        ]

    @property
    def schema(self) -> str:
        id_columns = (
            [self.key, self.column(self.entity.id), HOSPITAL]
            if self.per_hospital
            else [self.key]
        )
        return to_ddl(
            dict.fromkeys(id_columns, "string")
            | {
                self.column(name): self.entity.types[name]
                for name in self.entity.attributes
            }
            | {
                IS_QUARANTINED: "boolean",
                INSERTED: "timestamp",
                EXPIRED: "timestamp",
                IS_CURRENT: "boolean",
            }
        )

    def column(self, source_name: str) -> str:
        """Map a source column name to its silver column name."""
        is_qualified_id = self.per_hospital and source_name == self.entity.id
        return (
            f"src_{source_name}"
            if is_qualified_id or source_name in _SOURCE_DATE_COLUMNS
            else source_name
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Rename source columns and add the key, the quarantine flag and the extract's run timestamp."""
        entity = self.entity
        if entity is CLAIMS:
            df = df.withColumn(HOSPITAL, claims_label(HOSPITAL))
        new_columns = {
            IS_QUARANTINED: any_null(entity.required),
            INSERTED: run_time(EXTRACT_DATE),
        }
        if self.per_hospital:
            new_columns |= {
                HOSPITAL: F.col(HOSPITAL),
                self.key: hospital_key(entity.id),
            }
        return df.select(*entity.columns, *new_columns.values()).toDF(
            *map(self.column, entity.columns), *new_columns
        )

    def keyless(self, conformed: DataFrame) -> DataFrame:
        """Return null-key rows, which never match and are always inserted. Drop exact duplicates in hospital feeds."""
        null_key_rows = conformed.where(F.isnull(self.key))
        return null_key_rows.distinct() if self.per_hospital else null_key_rows


# Listed in publish order.
HISTORY_SPECS = {
    ENCOUNTERS: HistorySpec(ENCOUNTERS, "encounter_key", untracked=("patient_id",)),
    PATIENTS: HistorySpec(
        PATIENTS,
        "patient_key",
        untracked=("first_name", "middle_name", "last_name", "dob", "gender", "ssn"),
    ),
    TRANSACTIONS: HistorySpec(
        TRANSACTIONS, "transaction_key", untracked=(IS_QUARANTINED,)
    ),
    CLAIMS: HistorySpec(
        CLAIMS, "claim_key", untracked=("modified_date", "insert_date")
    ),
    CPT_CODES: HistorySpec(CPT_CODES, "cpt_code"),
}


def conform_list(df: DataFrame, entity: Entity) -> DataFrame:
    """Drop embedded header rows from a department or provider list, then add the key and quarantine flag.

    Exact duplicates are removed for providers but kept for departments.
    """
    data_rows = df.where(~is_header_row()).select(*entity.columns, HOSPITAL)
    return (data_rows.distinct() if entity is PROVIDERS else data_rows).select(
        F.col(entity.id).alias(f"src_{entity.id}"),
        *entity.attributes,
        HOSPITAL,
        hospital_key(entity.id).alias(entity.id),
        any_null(entity.required).alias(IS_QUARANTINED),
    )

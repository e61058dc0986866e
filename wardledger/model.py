"""The common data model: source hospitals, entity schemas and validation rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

HOSPITAL = "hospital_source"
EXTRACT_DATE = "extract_date"

# Some source tables contain their header as a data row, identified by this dept_id value.
HEADER_DEPT_ID = "DeptID"

# Logical column types. MILLIS is a bigint that holds epoch milliseconds.
TEXT = "string"
INTEGER = "bigint"
AMOUNT = "double"
MILLIS = "millis"


@dataclass(frozen=True, eq=False)
class Entity:
    """The schema and required columns of a record type.

    `columns` are in source order with the ID first. The order matters: deduplication compares rows column by
    column and keeps the maximum. A row with a null in a `required` column is quarantined.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def id(self) -> str:
        return next(iter(self.columns))

    @property
    def key(self) -> list[str]:
        """The composite key of hospital and ID, since IDs are only unique within a hospital."""
        return [HOSPITAL, self.id]

    @property
    def attributes(self) -> list[str]:
        return list(self.columns)[1:]

    @property
    def types(self) -> dict[str, str]:
        """Spark type of every column."""
        return {
            name: INTEGER if dtype == MILLIS else dtype
            for name, dtype in self.columns.items()
        }


@dataclass(frozen=True, eq=False)
class Hospital:
    """A source hospital, with its identifier in each feed and its column name overrides."""

    code: str
    datasource: str
    landing_folder: str
    bronze_suffix: str
    patients_table: str
    claims_file_marker: str
    claims_label: str
    own_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def column_names(self, entity: Entity) -> dict[str, str]:
        """Map each canonical column name of `entity` to this hospital's source column name."""
        overrides = self.own_names.get(entity.name, {})
        return {name: overrides.get(name, name) for name in entity.columns}

    def column_types(self, entity: Entity) -> dict[str, str]:
        """Map this hospital's source column names for `entity` to their Spark types."""
        return {
            source_name: entity.types[name]
            for name, source_name in self.column_names(entity).items()
        }


HOSPITAL_A = Hospital(
    code="hos_a",
    datasource="hospital_a_db",
    landing_folder="hospital-a",
    bronze_suffix="ha",
    patients_table="patients_a",
    claims_file_marker="hospital1",
    claims_label="Hospital-A",
)
HOSPITAL_B = Hospital(
    code="hos_b",
    datasource="hospital_b_db",
    landing_folder="hospital-b",
    bronze_suffix="hb",
    patients_table="patients_b",
    claims_file_marker="hospital2",
    claims_label="Hospital-B",
    own_names={
        "patients": {
            "patient_id": "id",
            "first_name": "f_name",
            "middle_name": "m_name",
            "last_name": "l_name",
        }
    },
)
HOSPITALS = (HOSPITAL_A, HOSPITAL_B)

DEPARTMENTS = Entity(
    "departments",
    {"dept_id": TEXT, "dept_name": TEXT},
    required=("dept_id", "dept_name"),
)

PROVIDERS = Entity(
    "providers",
    {
        "provider_id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "specialization": TEXT,
        "dept_id": TEXT,
        "npi": INTEGER,
    },
    required=("provider_id", "dept_id"),
)

PATIENTS = Entity(
    "patients",
    {
        "patient_id": TEXT,
        "modified_date": MILLIS,
        "first_name": TEXT,
        "middle_name": TEXT,
        "last_name": TEXT,
        "dob": MILLIS,
        "gender": TEXT,
        "ssn": TEXT,
        "phone_number": TEXT,
        "address": TEXT,
    },
    required=("patient_id", "first_name", "last_name", "ssn", "dob"),
)

ENCOUNTERS = Entity(
    "encounters",
    {
        "encounter_id": TEXT,
        "modified_date": MILLIS,
        "patient_id": TEXT,
        "provider_id": TEXT,
        "department_id": TEXT,
        "encounter_date": MILLIS,
        "encounter_type": TEXT,
        "procedure_code": INTEGER,
        "inserted_date": MILLIS,
    },
    required=("encounter_id", "encounter_date", "encounter_type", "patient_id"),
)

TRANSACTIONS = Entity(
    "transactions",
    {
        "transaction_id": TEXT,
        "modified_date": MILLIS,
        "encounter_id": TEXT,
        "patient_id": TEXT,
        "provider_id": TEXT,
        "dept_id": TEXT,
        "claim_id": TEXT,
        "payor_id": TEXT,
        "visit_date": MILLIS,
        "service_date": MILLIS,
        "paid_date": MILLIS,
        "visit_type": TEXT,
        "amount": AMOUNT,
        "amount_type": TEXT,
        "paid_amount": AMOUNT,
        "procedure_code": INTEGER,
        "icd_code": TEXT,
        "line_of_business": TEXT,
        "medicaid_id": TEXT,
        "medicare_id": TEXT,
        "insert_date": MILLIS,
    },
    required=(
        "transaction_id",
        "dept_id",
        "encounter_id",
        "patient_id",
        "provider_id",
        "payor_id",
        "amount_type",
        "amount",
        "procedure_code",
        "paid_amount",
    ),
)

# Claims and procedure codes arrive as CSV, so their dates and amounts are also strings.
CLAIMS = Entity(
    "claims",
    {
        "claim_id": TEXT,
        "modified_date": TEXT,
        "transaction_id": TEXT,
        "patient_id": TEXT,
        "encounter_id": TEXT,
        "provider_id": TEXT,
        "dept_id": TEXT,
        "service_date": TEXT,
        "claim_date": TEXT,
        "payor_id": TEXT,
        "claim_amount": TEXT,
        "paid_amount": TEXT,
        "claim_status": TEXT,
        "payor_type": TEXT,
        "deductible": TEXT,
        "coinsurance": TEXT,
        "copay": TEXT,
        "insert_date": TEXT,
    },
    required=(
        "claim_id",
        "transaction_id",
        "patient_id",
        "encounter_id",
        "provider_id",
        "dept_id",
        "claim_date",
        "payor_id",
        "claim_amount",
    ),
)

CPT_CODES = Entity(
    "cpt_codes",
    {
        "cpt_code": TEXT,
        "procedure_code_category": TEXT,
        "procedure_code_descriptions": TEXT,
        "code_status": TEXT,
    },
    required=("cpt_code", "code_status"),
)

# Reference lists arrive as undated full snapshots; the other entities arrive as dated extracts.
LIST_ENTITIES = (DEPARTMENTS, PROVIDERS)
DATABASE_ENTITIES = (*LIST_ENTITIES, PATIENTS, ENCOUNTERS, TRANSACTIONS)
CSV_ENTITIES = (CLAIMS, CPT_CODES)
ENTITIES = (*DATABASE_ENTITIES, *CSV_ENTITIES)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {spark_type}" for name, spark_type in column_types.items()
    )

"""Referential integrity checks for ids and codes across feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import utc_day
from wardledger.functions.money import total
from wardledger.functions.text import cpt_code, folded, is_header_row, provider_code
from wardledger.model import (
    CLAIMS,
    CPT_CODES,
    DATABASE_ENTITIES,
    DEPARTMENTS,
    ENCOUNTERS,
    EXTRACT_DATE,
    HOSPITAL,
    HOSPITAL_A,
    HOSPITAL_B,
    LIST_ENTITIES,
    PATIENTS,
    PROVIDERS,
    TRANSACTIONS,
    Entity,
)
from wardledger.operators.frames import union_all
from wardledger.operators.skew import adaptive_lookup_join
from wardledger.operators.versions import get_max_per_key, get_latest_records
from wardledger.sources.extracts import get_extract_dates

# The foreign keys to check, as {child entity: {column: parent entity}}.
FOREIGN_KEYS = {
    ENCOUNTERS: {
        "patient_id": PATIENTS,
        "provider_id": PROVIDERS,
        "department_id": DEPARTMENTS,
    },
    TRANSACTIONS: {
        "encounter_id": ENCOUNTERS,
        "patient_id": PATIENTS,
        "provider_id": PROVIDERS,
        "dept_id": DEPARTMENTS,
    },
    CLAIMS: {
        "transaction_id": TRANSACTIONS,
        "encounter_id": ENCOUNTERS,
        "patient_id": PATIENTS,
    },
}


def find_orphan_records(entity_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per record and foreign key whose parent is missing from all of that hospital's extracts."""
    join_key = ["id", HOSPITAL, "target"]
    parent_ids = union_all(
        _ids(entity_dfs[entity], entity).withColumns(
            {"target": F.lit(entity.name), "is_known": F.lit(True)}
        )
        for entity in DATABASE_ENTITIES
    )
    # Unmatched ids are rare, and an aggregation finds them without sorting or shuffling full records.
    referenced_ids = [
        _unpivot_foreign_keys(entity_dfs[entity], entity).select(*join_key)
        for entity in FOREIGN_KEYS
    ]
    all_ids = (
        union_all([parent_ids, *referenced_ids])
        .groupBy(*join_key)
        .agg(F.max("is_known").alias("is_known"))
    )
    latest_references = union_all(
        _unpivot_foreign_keys(
            get_latest_records(entity_dfs[entity], entity, *columns), entity
        )
        for entity, columns in FOREIGN_KEYS.items()
    )
    return adaptive_lookup_join(
        latest_references, all_ids.where(F.isnull("is_known")), join_key, "left_semi"
    ).select(
        "entity", HOSPITAL, "record_id", "column_name", F.col("id").alias("missing_id")
    )


def count_id_collisions(df: DataFrame, entity: Entity) -> DataFrame:
    """Return a single row counting the entity's ids used by both hospitals and the rows affected."""
    in_a = F.col("rows_a") > 0
    in_b = F.col("rows_b") > 0
    return (
        _ids(df, entity)
        .groupBy("id")
        .agg(
            F.count_if(F.col(HOSPITAL) == HOSPITAL_A.code).alias("rows_a"),
            F.count_if(F.col(HOSPITAL) == HOSPITAL_B.code).alias("rows_b"),
        )
        .agg(
            F.lit(entity.name).alias("entity"),
            F.count_if(in_a).alias("ids_a"),
            F.count_if(in_b).alias("ids_b"),
            F.count_if(in_a & in_b).alias("shared_ids"),
            total(F.when(in_a & in_b, F.col("rows_a") + F.col("rows_b"))).alias(
                "affected_rows"
            ),
        )
    )


def find_invalid_codes(transactions: DataFrame, cpt_codes: DataFrame) -> DataFrame:
    """Find charges whose procedure code was unknown or retired in the CPT edition effective on the service date.

    Services that predate the first edition are validated against that edition.
    """
    editions = get_extract_dates(cpt_codes)
    effective_edition = F.coalesce(
        *[
            F.when(utc_day("service_date") >= edition, edition)
            for edition in reversed(editions)
        ],
        F.lit(min(editions, default=None)).cast("date"),
    )
    code_statuses = get_max_per_key(
        cpt_codes, [CPT_CODES.id, EXTRACT_DATE], CPT_CODES.attributes
    ).select(
        CPT_CODES.id,
        F.col(EXTRACT_DATE).alias("edition_date"),
        folded("code_status").eqNullSafe("retired").alias("retired"),
    )
    reason = F.when(F.isnull("retired"), "unknown").when(F.col("retired"), "retired")
    charges = (
        get_latest_records(
            transactions, TRANSACTIONS, "service_date", "amount", "procedure_code"
        )
        .where(all_not_null("service_date", "procedure_code"))
        .withColumns(
            {
                CPT_CODES.id: cpt_code("procedure_code"),
                "edition_date": effective_edition,
            }
        )
    )
    return (
        adaptive_lookup_join(
            charges, code_statuses, [CPT_CODES.id, "edition_date"], "left"
        )
        .select(
            *TRANSACTIONS.key,
            CPT_CODES.id,
            "edition_date",
            reason.alias("reason"),
            "amount",
        )
        .where(F.isnotnull("reason"))
    )


def _unpivot_foreign_keys(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per record and non-null foreign key, with its value in `id` and parent entity in `target`."""
    foreign_key_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(parent.name).alias("target"),
            F.col(name).alias("id"),
        )
        for name, parent in FOREIGN_KEYS[entity].items()
    ]
    id_columns = [
        F.lit(entity.name).alias("entity"),
        HOSPITAL,
        F.col(entity.id).alias("record_id"),
    ]
    return df.select(*id_columns, F.inline(F.array(*foreign_key_structs))).where(
        all_not_null(HOSPITAL, "id")
    )


def _ids(df: DataFrame, entity: Entity) -> DataFrame:
    """Select each row's hospital and `id`, normalising the id to the format used by referencing tables."""
    if entity in LIST_ENTITIES:
        df = df.where(~is_header_row())
    record_id = provider_code(entity.id) if entity is PROVIDERS else F.col(entity.id)
    return df.select(HOSPITAL, record_id.alias("id")).where(
        all_not_null(HOSPITAL, "id")
    )

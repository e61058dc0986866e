"""Repair quarantined charges by backfilling foreign keys from claims and encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import (
    all_not_null,
    any_null,
    alias_columns,
    concat_matching_names,
)
from wardledger.model import CLAIMS, ENCOUNTERS, EXTRACT_DATE, TRANSACTIONS
from wardledger.operators.skew import lookup_join
from wardledger.operators.versions import get_max_per_key, get_latest_records
from wardledger.storage.warehouse import Warehouse

RELEASED_CHARGES = "released_charges"

# Foreign keys that appear on both a charge and its claims.
REFERENCE_COLUMNS = ("encounter_id", "patient_id", "provider_id", "dept_id", "payor_id")


def repair_charges(
    transactions: DataFrame, claims: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Backfill charges whose latest record lacks a required value, listing repaired and still-missing columns.

    A null foreign key is filled from the charge's claims if they have exactly one distinct non-null value. If
    `patient_id` is still null, it falls back to the encounter's. Non-null values are never overwritten.
    """
    key = TRANSACTIONS.key
    required = TRANSACTIONS.required
    latest = get_max_per_key(
        transactions.where(all_not_null(*key)),
        key,
        [EXTRACT_DATE, *TRANSACTIONS.attributes],
    )
    unambiguous_values = {
        name: F.when(F.min(name) == F.max(name), F.min(name))
        for name in REFERENCE_COLUMNS
    }
    claim_references = (
        get_latest_records(claims, CLAIMS, "transaction_id", *REFERENCE_COLUMNS)
        .groupBy(*key)
        .agg(F.struct(*alias_columns(unambiguous_values)).alias("claimed"))
    )
    filled_from_claims = (
        latest.where(any_null(required))
        .withColumn("delivered", F.struct(*REFERENCE_COLUMNS))
        .join(claim_references, key, "left")
        .withColumns(
            {name: F.coalesce(name, f"claimed.{name}") for name in REFERENCE_COLUMNS}
        )
    )
    patient_lookup = get_latest_records(
        encounters, ENCOUNTERS, "patient_id"
    ).withColumnRenamed("patient_id", "visitor")
    is_repaired = {
        name: F.isnull(f"delivered.{name}") & F.isnotnull(name)
        for name in REFERENCE_COLUMNS
    }
    return (
        lookup_join(filled_from_claims, patient_lookup, ENCOUNTERS.key, "left")
        .withColumn("patient_id", F.coalesce("patient_id", "visitor"))
        .select(
            *latest.columns,
            concat_matching_names(is_repaired).alias("repaired_columns"),
            concat_matching_names({name: F.isnull(name) for name in required}).alias(
                "missing_columns"
            ),
            all_not_null(*required).alias("is_released"),
        )
    )


def store_repairs(warehouse: Warehouse, repairs: DataFrame) -> DataFrame:
    """Overwrite the released charges table, routing incomplete charges to its quarantine. Return the union of both."""
    tables = [
        get_table(RELEASED_CHARGES).create(repairs.schema)
        for get_table in (warehouse.table, warehouse.quarantine)
    ]
    warehouse.sort_into(RELEASED_CHARGES, repairs, F.col("is_released"))
    return tables[0].read().unionByName(tables[1].read())

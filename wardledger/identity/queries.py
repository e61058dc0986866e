"""Patient matching queries that run on a folder of extracts or on a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.identity import linkage, rules
from wardledger.model import PATIENTS
from wardledger.silver.stored_feeds import open_extracts
from wardledger.storage.warehouse import Warehouse


def cross_hospital_patient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients registered at both hospitals, using fuzzy name matching to tolerate typos."""
    return rules.find_fuzzy_name_matches(open_extracts(spark, data_dir).rows(PATIENTS))


def master_patient_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save and return the index that maps all of a person's registrations to one master key."""
    index = rules.build_master_index(open_extracts(spark, data_dir).rows(PATIENTS))
    return Warehouse(spark, root).table("master_patient_index").replace(index).read()


def probabilistic_patient_linkage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit and save the linkage model, then return likely matches, including those the deterministic rules miss."""
    records = linkage.prepare_linkage_records(
        open_extracts(spark, data_dir).rows(PATIENTS)
    )
    model_table = (
        Warehouse(spark, root)
        .table("linkage_model")
        .replace(linkage.fit_linkage_model(records))
    )
    return linkage.predict_links(records, model_table.read())

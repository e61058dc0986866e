"""Deterministic, rule-based matching of registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null
from wardledger.identity.registrations import SSN_DIGITS, get_latest_registrations
from wardledger.model import HOSPITAL, HOSPITAL_A, HOSPITAL_B, Hospital
from wardledger.operators.components import connected_components
from wardledger.operators.edit_distance import edit_distance_join
from wardledger.operators.skew import lookup_join, adaptive_lookup_join
from wardledger.storage.scratch import materialize


def find_fuzzy_name_matches(patients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return cross-hospital patient pairs with the same date of birth and names within `max_edits` edits."""
    registrations = materialize(
        get_latest_registrations(patients)
        .select(
            HOSPITAL,
            "patient_id",
            "birth_day",
            F.concat("first_name", F.lit(" "), "last_name").alias("name"),
            F.when(F.length("ssn_digits") == SSN_DIGITS, F.col("ssn_digits")).alias(
                "ssn"
            ),
        )
        .where(all_not_null("birth_day", "name"))
    )

    def filter_by_hospital(hospital: Hospital) -> DataFrame:
        return registrations.where(F.col(HOSPITAL) == hospital.code).drop(HOSPITAL)

    name_matches = edit_distance_join(
        filter_by_hospital(HOSPITAL_A),
        filter_by_hospital(HOSPITAL_B),
        ["birth_day"],
        "name",
        max_edits,
    )
    patients_a = filter_by_hospital(HOSPITAL_A).toDF(
        "patient_id_a", "birth_day", "left_text", "ssn_a"
    )
    patients_b = filter_by_hospital(HOSPITAL_B).toDF(
        "patient_id_b", "birth_day", "right_text", "ssn_b"
    )
    pairs = lookup_join(
        patients_b,
        adaptive_lookup_join(patients_a, name_matches, ["birth_day", "left_text"]),
        ["birth_day", "right_text"],
    )
    return pairs.select(
        "patient_id_a",
        "patient_id_b",
        F.col("distance").alias("name_distance"),
        F.coalesce(F.col("ssn_a") == F.col("ssn_b"), F.lit(False)).alias("same_ssn"),
    )


def build_master_index(patients: DataFrame) -> DataFrame:
    """Map each registration to a master key, the smallest key among that person's registrations.

    Registrations are linked transitively by a shared SSN, or by a shared phone and date of birth.
    """
    phone_dob_key = F.concat("phone", F.lit("@"), F.col("birth_day").cast("string"))
    registrations = materialize(
        get_latest_registrations(patients).select(
            "patient_key", HOSPITAL, F.array("ssn", phone_dob_key).alias("tokens")
        )
    )
    # Link registrations that share a token to their smallest key (the anchor): one link each, not one per pair.
    # Only registrations whose two tokens have different anchors contribute edges to the graph.
    patient_tokens = registrations.select(
        "patient_key", F.explode(F.array_compact("tokens")).alias("token")
    )
    anchors = (
        patient_tokens.groupBy("token")
        .agg(F.min("patient_key").alias("anchor"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    patient_anchors = materialize(
        lookup_join(patient_tokens, anchors, ["token"])
        .groupBy("patient_key")
        .agg(F.min("anchor").alias("node"), F.max("anchor").alias("other_anchor"))
    )
    patient_components = lookup_join(
        patient_anchors,
        connected_components(patient_anchors.select("node", "other_anchor")),
        ["node"],
        "left",
    )
    cluster_members = materialize(
        registrations.join(patient_components, "patient_key", "left").select(
            "patient_key",
            HOSPITAL,
            F.coalesce("component", "node", "patient_key").alias("person"),
        )
    )
    clusters = cluster_members.groupBy("person").agg(
        F.min("patient_key").alias("master_key"),
        F.count("*").alias("registration_count"),
        F.count_distinct(HOSPITAL).alias("hospital_count"),
    )
    return lookup_join(cluster_members.drop(HOSPITAL), clusters, ["person"]).drop(
        "person"
    )

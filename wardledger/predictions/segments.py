"""Patient segmentation by visit count, billed amount and outstanding balance."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.analytics.revenue import billed_and_paid_aggs
from wardledger.functions.money import as_doubles
from wardledger.model import PATIENTS, TRANSACTIONS
from wardledger.operators.versions import get_latest_records
from wardledger.predictions.fitting import fit_to_tolerance
from wardledger.predictions.saved_models import save_model
from wardledger.storage.scratch import materialize
from wardledger.storage.warehouse import Warehouse

SEGMENT_MODEL = "patient_segments"

_MEASURES = ("visit_count", "billed", "balance")


def segment_patients(
    warehouse: Warehouse, transactions: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster patients with k-means on standardised, log-transformed features and save the fitted pipeline.

    The log transform keeps a few very large accounts from taking up most of the clusters.
    """
    accounts = materialize(
        get_latest_records(
            transactions,
            TRANSACTIONS,
            "encounter_id",
            "patient_id",
            "amount",
            "paid_amount",
        )
        .where(F.isnotnull("patient_id"))
        .groupBy(*PATIENTS.key)
        .agg(
            F.count_distinct("encounter_id").alias("visit_count"),
            *billed_and_paid_aggs(),
        )
        .withColumn("balance", F.col("billed") - F.col("paid"))
        .select(*PATIENTS.key, "visit_count", *as_doubles("billed", "balance"))
    )
    if accounts.isEmpty():
        return accounts.withColumn("segment", F.lit(0))
    log_features = F.array(*[F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES])
    training_data = accounts.withColumn("logarithms", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="point", withMean=True),
        KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            tol=0.005,
        ),
    ]
    model = fit_to_tolerance(
        warehouse, SEGMENT_MODEL, Pipeline(stages=stages), training_data
    )
    save_model(warehouse, SEGMENT_MODEL, model)
    return model.transform(training_data).select(*accounts.columns, "segment")

"""Fit a model to convergence."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame

from wardledger.ingest.journal import ERROR, RunLog
from wardledger.storage.warehouse import Warehouse

# Training normally stops at the convergence tolerance. This limit only guards against non-convergence.
MAX_ITERATIONS = 1000


def fit_to_tolerance(
    warehouse: Warehouse, name: str, pipeline: Pipeline, train_df: DataFrame
) -> PipelineModel:
    """Fit a pipeline whose last stage is iterative, writing an error to the run log if it doesn't converge."""
    pipeline.getStages()[-1].setMaxIter(MAX_ITERATIONS)
    model = pipeline.fit(train_df)
    fitted = model.stages[-1]
    iterations = (
        fitted.summary.numIter
        if isinstance(fitted, KMeansModel)
        else fitted.summary.totalIterations
    )
    if iterations >= MAX_ITERATIONS:
        with RunLog(warehouse) as log:
            log.add(
                ERROR,
                f"The model {name} didn't converge within {iterations} iterations",
            )
    return model

"""Predict claim outcomes from features known at filing time.

Both models train on claims filed before a cut-off date and score claims filed on or after it, which also
serve as the holdout set. Categorical features are hashed, so model size doesn't grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.claims import APPROVED, DECIDED_STATUSES, DENIED
from wardledger.functions.money import as_doubles, or_zero, safe_divide
from wardledger.model import CLAIMS, HOSPITAL
from wardledger.operators.frames import create_small_df, union_all
from wardledger.operators.versions import get_latest_claims
from wardledger.predictions.fitting import fit_to_tolerance
from wardledger.predictions.saved_models import load_model, save_model
from wardledger.storage.scratch import materialize
from wardledger.storage.warehouse import Warehouse

DENIAL_MODEL = "claim_denial"
PAYMENT_MODEL = "expected_payment"

DENIAL_FEATURES = (
    "payor_id",
    "dept_id",
    HOSPITAL,
    "log_amount",
    "filed_late",
    "filed_very_late",
)
PAYMENT_FEATURES = ("payor_id", "smallness")

NUM_HASHED_FEATURES = 1 << 14
TOLERANCE = 1e-4

# L2 (ridge) regularization strength, expressed as an equivalent number of training rows.
PRIOR_ROWS = 4.0


def predict_denials(
    warehouse: Warehouse, claims: DataFrame, cut_off: date
) -> DataFrame:
    """Fit and save a logistic regression, and predict the denial probability of claims filed on or after `cut_off`.

    Evaluation metrics for the decided holdout claims are written to the `claim_denial_quality` table.
    """
    status = F.col("claim_status")
    filings = _filings(claims).withColumn(
        "was_denied", F.when(status.isin(*DECIDED_STATUSES), status == DENIED)
    )
    train_df = filings.where(
        (F.col("claim_date") < cut_off) & F.isnotnull("was_denied")
    ).withColumns({"label": F.col("was_denied").cast("double"), "weight": F.lit(1.0)})
    _fit_and_save(
        warehouse, DENIAL_MODEL, LogisticRegression, DENIAL_FEATURES, train_df
    )
    scores = (
        load_model(warehouse, DENIAL_MODEL)
        .transform(filings.where(F.col("claim_date") >= cut_off))
        .select(
            *CLAIMS.key,
            "was_denied",
            vector_to_array(F.col("probability"))[1].alias("denial_probability"),
        )
    )
    saved_scores = warehouse.table(f"{DENIAL_MODEL}_scores").replace(scores).read()
    baseline_rate = train_df.agg(F.avg("label")).scalar()
    warehouse.table(f"{DENIAL_MODEL}_quality").replace(
        evaluate_denial_model(saved_scores, baseline_rate)
    )
    return saved_scores


def predict_payments(
    warehouse: Warehouse, claims: DataFrame, cut_off: date
) -> DataFrame:
    """Fit and save a model of the paid ratio, and predict the payment for claims filed on or after `cut_off`.

    The mean absolute errors of the model and of a constant-rate baseline on the approved holdout claims are
    written to the `expected_payment_quality` table.
    """
    claimed = F.col("claim_amount")
    paid = F.col("paid_amount")
    actual = F.col("actual_paid")
    filings = (
        _filings(claims)
        .where(claimed > 0)
        .withColumn(
            "actual_paid",
            F.when((F.col("claim_status") == APPROVED) & (paid >= 0), paid),
        )
    )
    # Weight large claims higher: they matter more, and fixed copays distort their paid ratio less.
    train_df = filings.where(
        (F.col("claim_date") < cut_off) & actual.isNotNull()
    ).withColumns(
        {
            "label": _clamp(actual / claimed, 0.0, 1.0),
            "weight": _clamp(claimed / 10, 1.0, 300.0),
        }
    )
    _fit_and_save(
        warehouse, PAYMENT_MODEL, LinearRegression, PAYMENT_FEATURES, train_df
    )
    predicted = (claimed * _clamp(F.col("prediction"), 0.0, 1.0)).alias(
        "predicted_paid"
    )
    scores = load_model(warehouse, PAYMENT_MODEL).transform(
        filings.where(F.col("claim_date") >= cut_off)
    )
    table = warehouse.table(f"{PAYMENT_MODEL}_scores")
    saved_scores = table.replace(
        scores.select(*CLAIMS.key, claimed, actual, predicted)
    ).read()
    baseline_rate = train_df.agg(safe_divide(F.sum(actual), F.sum(claimed))).scalar()
    metrics = saved_scores.withColumn("baseline", claimed * baseline_rate).agg(
        F.count(actual).alias("held_out_claims"),
        F.avg(F.abs(actual - F.col("predicted_paid"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col("baseline"))).alias("baseline_mean_absolute_error"),
    )
    warehouse.table(f"{PAYMENT_MODEL}_quality").replace(metrics)
    return saved_scores


def evaluate_denial_model(scores: DataFrame, baseline_rate: Column) -> DataFrame:
    """Return one row with the ROC AUC, the log loss, and the log loss of always predicting `baseline_rate`."""

    def log_loss(probability: Column) -> Column:
        return F.avg(
            -F.log(F.when(F.col("was_denied"), probability).otherwise(1 - probability))
        )

    decided = scores.where(F.isnotnull("was_denied")).withColumn(
        "label", F.col("was_denied").cast("double")
    )
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="denial_probability"
    ).evaluate(decided)
    has_both_classes = F.min("label") < F.max("label")
    return decided.withColumn("usual_rate", baseline_rate).agg(
        F.count("*").alias("held_out_claims"),
        F.when(has_both_classes, roc_auc).alias("roc_area"),
        log_loss(F.col("denial_probability")).alias("log_loss"),
        log_loss(F.col("usual_rate")).alias("baseline_log_loss"),
    )


def _filings(claims: DataFrame) -> DataFrame:
    """Return claims that have a claim date, with outcome columns and features. No feature leaks the outcome."""
    filing_lag_days = F.datediff("claim_date", "service_date")
    amount = F.col("claim_amount")
    features = {
        "log_amount": F.log(amount / 300),
        "smallness": 50 / (50 + F.abs(amount)),
        "filed_late": _clamp((filing_lag_days - 14) / 16, 0.0, 1.0),
        "filed_very_late": (filing_lag_days > 90).cast("double"),
    }
    columns = ["dept_id", "service_date", "claim_date", "payor_id", "claim_status"]
    return materialize(
        get_latest_claims(claims, *columns, "claim_amount", "paid_amount")
        .where(F.isnotnull("claim_date"))
        .select(*CLAIMS.key, *columns, *as_doubles("claim_amount", "paid_amount"))
        .withColumns({name: or_zero(value) for name, value in features.items()})
    )


def _fit_and_save(
    warehouse: Warehouse,
    name: str,
    estimator_cls: type[Estimator],
    features: Sequence[str],
    train_df: DataFrame,
) -> None:
    # Two rows with null features and opposite labels keep the fit well-defined with little or no training data.
    prior = create_small_df(
        warehouse.spark, [(0.0, 1.0), (1.0, 1.0)], "label double, weight double"
    ).coalesce(1)
    examples = union_all([train_df.select(*features, "label", "weight"), prior])
    reg_param = PRIOR_ROWS / examples.agg(F.sum("weight")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        estimator_cls(
            weightCol="weight", regParam=reg_param, standardization=False, tol=TOLERANCE
        ),
    ]
    save_model(
        warehouse,
        name,
        fit_to_tolerance(warehouse, name, Pipeline(stages=stages), examples),
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))

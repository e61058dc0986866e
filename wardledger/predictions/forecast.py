"""Forecast daily visits per department."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import utc_day
from wardledger.functions.money import or_zero, total
from wardledger.model import ENCOUNTERS, HOSPITAL
from wardledger.operators.versions import get_latest_records
from wardledger.storage.scratch import materialize

# Exponential decay factor: the weight of a week relative to the following week.
WEEKLY_DECAY = 0.95

# Prior strength: at this many visits, a department's weekday distribution has the same weight as its hospital's.
PATTERN_PRIOR_VISITS = 500


def forecast_visits(
    encounters: DataFrame, first_day: date, days: int = 28
) -> DataFrame:
    """Return predicted and actual visits for `days` days from `first_day`, forecasting from earlier visits only.

    The prediction is the department's exponentially smoothed weekly volume times its share for the weekday.
    """
    series_key = [HOSPITAL, "department_id"]
    daily_visits = materialize(
        get_latest_records(encounters, ENCOUNTERS, "department_id", "encounter_date")
        .where(all_not_null("department_id", "encounter_date"))
        .groupBy(*series_key, utc_day("encounter_date").alias("day"))
        .agg(F.count("*").alias("visits"))
    )
    history = daily_visits.where(F.col("day") < first_day)
    weeks_ago = F.floor((F.datediff(F.lit(first_day), "day") - 1) / 7)
    # Weeks without visits have no rows, so the total weight is computed as a geometric series.
    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (1 - WEEKLY_DECAY)
    department_stats = history.groupBy(*series_key).agg(
        (F.sum(F.col("visits") * F.pow(WEEKLY_DECAY, weeks_ago)) / total_weight).alias(
            "weekly_visits"
        ),
        F.sum("visits").alias("own_visits"),
        _visits_by_weekday().alias("own_pattern"),
    )
    hospital_stats = history.groupBy(HOSPITAL).agg(
        F.sum("visits").alias("hospital_visits"),
        _visits_by_weekday().alias("hospital_pattern"),
    )
    weekday = F.weekday("day")
    prior = (
        PATTERN_PRIOR_VISITS
        * F.col("hospital_pattern")[weekday]
        / F.col("hospital_visits")
    )
    weekday_share = (F.col("own_pattern")[weekday] + prior) / (
        F.col("own_visits") + PATTERN_PRIOR_VISITS
    )
    return (
        department_stats.join(hospital_stats, HOSPITAL)
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days - 1)))
            ),
        )
        .join(daily_visits, [*series_key, "day"], "left")
        .select(
            *series_key,
            F.col("day").alias("forecast_day"),
            or_zero("visits").alias("actual_visits"),
            (F.col("weekly_visits") * weekday_share).alias("predicted_visits"),
        )
    )


def _visits_by_weekday() -> Column:
    return F.array(
        *[
            total(F.when(F.weekday("day") == weekday, F.col("visits")))
            for weekday in range(7)
        ]
    )

"""Exact quantiles from a distributed histogram, without collecting a group's values into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.sequences import SkewAwareWindow


def cumulative_histogram(
    df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and distinct value, with `frequency`, `at_or_below` and the key's `group_size`."""
    histogram = df.groupBy(*key, value_col).agg(F.count("*").alias("frequency"))
    return (
        SkewAwareWindow.of(histogram, key, [value_col])
        .with_running_sum("at_or_below", "frequency")
        .with_total("group_size", "frequency")
        .rows
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a cumulative histogram to the value at rank ceil(probability * n) in ascending order."""
    reaches_rank = (
        F.col("at_or_below") * probability.denominator
        >= F.col("group_size") * probability.numerator
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))

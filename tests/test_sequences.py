"""Tests for skew-aware windows, which split hot keys into blocks, and the quantiles built on them."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    CLUSTER_LIKE_CONF,
    largest_partition_share,
    collect_sorted_rows,
    settings,
)
from wardledger.operators.frames import create_small_df
from wardledger.operators.quantiles import cumulative_histogram, quantile
from wardledger.operators.sequences import SkewAwareWindow
from wardledger.operators.skew import HOT_KEY_ROWS_SETTING

SCHEMA = "key string, place int, value int"


def random_rows(count):
    choice = random.Random(1).choice
    return [
        (choice(["hot", None, f"k{i % 40}"]), i, choice([None, *range(-3, 30)]))
        for i in range(count)
    ]


@pytest.mark.parametrize("hot_from", ["10", "1000"], ids=["cut", "whole"])
def test_skew_aware_window_matches_native_window(spark, hot_from):
    df = create_small_df(spark, random_rows(400), SCHEMA)
    # The filter empties entire blocks, so lag and lead values must propagate across them.
    predicate = ~F.col("place").between(40, 360)
    window = Window.partitionBy("key").orderBy("place")
    expected_df = df.where(predicate).select(
        "*",
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.sum("value").over(Window.partitionBy("key")),
    )
    with settings(spark, CLUSTER_LIKE_CONF | {HOT_KEY_ROWS_SETTING: hot_from}):
        skew_aware_window = (
            SkewAwareWindow.of(df, ["key"], ["place"])
            .where(predicate)
            .with_previous("previous", "value")
            .with_next("next", "value")
            .with_running_sum("so_far", "value")
            .with_total("total", "value")
        )
        assert collect_sorted_rows(skew_aware_window.rows) == collect_sorted_rows(
            expected_df
        )


def test_window_distributes_single_hot_key_across_partitions(spark):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    with settings(spark, CLUSTER_LIKE_CONF):
        running_sum_df = (
            SkewAwareWindow.of(df, ["key"], ["id"])
            .with_running_sum("so_far", "id")
            .rows
        )
        assert largest_partition_share(running_sum_df.where("so_far >= 0")) < 0.3


def test_quantiles_are_exact(spark):
    rows = [row for row in random_rows(600) if row[2] is not None]
    probabilities = [Fraction(1, 100), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    histogram = cumulative_histogram(
        create_small_df(spark, rows, SCHEMA), ["key"], "value"
    )
    quantiles_df = histogram.groupBy("key").agg(
        F.array(*[quantile("value", p) for p in probabilities])
    )
    groups = {
        key: sorted(value for row_key, _, value in rows if row_key == key)
        for key, _, _ in rows
    }
    assert dict(quantiles_df.collect()) == {
        key: [values[math.ceil(p * len(values)) - 1] for p in probabilities]
        for key, values in groups.items()
    }

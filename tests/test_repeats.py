"""Tests that splitting off unique-key rows to skip the shuffle neither drops nor duplicates rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tests.support import physical_plan, collect_sorted_rows
from wardledger.operators.repeats import lone_and_repeated


def distinct(rows):
    return rows.distinct()


@pytest.mark.parametrize(
    ("repeated_keys", "least_lone"), [(0, 19_900), (1000, 18_000), (15_000, 0)]
)
def test_split_preserves_rows_even_with_saturated_filter(
    spark, repeated_keys, least_lone
):
    rows = spark.range(20_000 + repeated_keys).select(
        F.nullif(F.col("id") % 20_000, F.lit(0)).alias("key"), "id"
    )
    with lone_and_repeated(rows, ["key"], rows.count(), distinct) as (
        unique_df,
        repeated_df,
    ):
        assert collect_sorted_rows(unique_df.union(repeated_df)) == collect_sorted_rows(
            rows
        )
        assert unique_df.where(F.col("id") % 20_000 < repeated_keys).isEmpty()
        assert unique_df.count() >= least_lone


def test_hot_key_is_deduplicated_before_shuffle(spark):
    rows = spark.range(1000).select(F.greatest("id", F.lit(900)).alias("key"))
    with lone_and_repeated(rows, ["key"], 1000, distinct) as (unique_df, repeated_df):
        assert collect_sorted_rows(unique_df.union(repeated_df)) == [
            (key,) for key in range(900, 1000)
        ]

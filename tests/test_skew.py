"""Tests that skew-aware joins match native joins and distribute hot keys across partitions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLUSTER_LIKE_CONF,
    largest_partition_share,
    physical_plan,
    collect_sorted_rows,
    settings,
)
from wardledger.operators import skew
from wardledger.operators.frames import create_small_df


def make_skewed_df(spark, value_col, count, seed):
    """Return distinct rows where about a third share one hot key and about a sixth have a null key."""
    choice = random.Random(seed).choice
    keys = [
        choice(["hot", "hot", None, *[f"k{choice(range(20))}"] * 3])
        for _ in range(count)
    ]
    return create_small_df(
        spark, zip(keys, range(count), strict=True), f"key string, {value_col} int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, how):
    facts = make_skewed_df(spark, "fact", 300, 1)
    dimension = make_skewed_df(spark, "detail", 20, 2)
    assert collect_sorted_rows(
        skew.lookup_join(facts, dimension, ["key"], how)
    ) == collect_sorted_rows(facts.join(dimension, "key", how))


def test_all_hot_keys_are_salted_when_key_list_exceeds_broadcast_limit(spark):
    facts = spark.range(20 * 100).select((F.col("id") % 20).alias("key"), "id")
    dimension = spark.range(20).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    with settings(spark, CLUSTER_LIKE_CONF | {skew.BROADCAST_ROWS_SETTING: "3"}):
        salted_df = skew.HotKeys.of(facts, ["key"]).scatter(facts, ["key"])
        assert collect_sorted_rows(
            salted_df.groupBy("key").agg(F.count_distinct(skew.SLICE))
        ) == [(key, 10) for key in range(20)]
        assert collect_sorted_rows(
            skew.lookup_join(facts, dimension, ["key"])
        ) == collect_sorted_rows(facts.join(dimension, "key"))
        assert collect_sorted_rows(
            skew.fan_out_join(dimension, [facts], ["key"])
        ) == collect_sorted_rows(dimension.join(facts, "key"))


def test_lookup_join_evaluates_facts_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counting_udf(value):
        call_count.add(1)
        return value % 2

    facts = spark.range(100).select(counting_udf("id").alias("key"), "id")
    assert (
        skew.lookup_join(facts, spark.range(2).toDF("key"), ["key"]).count()
        == call_count.value
        == 100
    )


def test_wide_rows_are_broadcast_only_within_byte_limit(spark):
    wide_df = spark.range(3).select(
        "id", F.array(F.struct(F.repeat(F.lit("x"), 1000))).alias("notes")
    )
    for limit, is_broadcast in [("3000", False), ("4000", True)]:
        with settings(spark, CLUSTER_LIKE_CONF | {skew.BROADCAST_BYTES_SETTING: limit}):
            joined_df = spark.range(9).join(skew.broadcast_if_small(wide_df), "id")
            assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("limit, is_salted", [("19", True), ("20", False)])
def test_adaptive_lookup_join_broadcasts_only_within_row_limit(spark, limit, is_salted):
    facts = make_skewed_df(spark, "fact", 300, 1)
    summary = make_skewed_df(spark, "detail", 20, 2)
    with settings(spark, CLUSTER_LIKE_CONF | {skew.BROADCAST_ROWS_SETTING: limit}):
        joined_df = skew.adaptive_lookup_join(facts, summary, ["key"], "left")
        assert ("SortMergeJoin" in physical_plan(joined_df)) == is_salted
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts.join(summary, "key", "left")
        )


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="full join"):
        skew.lookup_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(TypeError, match="bigint and int"):
        skew.lookup_join(spark.range(1), spark.sql("SELECT 1 AS id"), ["id"])


@pytest.mark.parametrize("limit", ["1", "1000"], ids=["shuffled", "broadcast"])
def test_drop_unique_keys_keeps_only_rows_with_duplicate_keys(spark, limit):
    duplicates = [
        (None, 1),
        (None, 2),
        *[("copied", 0)] * 50,
        ("twice", 3),
        ("twice", 4),
    ]
    df = create_small_df(spark, [*duplicates, ("once", 5)], "key string, value int")
    with settings(spark, {skew.BROADCAST_ROWS_SETTING: limit}):
        assert collect_sorted_rows(skew.drop_unique_keys(df, ["key"])) == duplicates


def test_fan_out_join_matches_native_left_joins(spark):
    parents = make_skewed_df(spark, "parent", 25, 1)
    first = make_skewed_df(spark, "a", 15, 2)
    second = make_skewed_df(spark, "b", 40, 3)
    third = make_skewed_df(spark, "c", 4, 4)
    expected_df = (
        parents.join(first, "key", "left")
        .join(second, "key", "left")
        .join(third, "key", "left")
    )
    assert collect_sorted_rows(
        skew.fan_out_join(parents, [first, second, third], ["key"])
    ) == collect_sorted_rows(expected_df)


def test_fan_out_join_scales_partition_count_to_output_size(spark):
    parent = create_small_df(spark, [("hot",)], "key string")
    children = [
        create_small_df(
            spark, [("hot", n) for n in range(100)], f"key string, {name} int"
        )
        for name in "ab"
    ]
    with settings(spark, CLUSTER_LIKE_CONF | {skew.TASK_ROWS_SETTING: "500"}):
        joined_df = skew.fan_out_join(parent, children, ["key"])
        assert (joined_df.rdd.getNumPartitions(), joined_df.count()) == (20, 10_000)
        unmatched_df = skew.fan_out_join(
            parent, [child.limit(0) for child in children], ["key"]
        )
        assert collect_sorted_rows(unmatched_df) == [("hot", None, None)]


def test_fan_out_join_shuffles_each_side_once_without_key_hash_column(spark):
    parents = make_skewed_df(spark, "parent", 25, 1)
    children = [make_skewed_df(spark, "a", 15, 2), make_skewed_df(spark, "b", 40, 3)]
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = physical_plan(skew.fan_out_join(parents, children, ["key"]))
    exchanges = re.findall(r"Exchange hashpartitioning.*\n.*", plan)
    assert len(exchanges) == 3
    assert not any(skew.KEY_HASH in exchange for exchange in exchanges)


def test_as_of_join_selects_latest_version_at_or_before_fact_time(spark):
    choice = random.Random(1).choice
    facts = [
        (choice(["hot", "hot", "cold", "new", None]), choice([None, *range(12)]), i)
        for i in range(200)
    ]
    versions = [
        (key, time, choice([None, f"{key}{time}"]))
        for key in ("hot", "cold", None)
        for time in (None, 3, 5, 9)
    ]

    def get_value_as_of(key, time):
        candidates = [
            v
            for v in versions
            if None not in (key, time, v[1]) and v[0] == key and v[1] <= time
        ]
        return candidates[-1][2] if candidates else None

    joined_df = skew.as_of_join(
        create_small_df(spark, facts, "key string, time int, fact int"),
        create_small_df(spark, versions, "key string, time int, value string"),
        ["key"],
        "time",
    )
    assert collect_sorted_rows(joined_df, "fact", "value") == [
        (i, get_value_as_of(key, time)) for key, time, i in facts
    ]


@pytest.mark.parametrize(
    "join",
    [
        lambda facts, dimension: skew.lookup_join(
            facts, dimension.drop("time"), ["key"]
        ),
        lambda facts, dimension: skew.as_of_join(facts, dimension, ["key"], "time"),
        lambda facts, dimension: skew.fan_out_join(
            dimension.drop("time"), [facts], ["key"]
        ),
    ],
    ids=["lookup", "as_of", "fan_out"],
)
def test_join_distributes_single_hot_key_across_partitions(spark, join):
    facts = spark.range(2000).select(
        F.floor(F.col("id") / 2000).alias("key"), F.col("id").alias("time")
    )
    dimension = create_small_df(
        spark, [(0, 0, "x")], "key bigint, time bigint, value string"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert largest_partition_share(facts.join(dimension, "key")) == 1
        assert largest_partition_share(join(facts, dimension)) < 0.2

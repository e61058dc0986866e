"""Market basket analysis: exact co-occurrence counts for frequent item pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.skew import lookup_join, get_shuffle_partitions
from wardledger.storage.scratch import materialize, materialize_and_measure

# Pair generation is split across multiple tasks for baskets with more items than this.
LARGE_BASKET_THRESHOLD = 64


def find_frequent_pairs(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, min_support: int
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_support` baskets.

    The result includes `baskets_both`, `baskets_a`, `baskets_b` and `all_baskets`. Three optimizations avoid
    generating every pair of a large basket while keeping the counts exact:

    - items in fewer than `min_support` baskets are pruned, since they cannot be part of a frequent pair;
    - a frequent pair must also occur outside the `min_support - 1` largest baskets, so those are excluded from
      candidate generation and only used to count support;
    - baskets with identical item sets are exploded only once.
    """
    basket_items = materialize(
        df.select(
            F.struct(*basket_cols).alias("basket"), F.col(item_col).alias("item")
        ).distinct()
    )
    basket_sizes = basket_items.groupBy("basket").count()
    largest_baskets = basket_sizes.orderBy(F.desc("count"), "basket").limit(
        min_support - 1
    )
    basket_items = basket_items.join(
        F.broadcast(largest_baskets), "basket", "left"
    ).select("basket", "item", F.isnotnull("count").alias("in_biggest"))
    frequent_items, items_size = materialize_and_measure(
        basket_items.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.collect_list(F.when(F.col("in_biggest"), F.col("basket"))).alias(
                "biggest"
            ),
        )
        .where(F.col("baskets") >= min_support)
    )
    item_sets = (
        lookup_join(
            basket_items.where(~F.col("in_biggest")),
            frequent_items,
            ["item"],
            "left_semi",
            items_size,
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .where(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
    )
    pairs = _count_pairs(item_sets)
    for suffix in ("a", "b"):
        item_stats = frequent_items.toDF(
            f"item_{suffix}", f"baskets_{suffix}", f"biggest_{suffix}"
        )
        pairs = lookup_join(
            pairs, item_stats, [f"item_{suffix}"], dimension_size=items_size
        )
    support = F.col("together") + F.size(F.array_intersect("biggest_a", "biggest_b"))
    return pairs.where(support >= min_support).select(
        "item_a",
        "item_b",
        support.alias("baskets_both"),
        "baskets_a",
        "baskets_b",
        basket_sizes.agg(F.count("*")).scalar().alias("all_baskets"),
    )


def _count_pairs(item_sets: DataFrame) -> DataFrame:
    """Count co-occurring pairs, salting large item sets so that each replica generates a subset of the pairs.

    The number of salts is capped at the number of shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(item_sets.sparkSession)
    num_salts = F.least(
        F.ceil(F.size("items") / LARGE_BASKET_THRESHOLD), F.lit(num_partitions)
    )
    salted_sets = item_sets.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    large_sets = salted_sets.where(num_salts > 1).repartition(
        num_partitions, F.xxhash64("items", "lane")
    )
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        salted_sets.where(num_salts == 1)
        .unionByName(large_sets)
        .select("*", F.posexplode("items").alias("position", "item_a"))
        .where(F.col("position") % num_salts == F.col("lane"))
        .select("item_a", F.explode(later_items).alias("item_b"), "copies")
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("together"))
    )

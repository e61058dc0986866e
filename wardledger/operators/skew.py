"""Skew-aware joins that salt hot keys to spread them across tasks.

Keys are counted first. A hot key's rows on the large side are distributed across salt buckets, and its rows
on the other side are replicated to every bucket. All other keys use salt 0 and are joined as usual, so the
list of hot keys affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import eq, mul

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null, any_null
from wardledger.operators.frames import union_all
from wardledger.storage.scratch import (
    SizeEstimate,
    materialize,
    materialize_and_measure,
)

HOT_KEY_ROWS_SETTING = "spark.wardledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

TASK_ROWS_SETTING = "spark.wardledger.taskRows"
DEFAULT_TASK_ROWS = 5_000_000

BROADCAST_ROWS_SETTING = "spark.wardledger.broadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000

BROADCAST_BYTES_SETTING = "spark.wardledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 24 * 2**20

# Salt buckets are hash-partitioned, so the load only balances if each task gets several. More would not help.
SALT_BUCKETS_PER_TASK = 8

KEY_HASH = "_key_hash"
SLICES = "_slices"
SLICE = "_slice"


@dataclass(frozen=True)
class HotKeys:
    """The hash and salt bucket count of every key too large for one task. Falsy if there are none.

    `tasks` is the number of tasks needed to process all keys, and at least the shuffle partition count.
    """

    table: DataFrame
    size: SizeEstimate
    tasks: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        counts = (
            with_key_hash(df, key).groupBy(KEY_HASH).agg(F.count("*").alias("_rows"))
        )
        return cls._among(counts, F.col("_rows"))

    @classmethod
    def of_products(cls, children: Sequence[DataFrame], key: Sequence[str]) -> HotKeys:
        """Detect hot keys by join output row count, recording the index of each key's `_largest` child."""
        key_hash = F.xxhash64(*key).alias(KEY_HASH)
        tagged = [
            child.select(key_hash, F.lit(index).alias("_child"))
            for index, child in enumerate(children)
        ]
        child_counts = F.array(
            *[F.count_if(F.col("_child") == index) for index in range(len(children))]
        )
        counts = (
            union_all(tagged)
            .groupBy(KEY_HASH)
            .agg(child_counts.alias("_counts"), F.count("*").alias("_rows"))
        )
        product = reduce(
            mul,
            [
                F.greatest(F.col("_counts")[index], F.lit(1.0))
                for index in range(len(children))
            ],
        )
        return cls._among(
            counts,
            product,
            (F.array_position("_counts", F.array_max("_counts")) - 1).alias("_largest"),
        )

    @classmethod
    def _among(cls, counts: DataFrame, cost: Column, *extra_cols: Column) -> HotKeys:
        spark = counts.sparkSession
        metrics = Observation()
        rows_per_bucket = get_hot_key_threshold(spark)
        rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        max_buckets = F.greatest(
            F.lit(get_max_salt_buckets(spark)),
            cost / rows_per_task * SALT_BUCKETS_PER_TASK,
        )
        num_buckets = F.ceil(F.least(cost / rows_per_bucket, max_buckets)).cast("int")
        hot_df = counts.observe(metrics, F.sum(cost).alias("work")).where(
            cost > rows_per_bucket
        )
        table, size = materialize_and_measure(
            hot_df.select(KEY_HASH, "_rows", num_buckets.alias(SLICES), *extra_cols)
        )
        return cls(
            table,
            size,
            max(
                get_shuffle_partitions(spark),
                ceil((metrics.get["work"] or 0) / rows_per_task),
            ),
        )

    def __bool__(self) -> bool:
        return self.size.rows > 0

    def attach(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the key hash and, for hot keys, the salt bucket count.

        If the hot key table is too large to broadcast, only the most frequent keys are broadcast. The rest are
        small enough for a shuffle join, in which rows of the broadcast keys are partitioned by their row hash.
        """
        hashed = with_key_hash(df, key)
        lookup = self.table.drop("_rows")
        if fits_broadcast(df.sparkSession, self.size):
            return hashed.join(F.broadcast(lookup), KEY_HASH, "left")
        details = F.struct(*lookup.drop(KEY_HASH).columns)
        top_keys = self.table.orderBy(F.desc("_rows"), KEY_HASH).limit(
            get_broadcast_limit(df.sparkSession).rows
        )
        shuffle_key = F.when(F.isnull("_heavy"), F.col(KEY_HASH)).otherwise(
            F.xxhash64(*hashed.columns)
        )
        return (
            hashed.join(
                F.broadcast(top_keys.select(KEY_HASH, details.alias("_heavy"))),
                KEY_HASH,
                "left",
            )
            .withColumn("_route", shuffle_key)
            .join(
                lookup.select(F.col(KEY_HASH).alias("_route"), details.alias("_light")),
                "_route",
                "left",
            )
            .withColumn("_details", F.coalesce("_heavy", "_light"))
            .select(*hashed.columns, "_details.*")
        )

    def scatter(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        salt = F.when(F.isnull(SLICES), 0).otherwise(
            _deterministic_salt(df, F.col(SLICES))
        )
        return self.attach(df, key).withColumn(SLICE, salt).drop(SLICES, "_largest")

    def replicate(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return (
            self.attach(df, key)
            .withColumn(SLICE, F.explode(_all_salts()))
            .drop(SLICES, "_largest")
        )


def with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the key hash column used to join with `HotKeys`.

    It is also the first key of shuffle joins and windows, because sorting is slow on IDs with a common prefix.
    """
    return df.withColumn(KEY_HASH, F.xxhash64(*key))


def fits_broadcast(spark: SparkSession, size: SizeEstimate | None) -> bool:
    """Return whether `size` is within the broadcast limit. An unknown size never is."""
    limit = get_broadcast_limit(spark)
    return size is not None and size.rows <= limit.rows and size.bytes <= limit.bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    materialized_df, size = materialize_and_measure(df)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(df.sparkSession, size)
        else materialized_df
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    dimension_size: SizeEstimate | None = None,
    facts_are_stored: bool = False,
) -> DataFrame:
    """Join distinct `facts`, which may have hot keys, to a `dimension` with few rows per key.

    `how` is inner, left, left_semi or left_anti. The dimension may be of any size. If `dimension_size` is within
    the broadcast limit, it is broadcast and the facts aren't shuffled. Otherwise the facts are read twice, to count
    their keys and to join them, so they are materialized first unless `facts_are_stored` is set.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the dimension's unmatched rows")
    _require_same_key_types([facts, dimension], on)
    if fits_broadcast(facts.sparkSession, dimension_size):
        return facts.join(F.broadcast(dimension), list(on), how)
    facts = facts if facts_are_stored else materialize(facts)
    return salted_join(facts, dimension, on, how, HotKeys.of(facts, on))


def adaptive_lookup_join(
    facts: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` after materializing and measuring `summary`, which is usually but not always small."""
    summary, size = materialize_and_measure(summary)
    return lookup_join(facts, summary, on, how, size)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Shuffle join with `hot_keys` salted on the left side and replicated to every salt bucket on the right."""
    if not hot_keys:
        return (
            with_key_hash(left, on)
            .join(with_key_hash(right, on), [KEY_HASH, *on], how)
            .drop(KEY_HASH)
        )
    return (
        hot_keys.scatter(left, on)
        .join(hot_keys.replicate(right, on), _salted_join_keys(on), how)
        .drop(KEY_HASH, SLICE)
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, on: Sequence[str], time: str
) -> DataFrame:
    """Join each fact to the latest version of its key at or before the fact's `time`.

    `versions` has one row per key and time. Both sides are unioned and sorted by time, so the cost doesn't
    grow with facts times versions. Facts with no matching version, or with a null key or time, get nulls.
    """
    _require_same_key_types([facts, versions], on)
    value_cols = [name for name in versions.columns if name not in (*on, time)]
    facts = materialize(facts)
    hot_keys = HotKeys.of(facts, on)
    packed = versions.where(all_not_null(*on, time)).select(
        *on, time, F.struct(*value_cols).alias("_version")
    )
    timeline = hot_keys.scatter(facts, on).unionByName(
        hot_keys.replicate(packed, on), allowMissingColumns=True
    )
    is_fact = F.isnull("_version")
    window = (
        Window.partitionBy(*_salted_join_keys(on))
        .orderBy(time, is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_in_force", F.last("_version", ignorenulls=True).over(window)
        )
        .where(is_fact)
        .select(*facts.columns, "_in_force.*")
    )


def fan_out_join(
    parents: DataFrame, children: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left join `parents`, with few rows per key, to each of the materialized `children`.

    A key's output size is the product of its row counts, so it can be hot even when no input is large. For such
    a key the largest child is salted and all other inputs are replicated to each salt bucket. The number of tasks
    is derived from the sum of the products.
    """
    _require_same_key_types([parents, *children], on)
    spark = parents.sparkSession
    children = [child.where(all_not_null(*on)) for child in children]
    hot_keys = HotKeys.of_products(children, on)
    null_key_salt = F.array(
        _deterministic_salt(parents, F.lit(get_max_salt_buckets(spark)))
    )
    parent_salts = F.when(any_null(on), null_key_salt).otherwise(_all_salts())
    parent_keys = [*on, SLICE]
    child_keys = {name: f"_child_{name}" for name in parent_keys}
    join_condition = list(
        map(
            eq,
            _hash_prefixed_keys(parent_keys),
            _hash_prefixed_keys(list(child_keys.values())),
        )
    )
    # An explicit partition count stops AQE from coalescing partitions based on the small input size.
    joined = (
        hot_keys.attach(parents, on)
        .withColumn(SLICE, F.explode(parent_salts))
        .drop(KEY_HASH)
    )
    joined = joined.repartition(hot_keys.tasks, *_hash_prefixed_keys(parent_keys))
    for index, child in enumerate(children):
        is_largest = F.col("_largest").eqNullSafe(index)
        salts = F.when(
            is_largest, F.array(_deterministic_salt(child, F.col(SLICES)))
        ).otherwise(_all_salts())
        salted_child = hot_keys.attach(child, on).select(
            *child.columns, F.explode(salts).alias(SLICE)
        )
        # Drop salt buckets with no rows from the largest child, so they don't appear as unmatched parents.
        joined = (
            joined.join(
                salted_child.withColumnsRenamed(child_keys), join_condition, "left"
            )
            .where(~is_largest | F.isnotnull(child_keys[SLICE]))
            .drop(*child_keys.values())
        )
    return joined.select(*on, *joined.drop(*parent_keys, SLICES, "_largest").columns)


def drop_unique_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key occurs more than once, plus rare false positives from hash collisions.

    Only hashes are counted, so this is a cheap prefilter when searching wide rows for duplicates.
    """
    spark = df.sparkSession
    hashed = with_key_hash(df, key)
    duplicate_hashes, size = materialize_and_measure(
        hashed.groupBy(KEY_HASH).count().where(F.col("count") > 1)
    )
    if fits_broadcast(spark, size):
        return hashed.join(F.broadcast(duplicate_hashes), KEY_HASH, "left_semi").drop(
            KEY_HASH
        )
    # The most frequent keys bypass the shuffle, because a deterministic salt can't separate exact duplicates.
    top_keys = F.broadcast(
        duplicate_hashes.orderBy(F.desc("count"), KEY_HASH).limit(
            get_broadcast_limit(spark).rows
        )
    )
    other_duplicates = hashed.join(top_keys, KEY_HASH, "left_anti").join(
        duplicate_hashes, KEY_HASH, "left_semi"
    )
    return (
        hashed.join(top_keys, KEY_HASH, "left_semi")
        .unionByName(other_duplicates)
        .drop(KEY_HASH)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread one key evenly across all shuffle partitions."""
    return SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_broadcast_limit(spark: SparkSession) -> SizeEstimate:
    return SizeEstimate(
        int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))),
        int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))),
    )


def _require_same_key_types(dfs: Sequence[DataFrame], key: Sequence[str]) -> None:
    """Raise if join key types differ: equal values would hash differently and be hot on one side only."""
    for name in key:
        if len(types := {dict(df.dtypes)[name] for df in dfs}) > 1:
            raise TypeError(f"the sides have {name} as {' and '.join(sorted(types))}")


def _salted_join_keys(key: Sequence[str]) -> list[str]:
    return [KEY_HASH, *key, SLICE]


def _hash_prefixed_keys(key: Sequence[str]) -> list[Column]:
    """Prefix the join keys with their hash for faster sorting. The hash is recomputed rather than shuffled."""
    return [F.xxhash64(*key), *map(F.col, key)]


def _deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Derive a salt from the row hash, so that a retried task sends each row to the same partition."""
    return F.pmod(F.xxhash64(*df.columns), num_buckets).cast("int")


def _all_salts() -> Column:
    return F.sequence(F.lit(0), F.coalesce(SLICES, F.lit(1)) - 1)

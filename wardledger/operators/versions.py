"""Deduplicate records that were delivered in multiple versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardledger.functions.claims import typed_claim_columns
from wardledger.functions.columns import all_not_null
from wardledger.model import CLAIMS, EXTRACT_DATE, Entity


def get_max_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum of `order_cols` for each key, compared left to right with nulls lowest.

    Partial aggregation runs before the shuffle, so a hot key sends one row per task. Spark uses sort-based
    aggregation for structs and compares an eight-byte prefix first; IDs tend to share that prefix, so the
    key hash is the first grouping column. `extra_aggs` are computed in the same aggregation.
    """
    return (
        df.groupBy(F.xxhash64(*key).alias("_sort_lead"), *key)
        .agg(F.max(F.struct(*order_cols)).alias("_greatest"), *extra_aggs)
        .select("*", "_greatest.*")
        .drop("_sort_lead", "_greatest")
    )


def get_ordering_columns(entity: Entity, wanted: Sequence[str]) -> list[str]:
    """Return the entity's attributes up to and including the last one in `wanted`.

    Later columns only break ties between rows that match on all `wanted` columns, so they can be pruned.
    """
    return entity.attributes[
        : max(entity.attributes.index(name) for name in wanted) + 1
    ]


def get_latest_records(df: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Return the key and `columns` of each record's latest version, dropping rows with a null ID or hospital."""
    order_cols = [EXTRACT_DATE, *get_ordering_columns(entity, columns)]
    valid_df = df.where(all_not_null(*entity.key))
    return get_max_per_key(valid_df, entity.key, order_cols).select(
        *entity.key, *columns
    )


def get_latest_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Apply `get_latest_records` to claims, parsing amounts and dates and normalizing the status."""
    return get_latest_records(claims, CLAIMS, *columns).withColumns(
        typed_claim_columns(*columns)
    )


def deduplicate_per_extract(df: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Return the key, extract date and `columns` of the highest-sorting row per record and extract."""
    key = [*entity.key, EXTRACT_DATE]
    valid_df = df.where(all_not_null(*entity.key))
    return get_max_per_key(valid_df, key, get_ordering_columns(entity, columns)).select(
        *key, *columns
    )


def extract_order_window(entity: Entity) -> WindowSpec:
    """Return a window over each record's versions by extract date. Assumes at most one version per extract."""
    return Window.partitionBy(*entity.key).orderBy(EXTRACT_DATE)

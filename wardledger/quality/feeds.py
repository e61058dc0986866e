"""Quality metrics for a single feed: missing values, late-arriving rows and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null, alias_columns
from wardledger.functions.dates import MILLIS_PER_DAY
from wardledger.functions.money import or_zero, total
from wardledger.model import EXTRACT_DATE, HOSPITAL, Entity
from wardledger.operators.skew import adaptive_lookup_join
from wardledger.operators.versions import extract_order_window

_EXTRACT_KEY = [HOSPITAL, EXTRACT_DATE]


def count_quarantine_causes(df: DataFrame, entity: Entity) -> DataFrame:
    """Count nulls per hospital and required column, and how often that column is the sole cause of quarantine."""
    hospital = F.col(HOSPITAL) if HOSPITAL in df.columns else F.lit(None).cast("string")
    missing_count = sum(F.isnull(name).cast("int") for name in entity.required)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.col("missing") > 0).alias("quarantined_rows"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_if(F.isnull(name) & (F.col("missing") == 1)).alias(
                "sole_cause_rows"
            ),
        )
        for name in entity.required
    ]
    return (
        df.withColumns({HOSPITAL: hospital, "missing": missing_count})
        .groupBy(HOSPITAL)
        .agg(F.array(*column_stats).alias("causes"))
        .select(F.lit(entity.name).alias("entity"), HOSPITAL, F.inline("causes"))
    )


def count_late_and_stale_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Count late rows (missed by a high-water mark) and stale rows (older than one already received) per extract.

    A row is late if it was modified at or before 00:00 UTC on the day of the hospital's previous extract.
    """
    epoch_days = F.col("modified_date") / MILLIS_PER_DAY
    # Pre-aggregate by extract and calendar day so that the per-hospital window partitions stay small.
    daily = df.groupBy(
        *_EXTRACT_KEY,
        F.floor(epoch_days).alias("day"),
        F.ceil(epoch_days).alias("next_midnight"),
    ).count()
    prior_extracts_window = (
        Window.partitionBy(HOSPITAL)
        .orderBy(F.unix_date(EXTRACT_DATE))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_late = F.col("next_midnight") <= F.col("cut_off")
    late_stats = (
        daily.withColumn(
            "cut_off", F.max(F.unix_date(EXTRACT_DATE)).over(prior_extracts_window)
        )
        .groupBy(*_EXTRACT_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            total(F.when(F.isnull("day"), F.col("count"))).alias("undated_rows"),
            total(F.when(is_late, F.col("count"))).alias("late_rows"),
            F.max(F.when(is_late, F.col("cut_off") - F.col("day"))).alias(
                "max_days_late"
            ),
        )
    )
    return late_stats.join(_count_stale_rows(df, entity), _EXTRACT_KEY, "left").select(
        F.lit(entity.name).alias("entity"),
        *late_stats.columns,
        or_zero("stale_rows").alias("stale_rows"),
    )


def profile_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Compute null and exact distinct counts per column and extract, along with the previous extract's null rate."""
    # Unpivot into one value column per data type so that values are compared without casting to string.
    value_columns = {
        f"{spark_type}_value": spark_type
        for spark_type in sorted(set(entity.types.values()))
    }

    def build_value_struct(position: int, name: str) -> Column:
        values = {
            value_column: (
                F.col(name)
                if spark_type == entity.types[name]
                else F.lit(None).cast(spark_type)
            )
            for value_column, spark_type in value_columns.items()
        }
        return F.struct(
            F.lit(position).alias("position"),
            F.isnull(name).alias("is_null"),
            *alias_columns(values),
        )

    value_structs = F.array(
        *[
            build_value_struct(position, name)
            for position, name in enumerate(entity.columns)
        ]
    )
    column_name = F.lit(list(entity.columns))[F.col("position")].alias("column_name")
    extract_window = Window.partitionBy(HOSPITAL, "column_name").orderBy(EXTRACT_DATE)
    return (
        df.select(*_EXTRACT_KEY, F.inline(value_structs))
        .groupBy(*_EXTRACT_KEY, "position", "is_null", *value_columns)
        .count()
        .groupBy(*_EXTRACT_KEY, column_name)
        .agg(
            F.sum("count").alias("row_count"),
            total(F.when(F.col("is_null"), F.col("count"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
        .withColumn("null_share", F.col("null_count") / F.col("row_count"))
        .withColumn("previous_null_share", F.lag("null_share").over(extract_window))
    )


def _count_stale_rows(df: DataFrame, entity: Entity) -> DataFrame:
    group_key = [*entity.key, EXTRACT_DATE]
    dated_rows = df.where(all_not_null(entity.id, "modified_date"))
    prior_window = extract_order_window(entity).rowsBetween(
        Window.unboundedPreceding, -1
    )
    stale_keys = (
        dated_rows.groupBy(*group_key)
        .agg(
            F.min("modified_date").alias("oldest"),
            F.max(F.max("modified_date")).over(prior_window).alias("known"),
        )
        .where(F.col("oldest") < F.col("known"))
    )
    return (
        adaptive_lookup_join(
            dated_rows.groupBy(*group_key, "modified_date").count(),
            stale_keys,
            group_key,
        )
        .where(F.col("modified_date") < F.col("known"))
        .groupBy(*_EXTRACT_KEY)
        .agg(F.sum("count").alias("stale_rows"))
    )

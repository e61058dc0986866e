"""Slowly changing dimension (SCD) Type 2 history, built from the records each run loads for a key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardledger.functions.columns import any_of
from wardledger.operators.versions import get_max_per_key

INSERTED = "inserted_date"
EXPIRED = "modified_date"
IS_CURRENT = "is_current"


@dataclass(frozen=True)
class MergePolicy:
    """Options that control how an SCD2 merge detects and applies changes.

    deferred: a change only expires the current version, as a single SQL MERGE does; a new version is inserted by
        the next run that contains the key.
    null_safe: treat a transition to or from null as a change. Otherwise only differing non-null values count.
    reject_conflicts: fail if a run contains conflicting rows for a key, instead of keeping the maximum row.
    """

    deferred: bool = False
    null_safe: bool = True
    reject_conflicts: bool = False


IMMEDIATE = MergePolicy()
DEFERRED = MergePolicy(deferred=True, null_safe=False)


def mark_as_current(rows: DataFrame) -> DataFrame:
    """Mark rows as current versions. `inserted_date` must already hold the run timestamp."""
    return rows.withColumns(
        {EXPIRED: F.lit(None).cast("timestamp"), IS_CURRENT: F.lit(True)}
    )


def get_history_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the history at time `as_of`, ignoring inserts and expirations from later runs."""
    return (
        versions.where(F.col(INSERTED) <= as_of)
        .withColumn(EXPIRED, F.when(F.col(EXPIRED) <= as_of, F.col(EXPIRED)))
        .withColumn(IS_CURRENT, F.isnull(EXPIRED))
    )


def run_winners(
    rows: DataFrame, key: str, policy: MergePolicy = IMMEDIATE
) -> DataFrame:
    """Deduplicate to one row per non-null key and run, keeping the maximum row in column order."""
    keyed_df = rows.where(F.isnotnull(key))
    value_cols = [name for name in rows.columns if name not in (key, INSERTED)]
    if not policy.reject_conflicts:
        return get_max_per_key(keyed_df, [key, INSERTED], value_cols)
    deduped_df = get_max_per_key(
        keyed_df,
        [key, INSERTED],
        value_cols,
        F.min(F.struct(*value_cols)).alias("_least"),
    )
    error_message = F.concat(
        F.lit("one run delivered differing rows for key "), F.col(key)
    )
    has_no_conflict = F.assert_true(
        F.col("_least") == F.struct(*value_cols), error_message
    ).isNull()
    return deduped_df.where(has_no_conflict).drop("_least")


def build_scd2_versions(
    candidates: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    policy: MergePolicy = IMMEDIATE,
) -> DataFrame:
    """Keep the candidates that change any of `tracked_cols`, and expire the versions they replace.

    `candidates` holds each key's stored current version, if any, and one deduplicated row per later run. This
    merges any number of runs in a single pass, with at most (number of runs + 1) rows per key.
    """
    if policy.deferred or not policy.null_safe:
        return _replay_runs(candidates, key, tracked_cols, policy)
    # Null-safe equality is transitive, so a row that equals the previous candidate also equals the current version.
    window = Window.partitionBy(key).orderBy(INSERTED)
    tracked_values = F.struct(*tracked_cols)
    return (
        candidates.withColumn(
            "_unchanged", tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .where(~F.col("_unchanged"))
        .drop("_unchanged")
        .withColumn(EXPIRED, F.lead(INSERTED).over(window))
        .withColumn(IS_CURRENT, F.isnull(EXPIRED))
    )


def _replay_runs(
    candidates: DataFrame, key: str, tracked_cols: Sequence[str], policy: MergePolicy
) -> DataFrame:
    """Apply each key's runs sequentially, for policies where a run's outcome depends on the previous result."""

    def differs(old: Column, new: Column) -> Column:
        return ~old.eqNullSafe(new) if policy.null_safe else old != new

    def apply_run(versions: Column, candidate: Column) -> Column:
        latest = F.try_element_at(versions, F.lit(-1))
        expired = F.array_append(
            F.slice(versions, 1, F.size(versions) - 1),
            latest.withField(EXPIRED, candidate[INSERTED]).withField(
                IS_CURRENT, F.lit(False)
            ),
        )
        has_changed = any_of(
            differs(latest[name], candidate[name]) for name in tracked_cols
        )
        return (
            F.when(
                ~latest[IS_CURRENT].eqNullSafe(True),
                F.array_append(versions, candidate),
            )
            .when(
                has_changed,
                expired if policy.deferred else F.array_append(expired, candidate),
            )
            .otherwise(versions)
        )

    fields = [
        INSERTED,
        *[name for name in candidates.columns if name not in (key, INSERTED)],
    ]
    empty_history = F.array().cast(
        ArrayType(candidates.select(*fields).schema.toNullable())
    )
    runs_df = candidates.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_runs")
    )
    return runs_df.select(
        key, F.inline(F.aggregate("_runs", empty_history, apply_run))
    ).select(*candidates.columns)

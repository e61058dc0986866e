"""Backfill late-arriving rows into an SCD Type 2 history table."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.ingest.journal import SUCCESS, AuditRow, append_audit_rows
from wardledger.model import EXTRACT_DATE, Entity
from wardledger.operators.bloom import BloomFilter
from wardledger.operators.frames import union_all
from wardledger.operators.history import (
    EXPIRED,
    IMMEDIATE,
    INSERTED,
    IS_CURRENT,
    MergePolicy,
    build_scd2_versions,
    mark_as_current,
    run_winners,
)
from wardledger.operators.skew import fits_broadcast, with_key_hash
from wardledger.silver.conform import HISTORY_SPECS
from wardledger.silver.tables import (
    get_last_merged_date,
    merge_progress_marker,
    get_partitions_for_keys,
    get_or_create_silver_table,
)
from wardledger.sources.extracts import filter_by_extract_date
from wardledger.sources.watermark import INITIAL_WATERMARK
from wardledger.storage.scratch import materialize, materialize_and_measure
from wardledger.storage.table import ProgressMarker
from wardledger.storage.warehouse import Warehouse

# Used as both the datasource and the load type in a backfill's audit row.
BACKFILL = "backfill"


def backfill_late_rows(
    warehouse: Warehouse,
    entity: Entity,
    extracts_df: DataFrame,
    policy: MergePolicy = IMMEDIATE,
) -> list[date]:
    """Backfill already merged dates that have new rows, and return the unmerged dates in ascending order.

    `extracts_df` must contain all extracts to date. Late rows are detected from the row count that the table
    records for each extract date.
    """
    table = get_or_create_silver_table(warehouse, entity)
    last_merged_date = get_last_merged_date(warehouse, entity) or date.min
    count_markers = {
        day: ProgressMarker(f"rows of {day}", row_count)
        for day, row_count in extracts_df.groupBy(EXTRACT_DATE).count().collect()
    }
    recorded_positions = table.marks()
    updated_markers = {
        day: marker
        for day, marker in count_markers.items()
        if marker.position > recorded_positions.get(marker.job, 0)
    }
    if late_dates := [day for day in updated_markers if day <= last_merged_date]:
        is_late = F.col(EXTRACT_DATE).isin(late_dates)
        backfill(
            warehouse,
            entity,
            extracts_df.where(is_late),
            extracts_df.where(~is_late),
            policy,
        )
    if updated_markers:
        table.record(*updated_markers.values())
    return sorted(day for day in count_markers if day > last_merged_date)


def backfill(
    warehouse: Warehouse,
    entity: Entity,
    late_df: DataFrame,
    on_time_df: DataFrame,
    policy: MergePolicy = IMMEDIATE,
) -> DataFrame:
    """Rebuild the history as if `late_df` had arrived on time, and return the corrections.

    A row that was originally unchanged can become a change once a late row precedes it, so all versions of the
    late keys are rebuilt from `late_df` and `on_time_df`. Other keys are unaffected. The backfill is atomic,
    audited and idempotent.

    Each returned row has the version's columns, its `old_modified_date` and `new_modified_date`, and a `correction`:
    added, removed, redated, or revised if deduplication now selects a different row for that date.
    """
    spec = HISTORY_SPECS[entity]
    table = get_or_create_silver_table(warehouse, entity)
    checksum_expr = F.sum(F.xxhash64(*late_df.columns).cast("decimal(20,0)"))
    row_count, max_late_date, checksum = late_df.agg(
        F.count("*"), F.max(EXTRACT_DATE), checksum_expr
    ).first()
    last_merged_date = (
        get_last_merged_date(warehouse, entity) or INITIAL_WATERMARK.date()
    )
    conformed_df = spec.conform(late_df)
    keys_df, keys_size = materialize_and_measure(
        conformed_df.select(spec.key).where(F.isnotnull(spec.key)).distinct()
    )
    # Prefilter with a Bloom filter so that only likely matches are joined, however many late keys there are.
    bloom = BloomFilter.for_keys(warehouse.spark, keys_size.rows)
    bloom_bits_df = materialize(bloom.bits(with_key_hash(keys_df, [spec.key])))
    affected_partitions = get_partitions_for_keys(
        table, keys_df, spec.key, expired_too=True
    )
    existing_df, unaffected_df = bloom.divide(
        table.read(affected_partitions), [spec.key], bloom_bits_df
    )
    keys_df = (
        F.broadcast(keys_df) if fits_broadcast(warehouse.spark, keys_size) else keys_df
    )

    prefiltered_df, _ = bloom.divide(
        spec.conform(filter_by_extract_date(on_time_df, None, last_merged_date)),
        [spec.key],
        bloom_bits_df,
    )
    matched_df = prefiltered_df.join(keys_df, spec.key, "left_semi")
    deduplicated_df = mark_as_current(
        run_winners(conformed_df.unionByName(matched_df), spec.key, policy)
    )
    null_key_df = mark_as_current(spec.keyless(conformed_df)).select(
        *existing_df.columns
    )
    null_key_df = null_key_df.exceptAll(table.read(table.partitions_of(null_key_df)))
    rebuilt_df = materialize(
        null_key_df.unionByName(
            build_scd2_versions(deduplicated_df, spec.key, spec.tracked, policy)
        )
    )
    corrections_df, corrections_size = materialize_and_measure(
        _diff_versions(
            existing_df.join(keys_df, spec.key, "left_semi"), rebuilt_df, spec.key
        )
    )
    if corrections_size.rows:
        clustered_df = table.gathered(
            union_all([existing_df.join(keys_df, spec.key, "left_anti"), rebuilt_df])
        )
        marker = merge_progress_marker(max(last_merged_date, max_late_date))
        table.publish(
            table.prepare(
                affected_partitions,
                unaffected_df.unionByName(clustered_df),
                marker,
                clustered=True,
            )
        )
    audit_row = AuditRow(
        BACKFILL, table.name, BACKFILL, row_count, datetime.now(timezone.utc), SUCCESS
    )
    append_audit_rows(
        warehouse,
        [audit_row],
        ProgressMarker(f"{BACKFILL} {table.name} {checksum}", row_count),
    )
    return corrections_df


def _diff_versions(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    value_columns = [
        name
        for name in before_df.columns
        if name not in (key, INSERTED, EXPIRED, IS_CURRENT)
    ]
    old_df, new_df = (
        df.select(
            key,
            INSERTED,
            F.col(EXPIRED).alias(f"{side}_{EXPIRED}"),
            F.struct(*value_columns).alias(side),
        )
        for side, df in (("old", before_df), ("new", after_df))
    )
    correction = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~F.col(f"old_{EXPIRED}").eqNullSafe(F.col(f"new_{EXPIRED}")), "redated")
        .when(F.col("old") != F.col("new"), "revised")
    )
    return (
        old_df.join(new_df, [key, INSERTED], "full")
        .withColumns({"correction": correction, "version": F.coalesce("new", "old")})
        .where(F.isnotnull("correction"))
        .select(
            key, INSERTED, "correction", f"old_{EXPIRED}", f"new_{EXPIRED}", "version.*"
        )
    )

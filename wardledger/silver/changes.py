"""Change detection between extracts and audits of the SCD Type 2 merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.columns import (
    all_not_null,
    any_null,
    alias_columns,
    concat_matching_names,
)
from wardledger.functions.dates import millis_to_timestamp, utc_day
from wardledger.functions.money import as_doubles, to_money, or_zero, total
from wardledger.functions.text import hospital_from_label
from wardledger.model import (
    ENCOUNTERS,
    EXTRACT_DATE,
    HOSPITAL,
    PATIENTS,
    TRANSACTIONS,
    Entity,
)
from wardledger.operators.history import (
    DEFERRED,
    INSERTED,
    IS_CURRENT,
    build_scd2_versions,
    mark_as_current,
    run_winners,
)
from wardledger.operators.sequences import SkewAwareWindow
from wardledger.operators.skew import as_of_join, drop_unique_keys
from wardledger.operators.versions import (
    extract_order_window,
    get_ordering_columns,
    deduplicate_per_extract,
    get_max_per_key,
    get_latest_records,
)
from wardledger.silver.conform import HISTORY_SPECS


def count_rows_by_outcome(df: DataFrame, entity: Entity) -> DataFrame:
    """Count each extract's rows by outcome: duplicate, null key, superseded, new, changed or unchanged."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    # Rows with a null id form one group per extract, so they are counted in the same pass.
    deduplicated = get_max_per_key(
        distinct_rows,
        [*entity.key, EXTRACT_DATE],
        entity.attributes,
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
    )
    attributes = F.struct(*entity.attributes)
    compared = deduplicated.withColumn(
        "unchanged", attributes == F.lag(attributes).over(extract_order_window(entity))
    )
    has_key = F.isnotnull(entity.id)
    variant_count = F.col("variants")
    is_unchanged = F.col("unchanged")
    return compared.groupBy(HOSPITAL, EXTRACT_DATE).agg(
        F.sum("copies").alias("source_rows"),
        F.sum(F.col("copies") - variant_count).alias("repeated_rows"),
        total(F.when(~has_key, variant_count)).alias("null_key_rows"),
        total(F.when(has_key, variant_count - 1)).alias("superseded_rows"),
        F.count_if(has_key & is_unchanged.isNull()).alias("new_keys"),
        F.count_if(has_key & ~is_unchanged).alias("changed_keys"),
        F.count_if(has_key & is_unchanged).alias("unchanged_keys"),
    )


def find_key_conflicts(df: DataFrame, entity: Entity) -> DataFrame:
    """Find keys with conflicting rows within an extract and list the columns that differ."""
    key = [*entity.key, EXTRACT_DATE]
    keyed_rows = df.where(all_not_null(*entity.key)).select(*key, *entity.attributes)
    # min and max ignore nulls, so wrap each column in a struct to treat null as a distinct value.
    conflict_conditions = {
        name: F.min(F.struct(name)) != F.max(F.struct(name))
        for name in entity.attributes
    }
    return (
        drop_unique_keys(keyed_rows, key)
        .distinct()
        .groupBy(F.lit(entity.name).alias("entity"), *key)
        .agg(
            F.count("*").alias("variants"),
            concat_matching_names(conflict_conditions).alias("differing_columns"),
        )
        .where(F.col("variants") > 1)
        .withColumnRenamed(entity.id, "record_id")
    )


def get_field_changes(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per field that changed between a record's deduplicated rows in consecutive extracts.

    `is_untracked` flags changes that create no new version and are therefore missing from the silver history.
    """
    spec = HISTORY_SPECS[entity]
    fields = [name for name in entity.attributes if name != "modified_date"]
    tracked_columns = [name for name in entity.attributes if name not in spec.untracked]
    tracked_values = F.struct(
        *tracked_columns, any_null(entity.required).alias("is_quarantined")
    )
    compared = deduplicate_per_extract(df, entity, *entity.attributes).withColumns(
        {
            "old": F.lag(F.struct(*fields)).over(extract_order_window(entity)),
            "is_untracked": tracked_values
            == F.lag(tracked_values).over(extract_order_window(entity)),
        }
    )
    change_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in fields
    ]
    return (
        compared.where(F.isnotnull("old"))
        .select(
            *entity.key,
            EXTRACT_DATE,
            F.inline(F.array(*change_structs)),
            "is_untracked",
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def find_deferred_merge_losses(df: DataFrame, entity: Entity) -> DataFrame:
    """Find records whose latest source state is not current in a history built with the deferred merge.

    `loss` is 'missing' if a change expired the record and no later run reinserted it, and 'outdated' if
    a change from or to null went undetected. Resending the records does not fix the 'outdated' case.
    """
    spec = HISTORY_SPECS[entity]
    record_id = spec.column(entity.id)
    id_columns = [spec.key, HOSPITAL, record_id]
    deduplicated = run_winners(spec.conform(df), spec.key).select(
        *id_columns, INSERTED, *spec.tracked
    )
    tracked_values = F.struct(*spec.tracked)
    latest_first_window = Window.partitionBy(spec.key).orderBy(F.desc(INSERTED))
    all_runs_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changed_records = (
        deduplicated.withColumn(
            "up_to_date",
            tracked_values == F.first(tracked_values).over(latest_first_window),
        )
        .withColumn("never_changed", F.bool_and("up_to_date").over(all_runs_window))
        .where(~F.col("never_changed"))
    )
    is_outdated = F.col(IS_CURRENT) & ~F.col("up_to_date")
    loss_type = F.when(~F.bool_or(IS_CURRENT), "missing").when(
        F.bool_or(is_outdated), "outdated"
    )
    return (
        build_scd2_versions(
            mark_as_current(changed_records), spec.key, spec.tracked, DEFERRED
        )
        .groupBy(*id_columns)
        .agg(loss_type.alias("loss"))
        .where(F.isnotnull("loss"))
        .withColumn(HOSPITAL, F.coalesce(hospital_from_label(HOSPITAL), HOSPITAL))
        .select(
            F.lit(entity.name).alias("entity"),
            HOSPITAL,
            F.col(record_id).alias("record_id"),
            "loss",
        )
    )


def build_event_time_history(
    df: DataFrame, entity: Entity, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_columns`, ordered by source modification time.

    The silver history uses arrival order. Using event time puts late or resent rows in the correct position.
    An invalid `modified_date`, such as one in nanoseconds, is still used for ordering but yields a null timestamp.
    """
    key = [*entity.key, "modified_date"]
    tiebreakers = [
        EXTRACT_DATE,
        *[
            name
            for name in get_ordering_columns(entity, tracked_columns)
            if name not in key
        ],
    ]
    deduplicated = get_max_per_key(
        df.where(all_not_null(*key)), key, tiebreakers
    ).select(*key, *tracked_columns)
    versions = (
        SkewAwareWindow.of(deduplicated, entity.key, ["modified_date"])
        .with_previous("before", F.struct(*tracked_columns))
        .where(~F.struct(*tracked_columns).eqNullSafe(F.col("before")))
        .with_running_sum("version_number", F.lit(1))
        .with_next("replaced_at", "modified_date")
    )
    return versions.rows.select(
        *entity.key,
        "version_number",
        *tracked_columns,
        millis_to_timestamp("modified_date").alias("valid_from"),
        millis_to_timestamp("replaced_at").alias("valid_to"),
        F.isnull("replaced_at").alias("is_current"),
    )


def contact_details_at_visit(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Join each visit to the patient's address and phone number as of the end of that day."""
    visits = get_latest_records(
        encounters, ENCOUNTERS, "patient_id", "encounter_date"
    ).select(*ENCOUNTERS.key, "patient_id", utc_day("encounter_date").alias("day"))
    tiebreakers = [name for name in PATIENTS.attributes if name != "modified_date"]
    latest_per_day = get_max_per_key(
        patients.withColumn("day", utc_day("modified_date")),
        [*PATIENTS.key, "day"],
        ["modified_date", EXTRACT_DATE, *tiebreakers],
    )
    contact_details = latest_per_day.select(
        *PATIENTS.key,
        "day",
        F.col("modified_date").alias("patient_modified_date"),
        "address",
        "phone_number",
    )
    return as_of_join(visits, contact_details, PATIENTS.key, "day").withColumnRenamed(
        "day", "encounter_day"
    )


def restated_financials(transactions: DataFrame) -> DataFrame:
    """Compute each hospital's financial totals as of every extract date.

    Each version of a charge contributes its delta from the previous version, so one pass covers all dates.
    """
    # Rows with a null id contribute zero, but their hospital and extract date must still appear in the report.
    deduplicated = get_max_per_key(
        transactions,
        [*TRANSACTIONS.key, EXTRACT_DATE],
        get_ordering_columns(TRANSACTIONS, ["paid_amount"]),
    )
    metrics = {
        "transaction_count": F.lit(1),
        "billed": to_money("amount"),
        "paid": to_money("paid_amount"),
    }
    charge_metrics = deduplicated.withColumns(
        {
            name: or_zero(F.when(F.isnotnull(TRANSACTIONS.id), value))
            for name, value in metrics.items()
        }
    )
    deltas = (
        charge_metrics.withColumns(
            {
                name: F.col(name)
                - or_zero(F.lag(name).over(extract_order_window(TRANSACTIONS)))
                for name in metrics
            }
        )
        .groupBy(HOSPITAL, F.col(EXTRACT_DATE).alias("as_of_date"))
        .agg(*alias_columns({name: F.sum(name) for name in metrics}))
    )
    date_spine = (
        transactions.agg(
            F.collect_set(HOSPITAL).alias("hospitals"),
            F.collect_set(EXTRACT_DATE).alias("days"),
        )
        .select(F.explode("hospitals").alias(HOSPITAL), "days")
        .select(HOSPITAL, F.explode("days").alias("as_of_date"))
    )
    date_window = Window.partitionBy(HOSPITAL).orderBy("as_of_date")
    return (
        date_spine.join(deltas, [HOSPITAL, "as_of_date"], "left")
        .withColumns({name: or_zero(F.sum(name).over(date_window)) for name in metrics})
        .withColumn("outstanding", F.col("billed") - F.col("paid"))
        .withColumn(
            "outstanding_change",
            F.col("outstanding") - F.lag("outstanding").over(date_window),
        )
        .select(
            HOSPITAL,
            "as_of_date",
            "transaction_count",
            *as_doubles("billed", "paid", "outstanding", "outstanding_change"),
        )
    )

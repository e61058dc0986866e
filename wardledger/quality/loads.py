"""Load job monitoring based on audit and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.dates import parse_utc_timestamp, utc_day
from wardledger.functions.money import or_zero, safe_divide
from wardledger.ingest.journal import ERROR, SUCCESS


def detect_load_anomalies(
    audit_logs: DataFrame, lookback_days: int = 7, threshold_factor: int = 3
) -> DataFrame:
    """Flag daily loads that are missing, failed, or off the rolling mean row count by more than `threshold_factor`."""
    table_key = ["datasource", "tablename"]
    rows_loaded = F.sum(F.when(F.col("status") == SUCCESS, or_zero("recordcount")))
    daily_loads = (
        audit_logs.distinct()
        .groupBy(*table_key, utc_day(F.unix_millis("loadtimestamp")).alias("load_day"))
        .agg(rows_loaded.alias("rows_loaded"), F.count("*").alias("attempts"))
    )
    date_spine = (
        daily_loads.groupBy(*table_key)
        .agg(F.min("load_day").alias("first_day"))
        .withColumn("last_day", daily_loads.agg(F.max("load_day")).scalar())
        .select(
            *table_key, F.explode(F.sequence("first_day", "last_day")).alias("load_day")
        )
    )
    lookback_window = (
        Window.partitionBy(*table_key)
        .orderBy("load_day")
        .rowsBetween(-lookback_days, -1)
    )
    # Compare whole numbers so that rounding cannot trigger an alert for a load exactly on a threshold.
    row_count = F.col("rows_loaded").cast("decimal(20,0)")
    recent_rows = F.sum(row_count).over(lookback_window)
    recent_loads = F.count(row_count).over(lookback_window)
    alert = (
        F.when(F.isnull("attempts"), "missing")
        .when(row_count.isNull(), "failed")
        .when(row_count * recent_loads * threshold_factor < recent_rows, "low")
        .when(row_count * recent_loads > recent_rows * threshold_factor, "high")
    )
    rolling_mean = safe_divide(recent_rows, recent_loads)
    return (
        date_spine.join(daily_loads, [*table_key, "load_day"], "left")
        .select(
            *table_key,
            "load_day",
            alert.alias("alert"),
            "rows_loaded",
            rolling_mean.alias("usual_rows"),
        )
        .where(F.isnotnull("alert"))
    )


def summarize_events(events: DataFrame) -> DataFrame:
    """Count distinct events per day and table, with the first line of the last error. Skip unparseable timestamps."""
    is_error = F.col("event_type") == ERROR
    last_error = F.max(F.when(is_error, F.struct("time", "event_message")))[
        "event_message"
    ]
    return (
        events.distinct()
        .withColumn("time", parse_utc_timestamp("event_time"))
        .where(F.isnotnull("time"))
        .groupBy(utc_day(F.unix_millis("time")).alias("event_day"), "event_table")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == SUCCESS).alias("success_count"),
            F.count_if(is_error).alias("error_count"),
            F.min("time").alias("first_event"),
            F.max("time").alias("last_event"),
            F.substring_index(last_error, "\n", 1).alias("last_error"),
        )
    )

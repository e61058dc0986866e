"""Schema drift detection: compare the inferred schema of the landed JSON with the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.ingest.bronze import FEEDS, bronze_name
from wardledger.operators.frames import create_small_df
from wardledger.sources.delivered_files import FILE_PATH, LINE_TEXT
from wardledger.sources.fields import field_name
from wardledger.sources.json_lines import RECORD, with_record
from wardledger.sources.landing import is_live, live_folder

# Parsing values as text strips the quotes from strings, so prefix strings with a marker to distinguish "12" from 12.
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRING_MARKER = "s"


def infer_fields(lines: DataFrame) -> DataFrame:
    """Compute row counts and infer the type of every top-level field in each bronze table, without sampling."""
    folder_to_table = F.create_map(
        *[
            F.lit(text)
            for h, entity in FEEDS
            for text in (live_folder(h, entity.name), bronze_name(h, entity))
        ]
    )
    table_name = F.try_element_at(folder_to_table, F.substring_index(FILE_PATH, "/", 3))
    marked_line = F.regexp_replace(
        LINE_TEXT, _JSON_STRING, f'"{_STRING_MARKER}$1"'
    ).alias(LINE_TEXT)
    bronze_lines = lines.where(is_live() & table_name.isNotNull()).select(
        table_name.alias("bronze_table"), marked_line
    )
    type_counts = (
        with_record(bronze_lines, "map<string,string>")
        .select("bronze_table", F.inline(_last_entry_per_key(F.col(RECORD))))
        .groupBy(
            "bronze_table",
            F.substr("key", F.lit(2)).alias("field_name"),
            _infer_value_type(F.col("value")).alias("kind"),
        )
        .count()
    )
    value_type = F.col("kind")
    common_type = (
        F.when(F.min(value_type) == F.max(value_type), F.min(value_type))
        .when(F.bool_and(value_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    inferred_fields = type_counts.groupBy("bronze_table", "field_name").agg(
        F.sum("count").alias("present_rows"),
        F.sum(F.when(value_type.isNull(), F.col("count")).otherwise(0)).alias(
            "null_rows"
        ),
        common_type.alias("inferred_type"),
    )
    declared_fields = create_small_df(
        lines.sparkSession,
        [
            (bronze_name(hospital, entity), field_name(name), spark_type)
            for hospital, entity in FEEDS
            for name, spark_type in hospital.column_types(entity).items()
        ],
        "bronze_table string, field_name string, declared_type string",
    )
    return inferred_fields.join(declared_fields, ["bronze_table", "field_name"], "left")


def _last_entry_per_key(record: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last occurrence of each duplicate key."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == F.size(keys) - index,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def _infer_value_type(value: Column) -> Column:
    """Infer the Spark type of a JSON value. Returns null for JSON null."""
    return (
        F.when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(~value.contains(".") & value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )

"""Incremental extraction from a table whose modification date is stored as a string."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import text_date
from wardledger.sources.json_lines import write_json_lines
from wardledger.storage.warehouse import Warehouse


def extract_since_watermark(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    watermark_column: str,
    first_watermark: date,
) -> DataFrame:
    """Land rows whose `watermark_column` is a valid date after the stored watermark, then advance the watermark.

    Zero dates and other unparseable strings are excluded regardless of sort order. The next watermark is the
    latest date in the data, not the load time. It is saved only after the rows are written, so a failed run is
    reprocessed in full. Returns the landed rows with `modified_day` and `next_watermark`.
    """
    spark = warehouse.spark
    watermark_table = warehouse.table(f"watermarks_{table_name}").create(
        "watermark date"
    )
    watermark = (
        watermark_table.read().agg(F.max("watermark")).first()[0] or first_watermark
    )
    folder = warehouse.path("landing", "increments", table_name)
    path = f"{folder}/{table_name}_{len(warehouse.files.names(folder)) + 1:06d}.json"
    with warehouse.staging_folder() as staging:
        write_json_lines(
            df.where(text_date(watermark_column) > watermark), f"{staging}/rows"
        )
        warehouse.files.move(f"{staging}/rows", path)

    landed = (
        spark.read.schema(df.schema)
        .json(path)
        .withColumn("modified_day", text_date(watermark_column))
    )
    watermark_table.append(
        landed.agg(F.max("modified_day").alias("watermark")).dropna()
    )
    return landed.withColumn(
        "next_watermark", watermark_table.read().agg(F.max("watermark")).scalar()
    )

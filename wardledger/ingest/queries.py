"""Pre-load queries that run on a folder of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from wardledger.ingest.schema_drift import infer_fields
from wardledger.ingest.text_watermark import extract_since_watermark
from wardledger.model import EXTRACT_DATE
from wardledger.sources.extracts import SOURCE_FILE, Extracts
from wardledger.storage.warehouse import Warehouse


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the landed JSON with its inferred and declared types to detect schema drift."""
    return infer_fields(Extracts(spark, data_dir).table("landing_lines"))


def incremental_extract_zero_dates(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_watermark: date = date(2025, 12, 1),
) -> DataFrame:
    """Land claims modified since the watermark, based on a date string that may be a zero date or unparseable."""
    claims = Extracts(spark, data_dir).table("claims").drop(EXTRACT_DATE)
    landed = extract_since_watermark(
        Warehouse(spark, root), "claims", claims, "modified_date", first_watermark
    )
    return landed.select(
        "claim_id",
        SOURCE_FILE,
        "transaction_id",
        "claim_status",
        "claim_amount",
        "paid_amount",
        "modified_day",
        "next_watermark",
    )

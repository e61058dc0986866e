"""Queries that build gold tables from an extract directory.

Each query first refreshes the silver tables it reads. Tables are stored under `root`, or in a
new warehouse in shared storage if `root` is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from wardledger.gold.provider_totals import (
    compare_totals,
    get_totals_table,
    update_provider_totals,
)
from wardledger.model import HOSPITAL, HOSPITALS, TRANSACTIONS
from wardledger.operators.frames import union_all
from wardledger.silver.load import load_silver
from wardledger.sources.extracts import Extracts, get_extract_dates
from wardledger.storage.warehouse import Warehouse


def gold_provider_totals_incremental(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the latest extract to the stored provider totals and return the updated totals with their deltas."""
    warehouse = Warehouse(spark, root)
    transactions = Extracts(spark, data_dir).rows(TRANSACTIONS)
    totals_table = get_totals_table(warehouse)
    previous_totals = totals_table.read()
    for extract_date in get_extract_dates(transactions)[-2:]:
        previous_totals = totals_table.read()
        update_provider_totals(warehouse, transactions, extract_date)
    return compare_totals(previous_totals, totals_table.read())

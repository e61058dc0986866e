"""The end-to-end daily job, run on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from wardledger.model import ENTITIES
from wardledger.silver.conform import HISTORY_SPECS
from wardledger.silver.tables import get_or_create_silver_table
from wardledger.sources.extracts import Extracts, get_extract_dates
from wardledger.sources.watermark import INITIAL_WATERMARK
from wardledger.storage.warehouse import Warehouse

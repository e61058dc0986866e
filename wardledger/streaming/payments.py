"""Daily cash collections, aggregated from the transaction stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import all_not_null
from wardledger.functions.dates import utc_day
from wardledger.functions.money import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    as_doubles,
    to_money,
)
from wardledger.model import EXTRACT_DATE, HOSPITAL, TRANSACTIONS
from wardledger.operators.frames import create_small_df
from wardledger.operators.live_totals import add_to_totals
from wardledger.sources.extracts import get_extract_dates
from wardledger.storage.table import ProgressMarker
from wardledger.storage.warehouse import Warehouse
from wardledger.streaming.job import (
    ExtractStreams,
    StreamJob,
    deduplicate_across_batches,
)


class DailyCollections(StreamJob):
    """Maintains payment counts and totals per hospital and day, deduplicating resent payments.

    Extracts must arrive in ascending order. Payments extracted more than `allowed_lateness_days` after their
    paid date are quarantined. The initial load is exempt because it backfills the full history.
    """

    name = "daily_collections"

    def __init__(self, warehouse: Warehouse, allowed_lateness_days: int = 62) -> None:
        super().__init__(warehouse)
        self.open_days = allowed_lateness_days
        self.totals = warehouse.table(self.name).create(
            f"hospital_source string, paid_day date, payment_count bigint, collected {MONEY_TOTAL_TYPE}"
        )
        self.payments = warehouse.table(f"{self.name}_payments").create(
            f"hospital_source string, transaction_id string, paid_day date, collected {MONEY_TYPE}",
            partition_by="unix_date(paid_day) div 32",
        )
        self.first_load = warehouse.table(f"{self.name}_first_load")
        self.too_late = warehouse.quarantine(self.name)

    def watch(self, folder: str, **options: str) -> DataFrame:
        """Stream all transactions. Unpaid rows are kept because they may be the only record of the initial load date."""
        transactions_df = ExtractStreams(self.spark, folder, **options).rows(
            TRANSACTIONS
        )
        return transactions_df.select(
            *TRANSACTIONS.key, EXTRACT_DATE, "modified_date", "paid_date", "paid_amount"
        )

    def apply(self, batch_df: DataFrame, mark: ProgressMarker) -> None:
        extract_dates = get_extract_dates(batch_df)
        if not extract_dates:
            return
        if not self.first_load.exists():
            self.first_load.replace(
                create_small_df(self.spark, [extract_dates[:1]], f"{EXTRACT_DATE} date")
            )
        first_load_date = self.first_load.read().first()[EXTRACT_DATE]

        def is_within_allowed_lateness(extract_date: Column) -> Column:
            return (extract_date == first_load_date) | (
                F.col("paid_day") >= F.date_sub(extract_date, self.open_days)
            )

        paid_df = batch_df.withColumns(
            {"paid_day": utc_day("paid_date"), "collected": to_money("paid_amount")}
        ).where(all_not_null(TRANSACTIONS.id, "paid_day") & (F.col("collected") != 0))
        is_on_time = is_within_allowed_lateness(F.col(EXTRACT_DATE))
        self.too_late.append(paid_df.where(~is_on_time).select(*batch_df.columns), mark)
        payments_df = paid_df.where(is_on_time).select(
            *TRANSACTIONS.key, "paid_day", "collected"
        )
        with deduplicate_across_batches(
            self.payments, payments_df, mark
        ) as new_payments_df:
            increments_df = new_payments_df.select(
                HOSPITAL, "paid_day", F.lit(1).alias("payment_count"), "collected"
            )
            add_to_totals(self.totals, increments_df, [HOSPITAL, "paid_day"], mark)

    def result(self) -> DataFrame:
        return self.totals.read().select(
            HOSPITAL, "paid_day", "payment_count", *as_doubles("collected")
        )

"""Provider totals, updated incrementally from each extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.columns import alias_columns
from wardledger.functions.money import MONEY_TOTAL_TYPE, as_doubles, to_money, total
from wardledger.model import EXTRACT_DATE, HOSPITAL, TRANSACTIONS
from wardledger.operators.frames import union_all
from wardledger.operators.live_totals import LiveTotals
from wardledger.operators.versions import get_latest_records
from wardledger.sources.extracts import filter_by_extract_date
from wardledger.storage.table import ProgressMarker, Table
from wardledger.storage.warehouse import Warehouse

_JOB_NAME = "provider totals"
_GROUP_KEYS = [HOSPITAL, "provider_id"]
_COLUMNS = ["provider_id", "amount", "paid_amount"]
_SCHEMA = (
    "hospital_source string, provider_id string, transaction_count bigint, "
    f"billed {MONEY_TOTAL_TYPE}, paid {MONEY_TOTAL_TYPE}"
)


def get_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold_provider_totals").create(_SCHEMA)


def update_provider_totals(
    warehouse: Warehouse, transactions: DataFrame, end_date: date
) -> None:
    """Apply unprocessed extracts through `end_date` to the stored totals."""
    charges_table = warehouse.table("gold_provider_totals_charges")
    new_transactions = filter_by_extract_date(
        transactions, charges_table.last_day(_JOB_NAME), end_date
    )
    # Extracts are applied in order, so stamping changes with `end_date` is enough to supersede stored charges.
    changes = get_latest_records(new_transactions, TRANSACTIONS, *_COLUMNS).withColumn(
        EXTRACT_DATE, F.lit(end_date)
    )
    LiveTotals(
        latest=charges_table,
        totals=get_totals_table(warehouse),
        key=TRANSACTIONS.key,
        order=[EXTRACT_DATE, *_COLUMNS],
        group=_GROUP_KEYS,
        measures={
            "transaction_count": F.lit(1),
            "billed": to_money("amount"),
            "paid": to_money("paid_amount"),
        },
    ).apply(changes, ProgressMarker.of_day(_JOB_NAME, end_date))


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the updated totals and their deltas for each provider with charges in either snapshot."""
    delta_to_measure = {
        "count_change": "transaction_count",
        "billed_change": "billed",
        "paid_change": "paid",
    }
    has_charges = F.col("transaction_count") > 0
    additions = after.where(has_charges).withColumns(
        {delta: F.col(name) for delta, name in delta_to_measure.items()}
    )
    retractions = before.where(has_charges).select(
        *_GROUP_KEYS,
        *alias_columns(
            {delta: -F.col(name) for delta, name in delta_to_measure.items()}
        ),
    )
    return (
        union_all([additions, retractions])
        .groupBy(*_GROUP_KEYS)
        .agg(
            *alias_columns(
                {
                    name: total(name)
                    for name in [*delta_to_measure.values(), *delta_to_measure]
                }
            )
        )
        .select(
            *_GROUP_KEYS,
            "transaction_count",
            *as_doubles("billed", "paid"),
            "count_change",
            *as_doubles("billed_change", "paid_change"),
        )
    )

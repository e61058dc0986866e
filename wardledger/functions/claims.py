"""Parsers for raw claim columns, which all arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.dates import text_date
from wardledger.functions.money import text_money
from wardledger.functions.text import folded

APPROVED = "approved"
DENIED = "denied"
PENDING = "pending"
DECIDED_STATUSES = (APPROVED, DENIED)
KNOWN_STATUSES = (*DECIDED_STATUSES, PENDING)

COST_SHARE_COLUMNS = ("deductible", "coinsurance", "copay")
CLAIM_AMOUNT_COLUMNS = ("claim_amount", "paid_amount", *COST_SHARE_COLUMNS)
CLAIM_DATE_COLUMNS = ("modified_date", "service_date", "claim_date", "insert_date")

_COLUMN_PARSERS = (
    dict.fromkeys(CLAIM_AMOUNT_COLUMNS, text_money)
    | dict.fromkeys(CLAIM_DATE_COLUMNS, text_date)
    | {"claim_status": folded}
)


def typed_claim_columns(*col_names: str) -> dict[str, Column]:
    """Parse amounts and dates (null if invalid) and normalize the status. Other columns pass through unchanged."""
    return {name: _COLUMN_PARSERS.get(name, F.col)(name) for name in col_names}

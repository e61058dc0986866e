"""Registry of queries and streaming jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from wardledger.model import PATIENTS, TRANSACTIONS
from wardledger.storage.warehouse import Warehouse
from wardledger.streaming.bronze import BronzeClaims, BronzeTransactions
from wardledger.streaming.claims import (
    ChargeClaimMatches,
    PayorClaimStatus,
    PendingClaimAlerts,
)
from wardledger.streaming.episodes import CareEpisodes
from wardledger.streaming.job import StreamJob
from wardledger.streaming.payments import DailyCollections
from wardledger.streaming.records import LatestRows, LiveHistory

QUERY_PACKAGES = (
    "ingest",
    "plans",
    "silver",
    "gold",
    "quality",
    "analytics",
    "identity",
    "predictions",
)

# Streaming jobs, keyed by target table name.
STREAM_JOBS: dict[str, Callable[[Warehouse], StreamJob]] = {
    "bronze_claims": BronzeClaims,
    "bronze_transactions": BronzeTransactions,
    "latest_transactions": partial(LatestRows, entity=TRANSACTIONS),
    "live_patients_history": partial(LiveHistory, entity=PATIENTS),
    "payor_claim_status": PayorClaimStatus,
    "daily_collections": DailyCollections,
    "charge_claim_matches": ChargeClaimMatches,
    "pending_claim_alerts": PendingClaimAlerts,
    "care_episodes": CareEpisodes,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each `queries` module by name. All take a SparkSession and an input directory."""
    modules = [
        import_module(f"wardledger.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }

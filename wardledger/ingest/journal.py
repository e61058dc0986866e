"""Audit table and event log for the load jobs."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from wardledger.operators.frames import create_small_df
from wardledger.storage.table import ProgressMarker, Table
from wardledger.storage.warehouse import Warehouse

INFO = "INFO"
SUCCESS = "SUCCESS"
ERROR = "ERROR"
FAILED = "FAILED"

AUDIT_SCHEMA = (
    "datasource string, tablename string, loadtype string, recordcount bigint, "
    "loadtimestamp timestamp, status string"
)
EVENT_SCHEMA = (
    "event_time string, event_type string, event_message string, event_table string"
)

_logger = logging.getLogger(__name__)

# Concurrent jobs share the audit table, which supports only one writer at a time.
_audit_lock = threading.Lock()


class AuditRow(NamedTuple):
    """The outcome of loading one table."""

    datasource: str
    tablename: str | None
    loadtype: str | None
    recordcount: int | None
    loadtimestamp: datetime
    status: str


def get_audit_table(warehouse: Warehouse) -> Table:
    return warehouse.table("audit_logs").create(AUDIT_SCHEMA)


def event_table(warehouse: Warehouse) -> Table:
    return warehouse.table("run_logs").create(EVENT_SCHEMA)


def append_audit_rows(
    warehouse: Warehouse,
    rows: Sequence[AuditRow],
    progress_marker: ProgressMarker | None = None,
) -> None:
    with _audit_lock:
        get_audit_table(warehouse).append(
            create_small_df(warehouse.spark, rows, AUDIT_SCHEMA).coalesce(1),
            progress_marker,
        )


class RunLog:
    """Context manager that buffers a run's events and writes them on exit, even if the run fails.

    Events are logged immediately. On exit they are appended to the `run_logs` table and written as JSON under `logs/`.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._events: list[tuple[str, str, str, str | None]] = []

    def add(self, event_type: str, message: str, table: str | None = None) -> None:
        _logger.log(logging.ERROR if event_type == ERROR else logging.INFO, message)
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        self._events.append(
            (now.isoformat(timespec="microseconds"), event_type, message, table)
        )

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._events:
            return
        events = create_small_df(
            self._warehouse.spark, self._events, EVENT_SCHEMA
        ).coalesce(1)
        event_table(self._warehouse).append(events)
        file_name = (
            f"run_{datetime.now(timezone.utc):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}.json"
        )
        events.write.json(
            self._warehouse.path("logs", file_name), ignoreNullFields=False
        )

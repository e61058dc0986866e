"""Small extracts covering the edge cases the source feeds allow. All names, numbers and addresses are synthetic.

Values are drawn from small pools to produce id collisions, ties, and key skew (a third of the rows share one key).
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardledger import model
from wardledger.sources.extracts import EXTRACT_SCHEMAS

MILLIS_PER_DAY = 86_400_000
EXTRACT_DAYS = [
    date(2025, 8, 1),
    date(2025, 9, 1),
    date(2025, 10, 15),
    date(2025, 12, 1),
    date(2026, 1, 1),
]

EDGE_CASE_TEXTS = [
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#hash",
    "Ünï😀",
    "NULL",
    "\\N",
]
AMOUNTS = [
    10.0,
    10.0,
    10.0,
    12.34,
    0.01,
    0.0,
    -20.5,
    99.99,
    5000.0,
    987654321.09,
    float("nan"),
    float("inf"),
]
TEXT_AMOUNTS = [
    "10.00",
    "10",
    " 12.34 ",
    "+7.5",
    "0.00",
    "-3.00",
    "1.005",
    "400.00",
    "999999999999.99",
]
BAD_AMOUNTS = [
    "1234567890123",
    "$12.00",
    "1,250.00",
    "N/A",
    "1e3",
    ".5",
    "5.",
    "12.00\n",
]
BAD_DATES = [
    "0000-00-00",
    "2025-02-30",
    "11/03/2025",
    "2025-1-5",
    "0000-01-01",
    "2025-12-05\n",
    "2025-12-05T01:00",
]
STATUSES = [
    "Approved",
    "Approved",
    "Denied",
    "Pending",
    "Pending",
    " DENIED ",
    "approved",
    "Void",
    "Pending\t",
]
CLAIMS_FILES = [
    *["hospital1_claims.csv", "hospital2 claims+1 (50%).csv"] * 4,
    "hospital2_then_hospital1.csv",
    "hospital1_resend.csv",
    "Hospital2_ünï.csv",
    "_clearinghouse.csv",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def millis(day: date) -> int:
    return (day - date(1970, 1, 1)).days * MILLIS_PER_DAY


def build_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from `rows` using the extract table's schema. Missing values become null."""
    fields = [
        column.replace("`", "").split()
        for column in EXTRACT_SCHEMAS[table_name].split(", ")
    ]
    return pa.Table.from_pylist(
        list(rows), pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    )


def write_extracts(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all extract tables to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in EXTRACT_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

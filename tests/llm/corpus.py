"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.operators.frames import create_small_df

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "spans",
    "pii_spans",
    "removed_spans",
    "document",
    "row",
    "count",
    "fingerprint",
    "label",
    "ids",
    "length",
    "start",
    "end",
    "word",
    "raw",
    "block",
    "cell",
    "rank",
)


def random_text(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, non-ASCII text, very long words and texts, and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, "A text without an id."),
        (903, "One"),
        (904, "Twice the same row."),
        (904, "Twice the same row."),
        (904, "The same id, another text."),
        (-905, "ÉCOLE École école 日本語のテキスト。 😀 nul\x00byte İ ß x　 y \x85 z"),
        (906, "w" * 30_000),
        (2**62, random_text(random.Random(0), 30_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame that includes `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

"""Tests that winnowing finds the same overlaps as a brute-force comparison of all windows. All texts are synthetic."""

from __future__ import annotations

import random
from importlib.resources import files

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from wardledger.llm import decontamination, queries
from wardledger.llm.decontamination import BenchmarkIndex
from wardledger.operators.frames import create_small_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


def reference_overlap(doc_id, text, items, window_words):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in [
        (item_id, tokenize_words(item_text, WORD_PATTERN))
        for item_id, item_text in items
    ]:
        size = min(len(item_words), window_words)
        windows = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in windows
        ):
            hit_positions.update(range(i, i + size))
            matched_item_ids.add(item_id)
    starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
    ends = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        list(zip(starts, ends, strict=True)),
        sorted(matched_item_ids - {None}),
    )


@pytest.mark.parametrize(
    "gram_words, bitmap_bits",
    [(3, 2**28), (1, 64)],
    ids=["sparse bitmap", "full bitmap"],
)
def test_overlaps_match_brute_force(spark, monkeypatch, gram_words, bitmap_bits):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "bé", "7"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    long_doc_suffix = " ".join(edge_case_documents()[-1][1].split()[-7:])
    items = [*enumerate(map(make_text, [4, 5, 6, 7, 12, 40, 40])), (3, make_text(9))]
    items += [(None, "an id"), (20, None), (21, "?"), (22, long_doc_suffix)]
    rows = [
        *enumerate(make_text(rng.randrange(30)) for _ in range(80)),
        *edge_case_documents(),
    ]
    index = BenchmarkIndex.build(benchmark(spark, items), 7, gram_words)
    docs = documents(spark, rows)
    expected = [reference_overlap(*row, items, 7) for row in rows]
    assert collect_sorted_rows(index.overlaps(docs)) == sort_rows(expected)
    clean_df = index.drop_contaminated(docs)
    clean_rows = [
        row for row, overlap in zip(rows, expected, strict=True) if not overlap[2]
    ]
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_empty_tables_have_no_overlaps(spark):
    index = BenchmarkIndex.build(benchmark(spark, []))
    assert collect_sorted_rows(
        index.overlaps(documents(spark, [(1, "two words")]))
    ) == [(1, 2, 0, [], [])]
    assert index.overlaps(documents(spark, [])).isEmpty()


def test_overlap_report_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
        )
    reference_sql = (
        files("wardledger.llm") / "sql" / "benchmark_overlaps.sql"
    ).read_text()
    assert_same_rows(
        queries.benchmark_overlaps(spark, sample_dir),
        pa.table(connection.sql(reference_sql)),
    )

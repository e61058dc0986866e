"""Tests for tokenization, bin completion and sequence packing. All texts are synthetic."""

from __future__ import annotations

import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, sort_rows, edge_case_documents, random_text
from tests.support import collect_sorted_rows
from wardledger.llm import queries, tokenizing
from wardledger.llm.bin_completion import (
    BinCompletion,
    best_fit_decreasing,
    bin_count_lower_bound,
)
from wardledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from wardledger.operators.frames import create_small_df


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def brute_force_min_bins(lengths, capacity):
    @cache
    def min_bins(i, loads):
        if i == len(lengths):
            return len(loads)
        options = [
            (*loads[:n], load + lengths[i], *loads[n + 1 :])
            for n, load in enumerate([*loads, 0])
        ]
        return min(
            min_bins(i + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return min_bins(0, ())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 5000)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = tokenizing.Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    parts = [
        *"    \n\n\t\r\x0b\x1c\x00\x85\xa0   　é©’日😀.1",
        "the",
        "'s",
        "'",
        "<|endoftext|>",
    ]
    for batch_size in [0, 1, *[60] * 30]:
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(batch_size)
        ]
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(list(map(str.encode, texts))).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.integers(5, 16), max_size=12), st.lists(st.integers(1, 30), max_size=2)
)
def test_bin_completion_finds_the_optimum(medium_lengths, extra_lengths):
    lengths = medium_lengths + extra_lengths
    bins = BinCompletion(lengths, 30, max_steps=10**6).solve()
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(bins)
        == brute_force_min_bins(lengths, 30)
    )


def test_bin_completion_beats_best_fit_and_falls_back_to_it():
    lengths = [51, 27, 26, 23, 23] * 600
    assert len(BinCompletion(lengths, 100, max_steps=4 * len(lengths)).solve()) == 900
    assert (
        len(BinCompletion(lengths, 100, max_steps=0).solve())
        == len(best_fit_decreasing(lengths, 100))
        == 1100
    )


def test_packing_preserves_all_documents_and_splits_only_long_ones(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [
        *edge_case_documents(),
        (-1, " a" * 63),
        (-2, " a" * 64),
        *[(n, random_text(rng, n % 40)) for n in range(200)],
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), tokenizer_path(), 64, 2),
        64,
        shard_pieces=150,
    ).cache()
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, *_ in assemble_sequences(packed_df).collect()
    }
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected.append(
                (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_df.collect()
    ]
    packed_df.unpersist()
    assert sort_rows(actual) == sort_rows(expected)
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 64 and sum(sizes) == sum(
        len(row[3]) for row in expected
    ) > 0.99 * 64 * len(sizes)


def test_packing_balances_identical_pieces_and_leaves_invalid_ones_unassigned(spark):
    lengths = [None, 0, 11, *[5] * 400]
    pieces_df = create_small_df(
        spark,
        [(n, "own", "own") for n in lengths],
        "length int, shard string, offset string",
    )
    packed_rows = collect_sorted_rows(
        pack_pieces(pieces_df, 10, shard_pieces=100),
        "sequence_id",
        "length",
        "shard",
        "offset",
    )
    assert packed_rows[:3] == [
        (None, None, "own", None),
        (None, 0, "own", None),
        (None, 11, "own", None),
    ]
    assert np.bincount([row[0] >> 32 for row in packed_rows[3:]]).max() < 120


def test_packing_plan_has_checksum_per_piece(spark):
    checksum = zlib.crc32(np.array([15496, 995, 2], "<u4").tobytes())
    plan_df = queries.packing_plan(documents(spark, [(1, "Hello world")]))
    assert collect_sorted_rows(
        plan_df, "doc_id", "piece", "start", "length", "ids_crc32", "offset"
    ) == [(1, 0, 0, 3, checksum, 0)]
    assert queries.packing_plan(documents(spark, [])).isEmpty()

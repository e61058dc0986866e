"""Test SimHash grouping against a brute-force pairwise comparison on synthetic documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    tokenize_words,
)
from tests.support import collect_sorted_rows
from wardledger.llm.popcount_grid import PopcountGrid
from wardledger.llm.simhash import (
    drop_near_duplicates,
    label_small_graph,
    near_duplicate_groups,
)
from wardledger.operators.components import connected_components
from wardledger.operators.frames import create_small_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def is_near_duplicate(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 3


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


@pytest.mark.parametrize(
    "grid",
    [
        PopcountGrid(),
        PopcountGrid(cell_points=6),
        PopcountGrid(segment_bits=8, cell_points=8),
    ],
    ids=["roomy", "divided and tiled", "wide segments"],
)
def test_spanning_links_produce_same_components_as_brute_force(spark, grid):
    rng, fingerprints = random.Random(0), {0, -1, 7, -(2**63)}
    for cluster_size in [1] * 200 + [4] * 60 + [300]:
        centre = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
            for _ in range(cluster_size)
        )
        fingerprints |= {to_signed_int64(centre ^ mask) for mask in flip_masks}
    # Swapping a segment's two bits preserves its popcount, so only the exact Hamming distance check separates these.
    fingerprints |= {
        0x5555555555555555 ^ sum(3 << 2 * i for i in range(6) if n >> i & 1)
        for n in range(0, 64, 3)
    }
    edges = collect_sorted_rows(
        grid.spanning_links(
            create_small_df(spark, zip(fingerprints), "fingerprint long")
        )
    )
    assert all(is_near_duplicate(*edge) for edge in edges)
    all_edges = [
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_edges
    )


def test_chain_components_match_reference_when_contracted_graph_is_labelled_in_one_task(
    spark,
):
    edges = [(node, node + 3) for node in range(60)]
    labels_df = connected_components(
        create_small_df(spark, edges, "one long, other long"), finish=label_small_graph
    )
    assert reference_components(
        range(63), collect_sorted_rows(labels_df)
    ) == reference_components(range(63), edges)
    assert labels_df.select("component").distinct().count() == 3


def test_groups_and_deduplicated_rows_match_brute_force(spark):
    rng = random.Random(1)
    rows = edge_case_documents()
    for original_id in range(12):
        words = random_text(rng, 400).split()
        for copy_index in range(original_id):
            rows.append(
                (
                    50 * copy_index + original_id,
                    " ".join(words).upper() if copy_index % 2 else "\n".join(words),
                )
            )
            words[rng.randrange(400)] = "changed"
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)],
    )
    ids_by_group = {
        group: [
            doc_id
            for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
            if fingerprint in group
        ]
        for group in groups.values()
    }
    min_id_by_group = {
        group: min(set(doc_ids) - {None}, default=None)
        for group, doc_ids in ids_by_group.items()
    }
    assert max(map(len, groups.values())) > 3

    docs_df = documents(spark, rows)
    expected = [
        (doc_id, fingerprint, min_id_by_group[groups[fingerprint]])
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]
    assert collect_sorted_rows(near_duplicate_groups(docs_df)) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = [
        (groups[reference_fingerprint(text)], doc_id)
        for doc_id, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ]
    assert (
        deduplicated_df.columns == docs_df.columns
        and len(representatives) == len(min_id_by_group)
        and dict(representatives) == min_id_by_group
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

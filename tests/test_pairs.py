"""Test the edit distance join and frequent pair mining against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import combinations, product

import pytest

from tests.support import collect_sorted_rows
from wardledger.operators.baskets import LARGE_BASKET_THRESHOLD, find_frequent_pairs
from wardledger.operators.edit_distance import edit_distance_join
from wardledger.operators.frames import create_small_df


@cache
def distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize("crowded_from", [1, 1000], ids=["crowded", "sparse"])
def test_edit_distance_join_finds_all_pairs_within_max_edits(
    spark, max_edits, crowded_from
):
    rng = random.Random(max_edits)
    left_rows, right_rows = (
        [
            (rng.randrange(2), "".join(rng.choices("ab😀", k=rng.randrange(10))))
            for _ in range(120)
        ]
        for _ in range(2)
    )
    expected = {
        (left_block, a, b, distance(a, b))
        for (left_block, a), (right_block, b) in product(left_rows, right_rows)
        if left_block == right_block and distance(a, b) <= max_edits
    }
    input_dfs = [
        create_small_df(spark, rows, "block int, name string")
        for rows in (left_rows, right_rows)
    ]
    result_df = edit_distance_join(
        *input_dfs, ["block"], "name", max_edits, crowded_from
    )
    assert collect_sorted_rows(
        result_df, "block", "left_text", "right_text", "distance"
    ) == sorted(expected)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_with_large_and_duplicate_baskets(spark, min_baskets):
    rng = random.Random(1)
    basket_sizes = [LARGE_BASKET_THRESHOLD + 6] * 4 + [
        rng.randint(1, 4) for _ in range(100)
    ]
    baskets = [sorted(rng.sample(range(100), size)) for size in basket_sizes] + [
        [1, 2]
    ] * 5
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, basket[0]]
    ]
    result_df = find_frequent_pairs(
        create_small_df(spark, rows, "visit int, code int"),
        ["visit"],
        "code",
        min_baskets,
    )
    assert collect_sorted_rows(result_df) == sorted(
        (a, b, support, item_counts[a], item_counts[b], len(baskets))
        for (a, b), support in pair_counts.items()
        if support >= min_baskets
    )

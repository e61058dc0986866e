"""Tests for chat window formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, with_conflicting_columns
from tests.support import physical_plan, collect_sorted_rows
from wardledger.llm.audits import compute_conversation_digests
from wardledger.llm.chat_windows import TOKENS_PER_TURN, WindowBudget, format_windows
from wardledger.operators.frames import create_small_df


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).repartition(3)
    )


def reference_windows(turns, budget):
    """Yield (`first_turn`, `repeated_turns`, `n_tokens`) for each window of one conversation's (role, text) turns."""
    sizes = [len(text) + TOKENS_PER_TURN for _, text in turns]
    has_system, start = turns[0][0] == "system", 0
    while start < len(turns):
        system_turns = [0] if has_system and start else []
        history_budget = min(
            budget.history_tokens, budget.tokens - sizes[0] * has_system - sizes[start]
        )
        history_turns = range(max(has_system, start - budget.history_turns), start)
        repeated_turns = system_turns + [
            i for i in history_turns if sum(sizes[i:start]) <= history_budget
        ]
        stop = start + 1
        while stop < len(turns) and stop % budget.block_turns:
            if (
                sum(sizes[i] for i in [*repeated_turns, *range(start, stop + 1)])
                > budget.tokens
                and stop != has_system
            ):
                break
            stop += 1
        yield start, len(repeated_turns), sum(
            sizes[i] for i in [*repeated_turns, *range(start, stop)]
        )
        start = stop


def test_formats_example_conversation(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns_df = make_conversations_df(
        spark,
        zip([1] * 5, range(5), roles, ["S", "q1", "é😀", "q2", "<turn>"], strict=True),
    )
    budget = WindowBudget(
        tokens=20, history_turns=1, count_tokens=lambda text: F.lit(1)
    )
    assert collect_sorted_rows(format_windows(turns_df, budget)) == [
        (
            *(1, 0, 0, 20),
            "<turn>system<text>S</turn>\n<turn>user<text>q1</turn>\n<turn>assistant<text>é😀</turn>\n"
            "<turn>user<text>q2</turn>\n",
            [(74, 76)],
        ),
        (
            *(1, 4, 2, 15),
            "<turn>system<text>S</turn>\n<turn>user<text>q2</turn>\n<turn>assistant<text><\\turn></turn>\n",
            [(74, 81)],
        ),
    ]


@pytest.mark.parametrize("block_turns", [512, 7], ids=["whole", "in blocks"])
def test_windows_match_reference(spark, block_turns):
    choice = random.Random(1).choice
    budget = WindowBudget(
        tokens=70, history_tokens=30, block_turns=block_turns, count_tokens=F.length
    )
    conversations = {
        conv_id: [
            (choice(["system", "user", "assistant"]), "x" * choice([0, 3, 9, 20, 90]))
            for _ in turn_indices
        ]
        for conv_id, turn_indices in enumerate(
            map(range, [1, 1, 2, 2, 3, 5, 7, 7, 8, 8, 14, 15, 120])
        )
    }
    rows = [
        (conv_id, 1000 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    windows_df = format_windows(make_conversations_df(spark, rows), budget)
    expected = [
        (conv_id, *window)
        for conv_id, turns in conversations.items()
        for window in reference_windows(turns, budget)
    ]
    assert (
        collect_sorted_rows(
            windows_df, "conv_id", "first_turn", "repeated_turns", "n_tokens"
        )
        == expected
    )
    assert "Python" not in physical_plan(windows_df)


def test_edge_case_conversations_round_trip_without_duplicate_targets(spark):
    choice = random.Random(2).choice
    parts = [
        "<",
        "\\",
        "/turn>",
        "turn>",
        "text>",
        "</turn>\n",
        "<turn>",
        "<text>",
        "\n",
        "$1",
        "😀",
        "### Assistant: ",
    ]
    texts = [None, "", *["".join(choice(parts) for _ in range(6)) for _ in range(60)]]
    roles = [None, "", "system", "user", "assistant", "assistant", "x<text>y</turn>\n"]
    rows = [
        (
            choice([None, 0, 0, 0, *range(9)]),
            choice([None, *range(9)]),
            choice(roles),
            choice(texts),
        )
        for _ in range(150)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long " * 50_000)]
    expected = []
    sorted_rows = sort_rows(
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[3:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    windows_df = format_windows(
        make_conversations_df(spark, rows), WindowBudget(tokens=50, block_turns=16)
    )
    assert (
        collect_sorted_rows(
            compute_conversation_digests(windows_df).drop("formatted_chars")
        )
        == expected
    )


def test_empty_input_produces_no_windows(spark):
    assert compute_conversation_digests(
        format_windows(make_conversations_df(spark, []))
    ).isEmpty()

"""Formatting conversations as training windows that fit a token budget, with built-in functions only.

Prefix sums of the turns' tokens decide where a window ends. Every window opens with the system turn and repeats
a little history. Only an assistant turn's first appearance is under the loss mask, so each is learnt once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.chat_template import TURN_CLOSE, escape, render_turn
from wardledger.operators.frames import union_all
from wardledger.operators.sequences import SkewAwareWindow
from wardledger.operators.skew import lookup_join
from wardledger.storage.scratch import materialize, materialize_and_measure

SYSTEM_ROLE, TARGET_ROLE = "system", "assistant"

# The three control strings and the role.
TOKENS_PER_TURN = 4

_TURN_ORDER = ["lacks_turn", "turn", "role", "text"]


def estimated_tokens(text: Column) -> Column:
    """One token per four bytes, the usual rule of thumb for byte-level BPE."""
    return F.ceil(F.octet_length(text) / 4)


@dataclass(frozen=True)
class WindowBudget:
    """A window has at most `tokens`. Its history has at most `history_turns` and `history_tokens`.

    A conversation of more than `block_turns` is formatted in blocks of that many, by separate tasks. Each block
    begins a new window.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    block_turns: int = 512
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.block_turns:
            raise ValueError("the history has to be shorter than a block")


def format_windows(
    turns: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Windows from rows of `conv_id`, `turn`, `role` and `text`. Further columns are ignored.

    A window has `conv_id`, `text`, `n_tokens`, `first_turn` (the position from 0 of its first new turn),
    `repeated_turns` (how many turns before that one an earlier window has too) and `loss_spans` (code points from
    `start` up to `end`). No turn is cut or dropped: one that is too long gets a window with only the system turn,
    whose `n_tokens` exceed the budget. Only a conversation's first turn can be its system turn.

    A null role or text is empty. Turns are ordered by `turn`, nulls last, then by role and text, and a repeated
    row is a turn again. Rows without a `conv_id` form one conversation.
    """
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("lacks_turn"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    blocks = _collect_block_turns(
        _with_prefix_sums(_assign_blocks(turns, budget), budget)
    )
    return _render_windows(
        blocks.withColumn(
            "openings",
            _window_start_indexes(
                F.col("turns"), budget.tokens - F.col("system_tokens")
            ),
        )
    )


def _assign_blocks(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Give each turn its `block`. What a block needs of earlier turns is copied to it, with `is_new` false.

    Turns of long conversations also get their `position`; the others are numbered within their only block.
    """
    lengths = turns.groupBy("conversation").agg(F.count("*").alias("length"))
    long, size = materialize_and_measure(
        lengths.where(F.col("length") > budget.block_turns)
    )
    whole = {
        "position": F.lit(None).cast("long"),
        "block": F.lit(0).cast("long"),
        "is_new": F.lit(True),
    }
    if not size.rows:
        return turns.withColumns(whole)
    measured = lookup_join(
        turns, long, ["conversation"], "left", size, facts_are_stored=True
    )
    distinguished = measured.where(F.isnotnull("length")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    numbered = materialize(
        SkewAwareWindow.of(distinguished, ["conversation"], [*_TURN_ORDER, "row"])
        .with_running_sum("count", F.lit(1))
        .rows
    )
    position = F.col("count") - 1
    own = F.floor(position / budget.block_turns)
    is_system = (position == 0) & (F.col("role") == SYSTEM_ROLE)
    needed_until = F.least(
        F.col("length") - 1, F.when(~is_system, position + budget.history_turns)
    )
    blocks = F.explode(F.sequence(own, F.floor(needed_until / budget.block_turns)))
    cut = numbered.withColumn("block", blocks).withColumns(
        {"position": position, "is_new": F.col("block") == own}
    )
    return union_all(
        [measured.where(F.isnull("length")).withColumns(whole), cut]
    ).select(*turns.columns, *whole)


def _with_prefix_sums(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Render each turn, sum tokens and characters up to it, and find the history of a window that it would open."""
    in_block = Window.partitionBy("conversation", "block").orderBy(
        "position", *_TURN_ORDER
    )
    so_far = in_block.rowsBetween(Window.unboundedPreceding, 0)
    is_system = (F.col("number") == 0) & (F.col("role") == SYSTEM_ROLE)
    before = F.col("tokens_through") - F.col("tokens")
    room = F.least(
        F.lit(budget.history_tokens),
        budget.tokens - F.col("system_tokens") - F.col("tokens"),
    )
    history = F.struct(F.lit(0).alias("turns"), before.alias("tokens_before"))
    for back in range(1, budget.history_turns + 1):
        earlier = F.lag(F.when(~is_system, before), back).over(in_block)
        longer = F.struct(F.lit(back).alias("turns"), earlier.alias("tokens_before"))
        history = F.when(before - earlier <= room, longer).otherwise(history)
    return (
        turns.withColumn(
            "number", F.coalesce("position", F.row_number().over(in_block) - 1)
        )
        .withColumn("escaped", escape(F.col("text")))
        .withColumns(
            {
                "is_system": is_system,
                "rendered": render_turn(escape(F.col("role")), F.col("escaped")),
                "tokens": (
                    budget.count_tokens(F.col("escaped")) + TOKENS_PER_TURN
                ).cast("long"),
                "target_chars": F.when(
                    F.col("role") == TARGET_ROLE, F.length("escaped")
                ),
            }
        )
        .withColumns(
            {
                "tokens_through": F.sum("tokens").over(so_far),
                "chars_through": F.sum(F.length("rendered")).over(so_far),
                "system_tokens": F.sum(
                    F.when(is_system, F.col("tokens")).otherwise(0)
                ).over(so_far),
            }
        )
        .withColumn("history", history)
    )


def _collect_block_turns(turns: DataFrame) -> DataFrame:
    """One row per block, with its `turns` in order and its rendered `system` turn."""
    fields = (
        "number",
        "is_new",
        "is_system",
        "history",
        "tokens_through",
        "chars_through",
        "target_chars",
        "rendered",
    )
    return turns.groupBy("conversation", "block").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns"),
        F.max(F.when(F.col("is_system"), F.col("rendered"))).alias("system"),
        F.max("system_tokens").alias("system_tokens"),
    )


def _window_start_indexes(turns: Column, room: Column) -> Column:
    """The indexes of the turns that open a window: each first one that the window before has no `room` for."""

    def advance(openings: Column, at: Column) -> Column:
        turn = turns[at]
        opening = F.get(turns, F.try_element_at(openings, F.lit(-1)))
        spent = F.when(opening["is_system"], opening["tokens_through"]).otherwise(
            opening["history"]["tokens_before"]
        )
        follows_system = opening["is_system"] & (turn["number"] == 1)
        stays = F.coalesce(
            follows_system | (turn["tokens_through"] - spent <= room), F.lit(False)
        )
        return F.when(
            turn["is_new"] & ~stays, F.concat(openings, F.array(at))
        ).otherwise(openings)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1), F.array().cast("array<int>"), advance
    )


def _render_windows(blocks: DataFrame) -> DataFrame:
    turns = F.col("turns")
    openings = F.col("openings")

    def window(first: Column, at: Column) -> Column:
        opening = turns[first]
        stop = F.coalesce(F.get(openings, at + 1), F.size(turns))
        back = opening["history"]["turns"]
        return F.struct(
            F.when(~opening["is_system"], F.col("system")).alias("system"),
            F.slice(turns, first - back + 1, back).alias("history"),
            F.slice(turns, first + 1, stop - first).alias("new"),
        )

    opening = F.col("new")[0]
    last = F.element_at("new", -1)
    repeats_system = F.isnotnull("system").cast("int")
    tokens = (
        last["tokens_through"]
        - opening["history"]["tokens_before"]
        + repeats_system * F.col("system_tokens")
    )

    def loss_span(turn: Column) -> Column:
        end = turn["chars_through"] + F.col("shift") - len(TURN_CLOSE)
        return F.struct((end - turn["target_chars"]).alias("start"), end.alias("end"))

    return (
        blocks.select(
            "conversation", "system_tokens", F.inline(F.transform(openings, window))
        )
        .withColumn(
            "text", F.concat_ws("", "system", "history.rendered", "new.rendered")
        )
        .withColumn("shift", F.length("text") - last["chars_through"])
        .select(
            "conversation.conv_id",
            opening["number"].alias("first_turn"),
            (repeats_system + F.size("history")).alias("repeated_turns"),
            tokens.alias("n_tokens"),
            "text",
            F.transform(
                F.filter("new", lambda turn: turn["target_chars"] > 0), loss_span
            ).alias("loss_spans"),
        )
    )

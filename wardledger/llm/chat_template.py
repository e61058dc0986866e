"""Column expressions for the chat template: each turn is `<turn>role<text>text</turn>` followed by a newline.

Control tags inside a role or text are escaped with a backslash after the `<`, including tags that already have
backslashes there. This makes escaping reversible and prevents a message from injecting a turn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_OPEN = "<turn>"
TEXT_OPEN = "<text>"
TURN_CLOSE = "</turn>\n"

_TAG_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    return F.when(
        text.contains("<"), F.regexp_replace(text, f"<{_TAG_SUFFIX_PATTERN}", r"<\\$1")
    ).otherwise(text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_TAG_SUFFIX_PATTERN}", "<$1")


def render_turn(escaped_role: Column, escaped_text: Column) -> Column:
    return F.concat(
        F.lit(TURN_OPEN),
        escaped_role,
        F.lit(TEXT_OPEN),
        escaped_text,
        F.lit(TURN_CLOSE),
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_OPEN, 1), F.lit(len(TURN_OPEN) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, TEXT_OPEN, -1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted_text, TURN_CLOSE), ""), parse_turn
    )


def extract_masked_text(formatted_text: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all spans in the loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(formatted_text, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")

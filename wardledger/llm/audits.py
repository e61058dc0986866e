"""Digests of operator outputs, for comparing runs and implementations without transferring the full text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.chat_template import extract_masked_text, parse_turns


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its formatted windows, then hash its turns and the text in its loss mask.

    SHA-256 can't be combined from partial results, so unlike formatting this needs each conversation in one row.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, i: i >= F.col("repeated_turns")
    )
    serialized_turns = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "first_turn",
        serialized_turns.alias("turns"),
        extract_masked_text(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    return (
        windows.groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .withColumns(
            {"turns": F.flatten("parts.turns"), "loss": F.array_join("parts.loss", "")}
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            sha256(F.array_join("turns", "")).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            sha256(F.col("loss")).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def compute_pii_digests(detections: DataFrame) -> DataFrame:
    """Return each document's counts and digest of pattern-matched PII, plus all `spans` as `kind:start:end`."""
    pattern_spans = F.filter("pii_spans", lambda span: span["by_pattern"])

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha256(serialize_spans(pattern_spans)).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)

"""Detect and redact personally identifiable information (PII).

Regex patterns match the standard formats. A conditional random field (CRF) over word shapes tags every token of
every line and adds what they miss: national phone numbers, obfuscated or accented email addresses, IPv6, social
security numbers, access tokens, and adjacent values that run together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.batches import apply_text_udf
from wardledger.llm.crf import PackedSequences, Crf
from wardledger.llm.pii_patterns import (
    PII_KINDS,
    PII_VALIDATORS,
    Span,
    find_pattern_spans,
)
from wardledger.llm.word_shapes import FEATURE_COUNT, extract_shape_features, tokenize

# BIO tagging: tag 0 is outside any span. Kind k has the begin tag 2k + 1 and the inside tag 2k + 2.
_TAGS = np.arange(2 * len(PII_KINDS) + 1)
_IS_INSIDE_TAG = (_TAGS > 0) & (_TAGS % 2 == 0)
_TAG_TO_KIND = (_TAGS - 1) // 2
_ALLOWED_TRANSITIONS = ~_IS_INSIDE_TAG | (_TAG_TO_KIND[:, None] == _TAG_TO_KIND)

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiTagger:
    crf: Crf

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 2000,
        max_example_bytes: int = 1000,
    ) -> PiiTagger:
        """Train on `text` and its `spans`, each with a `kind` in PII_KINDS and code point offsets `start` and `end`.

        Uses a hash-based sample of up to `max_examples` distinct rows of at most `max_example_bytes` each. Null
        texts are dropped and null `spans` are treated as empty. Spans that are incomplete, have an unknown kind or
        overlap an earlier span are ignored. A tagger trained on no examples returns only the pattern matches.
        """
        rows = (
            examples.select(F.make_valid_utf8("text").alias("text"), "spans")
            .where(F.octet_length("text") <= max_example_bytes)
            .distinct()
            .orderBy(F.xxhash64("text", "spans"))
            .limit(max_examples)
            .collect()
        )
        tokens = tokenize([row.text.encode() for row in rows])
        tags = np.zeros(len(tokens), np.intp)
        for row, text_start in zip(rows, tokens.text_starts, strict=False):
            for span in row.spans or []:
                if (
                    span
                    and span.kind in PII_KINDS
                    and None not in (span.start, span.end)
                ):
                    byte_offsets = [
                        text_start + len(row.text[:offset].encode())
                        for offset in (span.start, span.end)
                    ]
                    span_tags = tags[
                        slice(*np.searchsorted(tokens.starts, byte_offsets))
                    ]
                    if not span_tags.any():
                        span_tags[:] = 2 * PII_KINDS.index(span.kind) + 2
                        span_tags[:1] -= 1
        line_bounds = tokens.line_bounds()
        return cls(
            Crf.train(
                extract_shape_features(tokens, line_bounds),
                tags,
                PackedSequences.of(line_bounds),
                FEATURE_COUNT,
                _ALLOWED_TRANSITIONS,
            )
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `pii_spans` column, an array of `kind`, `start`, `end` and `by_pattern` structs.

        Offsets are in code points and `end` is exclusive. Spans are sorted by start, then in PII_KINDS order. All
        pattern matches are kept, along with any model spans they don't contain. Null or empty text has no spans.
        Rows are processed independently without a shuffle, so duplicates are preserved and ids are ignored.
        """

        def detect_spans(texts: list[bytes]) -> pa.Array:
            return pa.array(
                self._spans([text.decode(errors="replace") for text in texts]),
                pa.list_(_ARROW_SPAN_TYPE),
            )

        return docs.withColumn(
            "pii_spans", apply_text_udf(docs, detect_spans, _SPANS_TYPE)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span that `find` detects in `text` with a placeholder for its kind, such as [EMAIL].

        Overlapping spans are merged and take the first span's kind. Texts without spans (including nulls) and all
        other columns are unchanged.
        """

        def redact_batch(texts: list[bytes]) -> pa.Array:
            decoded = [text.decode(errors="replace") for text in texts]
            return pa.array(
                map(_redact_text, decoded, self._spans(decoded)), pa.string()
            )

        return docs.withColumn(
            "text",
            F.coalesce(apply_text_udf(docs, redact_batch, "string"), docs["text"]),
        )

    def _spans(self, texts: list[str]) -> list[list[Span]]:
        spans_by_text = [
            find_pattern_spans(text) if re.search("[0-9@]", text) else []
            for text in texts
        ]
        for text_idx, kind_idx, start, end in self._tagged(texts):
            if PII_VALIDATORS[PII_KINDS[kind_idx]](texts[text_idx][start:end]):
                spans_by_text[text_idx].append(
                    Span(PII_KINDS[kind_idx], start, end, False)
                )
        return [_drop_contained_spans(spans) for spans in spans_by_text]

    def _tagged(self, texts: list[str]) -> list[list[int]]:
        """Return the text index, kind index, start and end of each span decoded by the CRF."""
        tokens = tokenize([text.encode() for text in texts])
        line_bounds = tokens.line_bounds()
        tags = self.crf.decode(
            extract_shape_features(tokens, line_bounds), PackedSequences.of(line_bounds)
        )
        is_inside = np.append(_IS_INSIDE_TAG[tags], False)
        is_inside[line_bounds] = False
        pii_tokens = np.flatnonzero(tags)
        first_tokens = pii_tokens[~is_inside[pii_tokens]]
        last_tokens = pii_tokens[~is_inside[pii_tokens + 1]]
        text_indices = np.searchsorted(tokens.bounds, first_tokens, "right") - 1
        continuation_bytes = np.flatnonzero(
            np.frombuffer(tokens.data, np.uint8) >> 6 == 0b10
        )
        byte_offsets = np.array(
            [
                tokens.text_starts[text_indices],
                tokens.starts[first_tokens],
                tokens.ends[last_tokens],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return np.column_stack(
            [
                text_indices,
                _TAG_TO_KIND[tags[first_tokens]],
                starts - text_starts,
                ends - text_starts,
            ]
        ).tolist()


def _drop_contained_spans(spans: list[Span]) -> list[Span]:
    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, not span.by_pattern)):
        if span.by_pattern or span.end > max_end:
            filtered_spans.append(span)
            max_end = max(max_end, span.end)
    return sorted(
        filtered_spans,
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def _redact_text(text: str, spans: list[Span]) -> str | None:
    """Return the redacted text, or None if there are no spans, to avoid sending unchanged text back to the JVM."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None

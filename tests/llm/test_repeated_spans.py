"""Tests for sentence span deduplication on synthetic documents."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    tokenize_words,
)
from tests.support import collect_sorted_rows
from wardledger.llm.repeated_spans import SpanRule, remove_repeated_spans


def reference_spans(lengths, rule):
    """Yield each span's first and last sentence index, growing a window one sentence at a time in either direction."""
    for anchor in range(len(lengths)):
        for endpoints in (range(anchor, len(lengths)), range(anchor, -1, -1)):
            windows = [
                (min(anchor, endpoint), max(anchor, endpoint)) for endpoint in endpoints
            ]
            window_sizes = [
                ((first, last), last - first + 1, sum(lengths[first : last + 1]))
                for first, last in windows
            ]
            full_spans = [
                window
                for window, n_sentences, n_words in window_sizes
                if n_sentences >= rule.sentences and n_words >= rule.min_words
            ]
            short_spans = [
                window
                for window, n_sentences, n_words in window_sizes
                if n_sentences < rule.sentences and n_words >= rule.enough_words
            ]
            yield from full_spans[:1] + short_spans[:1]
        if (
            len(lengths) - anchor < rule.sentences
            and sum(lengths[anchor:]) >= rule.min_words
        ):
            yield anchor, len(lengths) - 1


def reference_span_removal(rows, rule):
    """Yield each document's ID and remaining words, deduplicating spans in a single pass in ID order."""
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, removed_indices = [
            words
            for part in re.split(r"(?<=[.!?])\s|\n", text)
            if (words := tokenize_words(part))
        ], set()
        for first, last in sorted(
            set(reference_spans([len(words) for words in sentences], rule))
        ):
            span = tuple(
                word for words in sentences[first : last + 1] for word in words
            )
            removed_indices.update(range(first, last + 1) if span in seen else ())
            seen.add(span)
        yield doc_id, [
            word
            for i, words in enumerate(sentences)
            if i not in removed_indices
            for word in words
        ]


def random_sentences(lengths):
    rng = random.Random(5)
    return " ".join(random_text(rng, n_words) + "." for n_words in lengths)


def test_removes_repeated_spans_and_reports_offsets(spark):
    rows = [
        (1, "Öne. Two! Three? Four."),
        (2, "Kept é. Öne.  TWO!\nThree? Four.\nNext line."),
        (3, "Öne. Two! Something else."),
        (4, "A. B. C.\nA. B. C.\nEnd"),
        (None, "Two! Three? Four."),
    ]
    cleaned_df = remove_repeated_spans(documents(spark, rows), SpanRule(min_words=1))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "removed_spans") == [
        (None, "", [(0, 17)]),
        (1, "Öne. Two! Three? Four.", []),
        (2, "Kept é. \nNext line.", [(9, 34)]),
        (3, "Öne. Two! Something else.", []),
        (4, "A. B. C.\nEnd", [(9, 18)]),
    ]


def test_removal_matches_sequential_reference(spark):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=6, enough_words=12)
    sentence_pool = [
        random_text(rng, n_words) + terminator
        for n_words, terminator in [
            (1, ". "),
            (2, "!\n"),
            (3, "\n\n"),
            (5, "?  "),
            (7, ". "),
        ]
    ]
    rows = [
        (
            n,
            "".join(
                rng.choice([*sentence_pool, random_text(rng, 2) + ". "])
                for _ in range(n % 15)
            ),
        )
        for n in range(200)
    ]
    cleaned_rows = collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows), rule), "doc_id", "text"
    )
    assert [(doc_id, tokenize_words(text)) for doc_id, text in cleaned_rows] == list(
        reference_span_removal(rows, rule)
    )


@pytest.mark.parametrize(
    "lengths",
    [(17, 13, 36, 10), (36, 10), (27, 18, 2), (25, 3, 3, 3), (5, 22)],
    ids=str,
)
def test_exact_duplicate_is_emptied_regardless_of_trailing_sentence_lengths(
    spark, lengths
):
    text = random_sentences(lengths)
    cleaned_df = remove_repeated_spans(documents(spark, [(1, text), (2, text)]))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [(1, text), (2, "")]


@pytest.mark.parametrize(
    "lengths", [(13, 36, 10), (36, 10), (27, 18, 2), (25, 3, 3, 3)], ids=str
)
def test_removes_embedded_passage_including_its_trailing_sentences(spark, lengths):
    passage = random_sentences(lengths)
    rows = [(1, f"One. {passage} Two."), (2, f"Three. {passage} Four.")]
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
    ) == [rows[0], (2, "Three. Four.")]


def test_preserves_edge_case_rows_and_removes_passage_at_end_of_long_document(spark):
    rng = random.Random(1)
    passage = " ".join(random_text(rng, 20) + "." for _ in range(3))
    prefix = random_text(rng, 30_000) + ".\n"
    first_occurrences = [(1, passage)] * 7
    docs_df = documents(
        spark,
        [
            *edge_case_documents(),
            *first_occurrences,
            (2, prefix + passage),
            (3, passage),
            (3, passage),
        ],
    )
    cleaned_df = remove_repeated_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(
        [*edge_case_documents(), *first_occurrences, (2, prefix), (3, ""), (3, "")]
    )
    assert remove_repeated_spans(documents(spark, [])).isEmpty()


def test_keeps_passage_exactly_once_when_documents_share_an_id(spark):
    rows = [(5, f"Own {n}. A. B. C.") for n in range(9)]
    cleaned_df = remove_repeated_spans(documents(spark, rows), SpanRule(min_words=1))
    assert (
        sum("A. B. C." in text for (text,) in collect_sorted_rows(cleaned_df, "text"))
        == 1
    )


def test_removes_unpunctuated_passage_and_preserves_surrounding_words(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    context_by_id = {
        n: (f"{random_text(rng, n)} before{n}", f"after{n} {random_text(rng, 30 - n)}")
        for n in range(1, 30)
    }
    rows = [
        (n, f"{prefix} {passage} {suffix}")
        for n, (prefix, suffix) in context_by_id.items()
    ]
    first_row, *remaining_rows = collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
    )
    assert first_row == rows[0]
    for doc_id, text in remaining_rows:
        prefix, suffix = context_by_id[doc_id]
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(tokenize_words(text[len(prefix) : -len(suffix)])) < 30


def test_removes_repeated_long_sentence_entirely(spark):
    sentence = random_text(random.Random(3), 70) + "."
    rows = [(1, f"One. {sentence} Two."), (2, f"Three. {sentence} Four.")]
    assert collect_sorted_rows(
        remove_repeated_spans(documents(spark, rows)), "doc_id", "text"
    ) == [rows[0], (2, "Three. Four.")]


def test_spans_are_independent_of_other_documents_in_batch():
    rng = random.Random(4)
    texts = [random_text(rng, n_words).encode() for n_words in (45, 0, 90, 41, 3, 200)]
    doc_indices, _, _, digests = SpanRule().spans(texts)
    unbatched_spans = [
        (i, digest)
        for i, text in enumerate(texts)
        for digest in SpanRule().spans([text])[3].to_pylist()
    ]
    assert (
        list(zip(doc_indices.tolist(), digests.to_pylist(), strict=True))
        == unbatched_spans
    )

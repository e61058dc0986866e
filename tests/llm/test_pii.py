"""Tests for PII detection and redaction. All addresses, numbers and tokens are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, sort_rows, edge_case_documents, read_table_rows
from tests.support import collect_sorted_rows
from wardledger.llm import queries
from wardledger.llm.crf import PackedSequences, Crf
from wardledger.llm.pii import PiiTagger
from wardledger.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from wardledger.llm.pii_patterns import PII_KINDS, find_pattern_spans
from wardledger.operators.frames import create_small_df


def reference_spans(text):
    """Find PII spans using the unoptimized regexes, which are slow on long words."""

    def is_luhn_valid(digits):
        return (
            sum(
                sum(map(int, str(int(digit) * (1 + i % 2))))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, _: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.fit(generate_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ (é0٣",
                "@b.c",
                "1.2.",
                "0255",
                "256",
                "4111 1111",
                "11111111",
                "+1 555",
            ]
        )
    )
)
def test_linear_time_patterns_match_reference(parts):
    assert [span[:3] for span in find_pattern_spans("".join(parts))] == reference_spans(
        "".join(parts)
    )


def test_patterns_handle_very_long_character_runs():
    assert (
        find_pattern_spans("a" * 10**6 + " " + "1" * 10**6 + ".1.1.1 @" + "b" * 10**6)
        == []
    )


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 7, 8, 12])
    crf = Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    sequences = PackedSequences.of(bounds)
    features = rng.integers(6, size=(2, 12))
    expected_tags = []
    expected_loss = 0
    emissions = crf.weights[features].sum(axis=0)
    for start, stop in pairwise(bounds):
        scores = {
            path: emissions[range(start, stop), path].sum()
            + sum(crf.transitions[step] for step in pairwise(path))
            for path in product(range(3), repeat=stop - start)
        }
        expected_tags += max(scores, key=scores.get)
        expected_loss += np.logaddexp.reduce(list(scores.values())) - max(
            scores.values()
        )
    assert crf.decode(features, sequences).tolist() == expected_tags

    batch = (
        features[:, sequences.order],
        np.array(expected_tags)[sequences.order],
        sequences,
    )
    actual_loss, gradient = crf.loss_and_gradient(*batch)
    delta = rng.normal(size=gradient.shape) * 1e-6
    perturbed_loss, _ = Crf(
        crf.weights + delta[3:], crf.transitions + delta[:3]
    ).loss_and_gradient(*batch)
    assert actual_loss == pytest.approx(expected_loss)
    assert perturbed_loss - actual_loss == pytest.approx(
        (gradient * delta).sum(), rel=1e-3
    )


def test_model_redacts_pii_missed_by_patterns_and_preserves_other_numbers(
    spark, tagger
):
    redactions = {
        "😀 Write to ann.lee@example.org, or call (415) 555-0132.": "😀 Write to [EMAIL], or call [PHONE].",
        "Reach me: jane [at] example [dot] com\nthanks": "Reach me: [EMAIL]\nthanks",
        "Écris à hélène@example.fr demain": "Écris à [EMAIL] demain",
        "Host 192.0.2.7 is also 2001:db8::8a2e:7f34 now": "Host [IP] is also [IP] now",
        "paid with 4111111111111111 5500005555555559 today": "paid with [CARD] [CARD] today",
        "The number 078-05-1120 was on the form": "The number [SSN] was on the form",
        'then token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" there': 'then token = "[SECRET]" there',
    }
    non_pii_texts = [
        "We met at noon. Later, at home, we read version 3.10 of it.",
        "On 2024-05-17 at 10:30 it cost $1,250.00, up 12.5% since 1998-2004.",
        "Neither 4111111111111112 nor 999.1.1.1 passes its check.",
    ]
    texts = [*redactions, *non_pii_texts]
    assert collect_sorted_rows(
        tagger.redact(documents(spark, enumerate(texts))), "doc_id", "text"
    ) == list(enumerate([*redactions.values(), *non_pii_texts]))


def test_edge_case_rows_pass_through(spark, tagger):
    rows = [*edge_case_documents(), (1, "word " * 20_000 + "a@example.org")]
    docs = documents(spark, rows)
    expected = [
        (doc_id, [("email", 100_000, 100_013, True)] if doc_id == 1 else [])
        for doc_id, _ in rows
    ]
    assert collect_sorted_rows(tagger.find(docs), "doc_id", "pii_spans") == sort_rows(
        expected
    )
    assert collect_sorted_rows(
        tagger.redact(docs).where("NOT doc_id <=> 1")
    ) == collect_sorted_rows(docs.where("NOT doc_id <=> 1"))
    assert tagger.find(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [(None, None), ("a b", None), ("a b", [None, ("name", 0, 1), ("ip", 0, None)])],
    ],
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, examples):
    tagger = PiiTagger.fit(create_small_df(spark, examples, EXAMPLE_SCHEMA))
    assert collect_sorted_rows(
        tagger.redact(documents(spark, [(1, "to 192.0.2.1@example.org now")])), "text"
    ) == [("to [EMAIL] now",)]


def test_pii_report_matches_reference_digest_and_does_not_flag_clean_documents(
    spark, sample_dir
):
    report_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        spans = sorted(
            reference_spans(doc["text"]),
            key=lambda span: (span[1], PII_KINDS.index(span[0])),
        )
        serialized_spans, row = [
            ":".join(map(str, span)) for span in spans
        ], report_by_doc_id[doc["doc_id"]]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", doc["text"]) or not row.spans

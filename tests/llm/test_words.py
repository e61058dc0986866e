"""Test vectorized tokenization against plain Python string operations."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import tokenize_words
from wardledger.llm.batches import iter_text_slices
from wardledger.llm.words import ALPHANUMERIC, Words

TEXTS = st.lists(st.text("aaaaaaAb1é😀 \n\t\x00.-", max_size=40), max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_ngrams_and_hashes_match_reference_tokens(texts):
    words = Words.split([text.encode() for text in texts])
    expected = [tokenize_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    bigrams = [
        " ".join(tokens[i : i + 2]).encode()
        for tokens in expected
        for i in range(len(tokens) - 1)
    ]
    assert list(words.phrases(words.runs(2), words.runs(2) + 2)) == bigrams
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(all_tokens))
        == len(set(words.hashes))
        == len(set(zip(all_tokens, words.hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_punctuation_can_be_split_into_separate_tokens(texts):
    words = Words.split(
        [text.encode() for text in texts], ALPHANUMERIC, with_marks=True
    )
    tokens = [
        words.data[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert tokens == re.findall(rb"[0-9A-Za-z\x80-\xFF]+|\S", " ".join(texts).encode())


def test_slices_preserve_text_boundaries_and_order():
    slices = list(
        iter_text_slices(pa.array(["ab", None, "c" * 9, "d", "e"]), slice_bytes=4)
    )
    assert slices == [[b"ab", b""], [b"c" * 9], [b"d", b"e"]]

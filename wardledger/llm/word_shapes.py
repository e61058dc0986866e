"""Word-shape features based on the character classes and lengths of tokens and their neighbours."""

from __future__ import annotations

import string

import numpy as np

from wardledger.llm.words import ALPHANUMERIC, NON_WHITESPACE, Words, build_byte_table

# Context keywords that signal or obfuscate PII. Each group gets its own shape ID.
CUE_WORDS = (
    "at",
    "dot",
    "call cell fax mobile phone tel",
    "apikey bearer key passwd password secret token",
    "commit id invoice isbn order ref sha version",
)

# Context window offsets, relative to the current token, for shape unigrams and bigrams.
SHAPE_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
PAIR_OFFSETS = (-2, -1, 0, 1)

_LOWER, _UPPER, _DIGIT, _NOT_HEX = 1, 2, 4, 8
_CHAR_CLASS_TABLE = build_byte_table(
    rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"[g-zG-Z\x80-\xFF]"
)
_MAX_WORD_LENGTH = 24


def _word_shape(char_mask: int, length: int) -> str:
    if char_mask == _DIGIT:
        return f"digits {min(length, 20)}"
    if char_mask & _DIGIT:
        return f"{'mixed' if char_mask & _NOT_HEX else 'hex'} {(length > 4) + (length >= 16) + (length >= _MAX_WORD_LENGTH)}"
    return f"letters {char_mask & (_LOWER | _UPPER)} {length > 3}"


def _build_shape_tables() -> tuple[np.ndarray, np.ndarray, int]:
    """Return the shape ID lookup tables for words and punctuation, and the number of shapes.

    Words are indexed by character class mask and length, punctuation by byte value. ID 0 is reserved for padding.
    """
    word_shapes = [
        _word_shape(char_mask, length)
        for char_mask in range(16)
        for length in range(_MAX_WORD_LENGTH + 1)
    ]
    punct_shapes = [
        chr(byte) if chr(byte) in string.punctuation else "control"
        for byte in range(256)
    ]
    names, shape_ids = np.unique(["", *word_shapes, *punct_shapes], return_inverse=True)
    return (
        shape_ids[1:-256].astype(np.int32),
        shape_ids[-256:].astype(np.int32),
        len(names),
    )


_WORD_SHAPES, _MARK_SHAPES, _FIRST_CUE = _build_shape_tables()
_CUES = Words.split([group.encode() for group in CUE_WORDS])

# Each shape has two variants: preceded by whitespace, or adjacent to the previous token.
_SHAPES = 2 * (_FIRST_CUE + len(CUE_WORDS))

FEATURE_COUNT = len(SHAPE_OFFSETS) * _SHAPES + len(PAIR_OFFSETS) * _SHAPES**2


def tokenize(texts: list[bytes]) -> Words:
    """Split texts into alphanumeric tokens and single-character punctuation tokens."""
    return Words.split(texts, ALPHANUMERIC, with_marks=True)


def extract_shape_features(tokens: Words, line_bounds: np.ndarray) -> np.ndarray:
    """Return a feature index below FEATURE_COUNT for each template and token. Features never span lines."""
    padding = max(SHAPE_OFFSETS)
    line_lengths = np.diff(line_bounds)
    positions = np.arange(len(tokens)) + padding * np.repeat(
        np.arange(len(line_lengths)), line_lengths
    )
    padded = np.zeros(len(tokens) + padding * (len(line_bounds) + 1), np.int32)
    padded[padding:][positions] = _get_shape_ids(tokens)
    shapes_by_offset = {
        offset: padded[padding + offset :].take(positions) for offset in SHAPE_OFFSETS
    }
    unigrams = [
        shapes_by_offset[offset] + i * _SHAPES for i, offset in enumerate(SHAPE_OFFSETS)
    ]
    bigrams = [
        (shapes_by_offset[offset] + len(SHAPE_OFFSETS) + i * _SHAPES) * _SHAPES
        + shapes_by_offset[offset + 1]
        for i, offset in enumerate(PAIR_OFFSETS)
    ]
    return np.array(unigrams + bigrams)


def _get_shape_ids(tokens: Words) -> np.ndarray:
    char_masks = tokens.character_kinds(_CHAR_CLASS_TABLE).astype(np.intp)
    word_shapes = _WORD_SHAPES.take(
        char_masks * (_MAX_WORD_LENGTH + 1)
        + np.minimum(tokens.lengths, _MAX_WORD_LENGTH)
    )
    shapes = np.where(
        char_masks, word_shapes, _MARK_SHAPES.take(tokens.bytes_at(tokens.starts))
    )
    for cue_hash, group in zip(_CUES.hashes, _CUES.owners, strict=True):
        shapes[tokens.hashes == cue_hash] = _FIRST_CUE + group
    return 2 * shapes + np.frombuffer(NON_WHITESPACE, np.uint8).take(
        tokens.bytes_at(tokens.starts - 1)
    )

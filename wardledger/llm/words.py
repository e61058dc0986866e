"""Vectorized batch tokenization that stores words as offsets into one buffer instead of Python strings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from wardledger.llm.batches import sizes_to_offsets


def build_byte_table(*patterns: bytes) -> bytes:
    """Build a `bytes.translate` lookup table in which bit i is set for bytes that match pattern i."""
    return bytes(
        sum(
            bool(re.match(pattern, bytes([byte]))) << bit
            for bit, pattern in enumerate(patterns)
        )
        for byte in range(256)
    )


# Lookup tables that define word characters. Both include all non-ASCII bytes.
NON_WHITESPACE = build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts backed by a single byte buffer.

    Word i is `data[starts[i]:ends[i]]`. Text j begins at `text_starts[j]` and is followed by a newline.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls,
        texts: Sequence[bytes],
        word_bytes: bytes = NON_WHITESPACE,
        with_marks: bool = False,
    ) -> Words:
        """Tokenize texts into runs of `word_bytes`.

        If `with_marks` is set, each remaining non-whitespace character becomes a separate token.
        """
        data = b"\n".join([*texts, b""])
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        is_boundary = np.diff(in_word, prepend=False)
        if with_marks:
            is_punct = np.frombuffer(data.translate(NON_WHITESPACE), bool) & ~in_word
            starts = np.flatnonzero(is_boundary & in_word | is_punct)
            ends = np.flatnonzero(is_boundary & ~in_word | np.roll(is_punct, 1))
        else:
            starts, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
        return cls(
            data, sizes_to_offsets([len(text) + 1 for text in texts]), starts, ends
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: text j spans words `bounds[j]` to `bounds[j + 1]` (exclusive)."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each ASCII-lowercased word. Words of up to 16 bytes are read as one or two integers."""
        lowered = self.data.lower() + bytes(8)
        uint64_view = np.ndarray(len(self.data), "<u8", lowered, strides=1)
        hashes = _mix_hash(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)],
            self.lengths,
        )
        over_8_bytes = np.flatnonzero(self.lengths > 8)
        hashes[over_8_bytes] = _mix_hash(
            uint64_view[self.ends[over_8_bytes] - 8], hashes[over_8_bytes]
        )
        over_16_bytes = over_8_bytes[self.lengths[over_8_bytes] > 16]
        long_words = _slices(
            lowered, self.starts[over_16_bytes], self.ends[over_16_bytes]
        )
        hashes[over_16_bytes] = np.fromiter(
            map(xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes

    def bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)[positions]

    def character_kinds(self, table: bytes) -> np.ndarray:
        """Return each word's character class mask, the bitwise OR of its bytes' entries in `table`.

        `table` comes from `build_byte_table` and must map separators to 0.
        """
        return np.bitwise_or.reduceat(
            np.frombuffer(self.data.translate(table), np.uint8), self.starts
        )

    def line_bounds(self) -> np.ndarray:
        """Return word offsets per non-blank line, in the same format as `bounds`."""
        newlines = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return np.union1d([0], np.searchsorted(self.starts, newlines))

    def runs(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that lies within a single text."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def phrases(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the words in each [start, stop) range, ASCII-lowercased and joined by single spaces."""
        normalized, offsets = self._spaced
        return _slices(normalized, offsets[start_indices], offsets[stop_indices] - 1)

    @cached_property
    def _spaced(self) -> tuple[bytes, np.ndarray]:
        is_boundary = np.zeros(len(self.data), bool)
        is_boundary[self.starts] = is_boundary[self.ends] = True
        offsets = sizes_to_offsets(self.lengths + 1)
        normalized = np.frombuffer(self.data.lower(), np.uint8)[
            np.logical_xor.accumulate(is_boundary) | is_boundary
        ]
        normalized[offsets[1:] - 1] = ord(" ")
        return normalized.tobytes(), offsets


def hash_ngrams(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at `offsets` from each position, skipping incomplete windows. (0, 1) gives bigrams."""
    size = max(len(values) - offsets[-1], 0)
    combined = np.zeros(size, np.uint64)
    for offset in offsets:
        combined *= _GOLDEN
        combined += values[offset : offset + size]
    return _mix_hash(combined, np.array([sum(2**offset for offset in offsets)]))


def _mix_hash(values: np.ndarray, salt: np.ndarray) -> np.ndarray:
    mixed = values + salt.astype(np.uint64) * _GOLDEN
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def _slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )

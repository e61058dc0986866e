"""Encode whole texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from wardledger.llm.batches import binary_array, apply_text_udf, sizes_to_offsets

ID_TYPE = np.dtype("<u4")

# Size limit for each Python worker's cache of words and their token ids.
REMEMBERED_BYTES = 48 * 2**20

_SLICE_BYTES = 3 * 2**20
_WORDS_PER_CALL = 128


def token_ids(docs: DataFrame, tokenizer_path: str) -> Column:
    """Encode each `text` as a binary value of little-endian 32-bit token ids, without adding special tokens.

    The tokenizer file is read on the driver. A null text has no ids, and invalid UTF-8 is decoded as U+FFFD.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return apply_text_udf(
        docs,
        lambda texts: _get_encoder(definition.value).encode(texts),
        "binary",
        _SLICE_BYTES,
    )


class Encoder:
    """A caching tokenizer wrapper that produces identical ids, several times faster for plain byte-level BPE.

    Such a tokenizer never merges across the whitespace after a word, so texts are split at those boundaries and
    only words missing from the cache are tokenized.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _preserves_word_boundaries(self._tokenizer)
            else None
        )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: list[bytes]) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts]
        if self._token_bytes is None:
            return pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in self._tokenize(decoded)],
                pa.binary(),
            )
        data, text_starts = _to_binary_buffers(pa.array(decoded, pa.binary()))
        is_boundary = _word_boundary_mask(data, text_starts[-1])
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, offsets = _to_binary_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return binary_array(ids, offsets[np.searchsorted(boundaries, text_starts)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_matches = pc.index_in(self._words, words)
        hit_idx = cache_matches.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        new_ids = self._tokenize_words(new_words)
        ids = pa.concat_arrays([self._ids.filter(cache_matches.is_valid()), new_ids])
        # Frequent words tend to be cached early, so evict the newest entries.
        is_cache_full = self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES
        num_retained = len(self._words) // 2 if is_cache_full else None
        self._words = pa.concat_arrays([self._words[:num_retained], new_words])
        self._ids = pa.concat_arrays([self._ids[:num_retained], new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Tokenizer calls are expensive, so words are concatenated into chunks wherever that preserves their
        boundaries. Token byte lengths then map the ids back to their words.
        """
        data, offsets = _to_binary_buffers(words)
        is_chunk_start = ~_word_boundary_mask(data, offsets[-1])[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = is_chunk_start[-1] = True
        chunks = (
            binary_array(data, offsets[is_chunk_start]).cast(pa.string()).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(self._tokenize(chunks)), ID_TYPE)
        bounds = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return binary_array(pa.py_buffer(ids), bounds * ID_TYPE.itemsize)

    def _tokenize(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. The vocabulary represents each byte as one character."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _word_boundary_mask(text: pa.Buffer, size: int) -> np.ndarray:
    """Return a mask of length `size + 1` marking the spaces and line feeds that follow a visible character."""
    data = np.append(np.frombuffer(text, np.uint8, size), np.uint8(0))
    # Other Unicode whitespace is a control code, two bytes starting with C2, or three bytes starting with E1 to E3.
    may_follow_whitespace = (
        np.roll(data <= 0x20, 1)
        | np.roll(data == 0xC2, 2)
        | np.roll((data >= 0xE1) & (data <= 0xE3), 3)
    )
    return ((data == ord(" ")) | (data == ord("\n"))) & ~may_follow_whitespace


def _to_binary_buffers(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and offsets of a newly built (unsliced) binary array."""
    _, offsets, data = values.buffers()
    return data, np.frombuffer(offsets, np.int32, len(values) + 1)

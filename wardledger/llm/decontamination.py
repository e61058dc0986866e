"""Detect benchmark contamination in training documents by winnowing.

Each window of words is fingerprinted by the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", SIGMOD 2003). The fingerprint depends only on the window,
so identical windows always match, and adjacent windows usually share one. A document's fingerprints are
prefiltered against a bitmap of the benchmark's fingerprints. Each hit is expanded to the windows that produced it,
and these candidates are joined to the benchmark windows on fingerprint and words, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.batches import apply_text_udf, group_into_lists, concat_ranges
from wardledger.llm.documents import total_span_length, document_key, merge_spans
from wardledger.llm.words import ALPHANUMERIC, Words, hash_ngrams
from wardledger.operators.skew import broadcast_if_small, lookup_join
from wardledger.storage.scratch import (
    SizeEstimate,
    materialize,
    materialize_and_measure,
)

# The bitmap grows with the benchmark up to 32 MiB. A denser bitmap passes more false positives to the join, but
# never misses a match.
BITMAP_BITS_PER_WINDOW = 1024
MAX_BITMAP_BITS = 2**28

_WINDOWS_TYPE = (
    "array<struct<start: long, end: long, fingerprint: long, words: binary>>"
)
_JOIN_KEYS = ["fingerprint", "words"]


@dataclass(frozen=True)
class BenchmarkIndex:
    """A materialized table of each benchmark item's distinct windows, and a `bitmap` of their fingerprints.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
    """

    windows: DataFrame
    size: SizeEstimate
    bitmap: np.ndarray
    window_lengths: tuple[int, ...]
    gram_words: int

    @classmethod
    def build(
        cls, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
    ) -> BenchmarkIndex:
        """Index the `text` of each `item_id`. `gram_words` only affects performance.

        An item shorter than a window yields one window, and an item with null text or no words yields none. Rows
        that share an id are one item. Items with a null id still match, but are not listed in `item_ids`.
        """
        extract_windows = partial(
            _extract_item_windows, window_words=window_words, gram_words=gram_words
        )
        windows, size = materialize_and_measure(
            benchmark.select(
                "item_id",
                F.inline(apply_text_udf(benchmark, extract_windows, _WINDOWS_TYPE)),
            )
            .select(
                *_JOIN_KEYS, "item_id", (F.col("end") - F.col("start")).alias("length")
            )
            .distinct()
        )
        lengths = {
            window_words,
            *(row.length for row in windows.select("length").distinct().collect()),
        }
        return cls(
            windows,
            size,
            _build_bitmap(windows, size.rows),
            tuple(sorted(lengths)),
            gram_words,
        )

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words` and the benchmark overlap for each row of `docs`.

        `spans` are the maximal word ranges (zero-based, end exclusive) covered by matching windows. `n_hit` counts
        the words in those ranges, and `item_ids` is the sorted list of matched benchmark items.
        A null text has no words. Duplicate rows are preserved, rows with a null or duplicate id each get the matches
        for their own text, and extra columns are ignored.
        """
        prefiltered = materialize(self._screened(docs))
        matches = materialize(self._hits(prefiltered))
        matched_items = (
            self._joined(matches.select("document", *_JOIN_KEYS).distinct(), "inner")
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        spans = F.coalesce("spans", F.array())
        return prefiltered.join(
            merge_spans(matches).join(matched_items, "document"), "document", "left"
        ).select(
            "document.doc_id",
            "n_words",
            total_span_length(spans).alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that contain no benchmark window, unchanged."""
        contaminated = broadcast_if_small(
            self._hits(self._screened(docs)).select("document").distinct()
        )
        return docs.join(
            contaminated, document_key(docs) == contaminated["document"], "left_anti"
        )

    def _screened(self, docs: DataFrame) -> DataFrame:
        find_candidates = partial(
            _find_candidate_windows,
            bitmap=self.bitmap,
            lengths=self.window_lengths,
            gram_words=self.gram_words,
        )
        candidates = apply_text_udf(
            docs, find_candidates, f"struct<n_words: long, suspects: {_WINDOWS_TYPE}>"
        )
        return docs.select(
            document_key(docs).alias("document"), candidates.alias("found")
        ).select("document", "found.*")

    def _hits(self, prefiltered: DataFrame) -> DataFrame:
        # Use `inline_outer`: `inline` would add a filter on empty arrays, which evaluates the UDF twice per text.
        return self._joined(
            prefiltered.select("document", F.inline_outer("suspects")), "left_semi"
        )

    def _joined(self, candidates: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            candidates.where(F.isnotnull("words")),
            self.windows,
            _JOIN_KEYS,
            how,
            self.size,
        )


def winnow(words: Words, length: int, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and fingerprint (minimum k-gram hash) of every window of `length` words."""
    ngram_size = min(gram_words, length)
    hashes = hash_ngrams(words.hashes, range(ngram_size))
    starts = words.runs(length)
    n_positions = max(len(words) - length + 1, 0)
    min_hashes = reduce(
        np.minimum,
        [
            hashes[shift : shift + n_positions]
            for shift in range(length - ngram_size + 1)
        ],
    )
    return starts, min_hashes[starts].view(np.int64)


def _extract_item_windows(
    texts: list[bytes], window_words: int, gram_words: int
) -> pa.Array:
    words = Words.split(texts, ALPHANUMERIC)
    window_batches = []
    for length in range(1, window_words + 1):
        starts, fingerprints = winnow(words, length, gram_words)
        is_window = (
            np.minimum(words.counts, window_words)[words.owners[starts]] == length
        )
        window_batches.append(
            (starts[is_window], starts[is_window] + length, fingerprints[is_window])
        )
    return _group_windows_by_text(words, window_batches)


def _find_candidate_windows(
    texts: list[bytes], bitmap: np.ndarray, lengths: tuple[int, ...], gram_words: int
) -> pa.Array:
    words = Words.split(texts, ALPHANUMERIC)
    window_batches = []
    for length in lengths:
        starts, fingerprints = winnow(words, length, gram_words)
        run_starts = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
        bit_indexes = fingerprints[run_starts] & (64 * len(bitmap) - 1)
        is_hit = (bitmap[bit_indexes >> 6] >> (bit_indexes & 63) & 1).astype(bool)
        candidates = concat_ranges(
            run_starts[is_hit], np.diff(run_starts, append=len(starts))[is_hit]
        )
        window_batches.append(
            (starts[candidates], starts[candidates] + length, fingerprints[candidates])
        )
    return pa.StructArray.from_arrays(
        [words.counts, _group_windows_by_text(words, window_batches)],
        ["n_words", "suspects"],
    )


def _group_windows_by_text(
    words: Words, window_batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> pa.Array:
    starts, stops, fingerprints = map(np.concatenate, zip(*window_batches, strict=True))
    text_indexes = words.owners[starts]
    text_offsets = words.bounds[text_indexes]
    windows = pa.StructArray.from_arrays(
        [
            starts - text_offsets,
            stops - text_offsets,
            fingerprints,
            pa.array(words.phrases(starts, stops), pa.binary()),
        ],
        ["start", "end", *_JOIN_KEYS],
    )
    return group_into_lists(windows, text_indexes, len(words.counts))


def _build_bitmap(windows: DataFrame, window_count: int) -> np.ndarray:
    """Build a power-of-two-sized bitmap of 64-bit words, setting the bit indexed by each fingerprint's low bits."""
    n_bits = min(
        BITMAP_BITS_PER_WINDOW * 2 ** window_count.bit_length(), MAX_BITMAP_BITS
    )
    nonzero_words = (
        windows.select(F.pmod("fingerprint", F.lit(n_bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap

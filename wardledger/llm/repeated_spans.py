"""Sentence-level deduplication of repeated passages in a corpus.

Each span of a few consecutive sentences is hashed, and every occurrence of a hash after the first is removed
(Raffel et al., "Exploring the limits of transfer learning", JMLR 2020).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardledger.llm.batches import Batches, map_batches, concat_ranges, iter_text_slices
from wardledger.llm.documents import document_key, merge_spans
from wardledger.llm.words import Words, hash_ngrams
from wardledger.operators.skew import broadcast_if_small

# A sentence ends at the end of a line, or at a word ending in a terminator followed by at most one closing mark.
TERMINATORS = list(b".!?")
CLOSING_MARKS = list(b"\"')]")

# A clause starts at a bigram whose hash is the minimum within this many words on either side.
CLAUSE_SEARCH_DISTANCE = 3


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as a sliding window of `sentences` sentences, extended to `min_words` to avoid chance matches.

    A window with fewer sentences also counts once it has `enough_words`, which catches passages of a few long
    sentences, or `min_words` if it ends the text. Windows extend both forwards and backwards from every sentence,
    so a repeated passage is covered through its last sentence, and any text of at least `min_words` is fully covered.

    A sentence longer than `run_on_words`, as in unpunctuated text, is also split into clauses that count as
    sentences. Clause boundaries are content-defined, so a passage is split the same way wherever it appears.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    run_on_words: int = 40

    def spans(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return each span's text index, byte range (including trailing whitespace) and a hash of its words."""
        words = Words.split(texts)
        last_byte = words.bytes_at(words.ends - 1)
        prev_byte = words.bytes_at(words.ends - 2)
        ends_sentence = np.isin(last_byte, TERMINATORS) | np.isin(
            last_byte, CLOSING_MARKS
        ) & np.isin(prev_byte, TERMINATORS)
        sentence_bounds = np.union1d(
            words.line_bounds(), np.flatnonzero(ends_sentence) + 1
        )
        clause_bounds = np.union1d(
            sentence_bounds, self._clause_starts(words, sentence_bounds)
        )
        packed_spans = np.union1d(
            self._runs(words, sentence_bounds), self._runs(words, clause_bounds)
        )
        word_starts, word_stops = np.divmod(packed_spans, 2**32)
        text_idx = words.owners[word_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[word_stops],
            words.text_starts[text_idx + 1] - 1,
        )
        digests = pa.array(
            map(xxh3_128_digest, words.phrases(word_starts, word_stops)), pa.binary()
        )
        return (
            text_idx,
            words.starts[word_starts] - words.text_starts[text_idx],
            byte_ends - words.text_starts[text_idx],
            digests,
        )

    def _runs(self, words: Words, bounds: np.ndarray) -> np.ndarray:
        """Return the spans over sentence `bounds`, packed as start word (upper 32 bits) and stop word (lower 32)."""
        starts, stops = bounds[:-1], bounds[1:]
        text_idx = words.owners[starts]
        forward_stops = np.minimum(self._stops(bounds), words.bounds[text_idx + 1])
        backward_starts = -self._stops(-bounds[::-1])[:, ::-1]
        forward_spans = (starts << 32 | forward_stops)[
            forward_stops - starts >= self.min_words
        ]
        backward_spans = (backward_starts << 32 | stops)[
            backward_starts >= words.bounds[text_idx]
        ]
        return np.concatenate([forward_spans, backward_spans])

    def _stops(self, bounds: np.ndarray) -> np.ndarray:
        """Return two rows of stops: for each sentence's full window, and for that window cut at `enough_words`.

        The stop lies past the end of `bounds` if the window can't be completed.
        """
        starts = bounds[:-1]
        full_idx = np.minimum(np.arange(len(starts)) + self.sentences, len(bounds))
        early_idx = np.minimum(
            full_idx, np.searchsorted(bounds, starts + self.enough_words)
        )
        stop_idx = np.maximum(
            [full_idx, early_idx], np.searchsorted(bounds, starts + self.min_words)
        )
        return np.append(bounds, bounds[-1] + 1)[stop_idx]

    def _clause_starts(self, words: Words, sentence_bounds: np.ndarray) -> np.ndarray:
        lengths = np.diff(sentence_bounds)
        is_run_on = lengths > max(self.run_on_words, 2 * CLAUSE_SEARCH_DISTANCE)
        starts = concat_ranges(
            sentence_bounds[:-1][is_run_on] + CLAUSE_SEARCH_DISTANCE,
            lengths[is_run_on] - 2 * CLAUSE_SEARCH_DISTANCE - 1,
        )
        bigram_hashes = hash_ngrams(words.hashes, (0, 1))
        for shift in range(-CLAUSE_SEARCH_DISTANCE, CLAUSE_SEARCH_DISTANCE + 1):
            starts = starts[bigram_hashes[starts] <= bigram_hashes[starts + shift]]
        return starts


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from `text` and add `removed_spans`, their UTF-8 byte ranges in the original text.

    The first occurrence of each span is kept, ordered by document id (nulls last), text hash and position.
    Matching ignores differences in whitespace and ASCII case. No rows are dropped: a full duplicate becomes empty,
    a null text stays null, and a text too short for a span is unchanged. Rows with the same id and text count as
    one document and get the same result. Other columns are preserved; an existing `removed_spans` is overwritten.
    """
    spans_to_remove = broadcast_if_small(merge_spans(_find_duplicate_spans(docs, rule)))
    keyed_docs = docs.select(
        document_key(docs).alias("document"), F.struct("*").alias("row")
    )
    cleaned_text = F.coalesce(_remove_spans(F.col("raw"), F.col("spans")), "row.text")
    cleaned_row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("removed_spans", F.coalesce("spans", F.array()))
    )
    return (
        keyed_docs.join(spans_to_remove, "document", "left")
        .withColumn(
            "raw", F.when(F.isnotnull("spans"), F.col("row.text").cast("binary"))
        )
        .select(F.inline(F.array(cleaned_row)))
    )


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the `document`, `start` and `end` of every span occurrence after the first, using a single shuffle.

    Repeats within a batch are already known to be duplicates, so they are merged and salted to avoid skew. Even a
    span that occurs in every document sends only one row per batch to the task that ranks it.
    """
    keyed_docs = docs.select(document_key(docs).alias("document"), "text").select(
        "document.*", "text"
    )
    id_type = keyed_docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, start long, end long, digest binary, is_later boolean"
    salt = F.when(F.col("is_later"), F.hash("doc_id", "start"))
    digest_window = Window.partitionBy("digest", salt).orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    return (
        map_batches(keyed_docs, partial(_hash_spans, rule=rule), schema)
        .withColumn("rank", F.rank().over(digest_window))
        .where(F.col("is_later") | (F.col("rank") > 1))
        .select(F.struct("doc_id", "text_hash").alias("document"), "start", "end")
    )


def _hash_spans(batches: Batches, rule: SpanRule) -> Batches:
    key_cols = ["doc_id", "text_hash"]
    for batch in batches:
        indexed_keys = pa.table(batch.select(key_cols)).append_column(
            "row", [np.arange(len(batch))]
        )
        distinct_docs = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
            [("row", "min")]
        )
        row_idx = distinct_docs.sort_by([(name, "ascending") for name in key_cols])[
            "row_min"
        ].to_numpy()
        span_batches, offset = [], 0
        for texts in iter_text_slices(batch["text"].take(row_idx)):
            text_idx, starts, ends, digests = rule.spans(texts)
            span_batches.append(
                pa.record_batch(
                    {
                        "row": row_idx[offset + text_idx],
                        "start": starts,
                        "end": ends,
                        "digest": digests,
                    }
                )
            )
            offset += len(texts)
        spans = pa.concat_batches(span_batches)
        # Dictionary codes are assigned in order of appearance, so only a first occurrence raises the running maximum.
        max_code = np.maximum.accumulate(
            spans["digest"].dictionary_encode().indices.to_numpy()
        )
        is_first = np.diff(max_code, prepend=-1) > 0
        for subset, is_duplicate in (
            (spans.filter(is_first), False),
            (_merge_overlapping_spans(spans.filter(~is_first)), True),
        ):
            columns = [
                *batch.select(key_cols).take(subset["row"]).columns,
                *subset.columns[1:],
                np.full(len(subset), is_duplicate),
            ]
            yield pa.record_batch(
                columns, [*key_cols, "start", "end", "digest", "is_later"]
            )


def _merge_overlapping_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping spans within each text. The input must be grouped by `row` and sorted by `start`."""
    row, start, end = (spans[name].to_numpy() for name in ("row", "start", "end"))
    group_starts = np.flatnonzero(
        (np.diff(row, prepend=-1) != 0) | (start > np.roll(end, 1))
    )
    merged_ends = pa.array(np.maximum.reduceat(end, group_starts))
    return spans.take(group_starts).set_column(
        spans.schema.get_field_index("end"), "end", merged_ends
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Return the text with `spans` removed. A line that loses only its trailing sentences keeps its line feed."""
    line_feed = F.lit(b"\n")

    def get_text_before(span: Column, index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        starts_mid_line = (span["start"] > 0) & (
            F.substring(text_bytes, span["start"], 1) != line_feed
        )
        line_break = F.when(
            starts_mid_line & (F.substring(text_bytes, span["end"], 1) == line_feed),
            "\n",
        ).otherwise("")
        return F.concat(
            F.substring(text_bytes, start + 1, span["start"] - start).cast("string"),
            line_break,
        )

    suffix = F.substr(text_bytes, F.element_at(spans, -1)["end"] + 1).cast("string")
    return F.concat(F.array_join(F.transform(spans, get_text_before), ""), suffix)

"""Perplexity under a class-based bigram model (Brown et al., "Class-based n-gram models of natural language", 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Texts are split on whitespace with A-Z
lowercased. Each text gets one end token, which also serves as the context of the first word.

The vocabulary is a table that grows with the corpus, so only its head (the most frequent words) is shipped to tasks.
Counts and classes of tail words are looked up with a join. Only words too rare to be clustered by their context
share the class RARE.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardledger.llm.batches import (
    Batches,
    binary_array,
    apply_text_udf,
    group_into_lists,
    map_batches,
    sizes_to_offsets,
    iter_text_slices,
)
from wardledger.llm.word_classes import (
    FIRST_UNRESERVED_CLASS,
    RARE,
    WORD_ID_TYPE,
    Exchange,
)
from wardledger.llm.words import Words
from wardledger.operators.skew import lookup_join
from wardledger.storage.scratch import (
    materialize,
    materialize_and_measure,
    materialized,
)

# Additive smoothing: added to the count of every word, and of one extra entry that represents all unknown words.
SMOOTHING_COUNT = 0.5

# Weight, in observations, of the prior that smooths transitions towards the class frequencies.
TRANSITION_PRIOR = 20.0

# Longer words are excluded from the head to bound its size in bytes.
MAX_HEAD_WORD_BYTES = 64

# These sentinels can't collide with real words, which are non-empty and contain no whitespace.
_END_TOKEN, _NO_TOKEN = b"", b" "

_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent `words`, indexed by word id, with their `counts` and `classes`.

    `steps[a, b]` is log10(P(class b | class a) / total smoothed count of the words in class b).
    """

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    steps: np.ndarray


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted class-based bigram model.

    `vocabulary` holds each training `word` with its `count`; `tokens` and `types` are the total and distinct counts.
    Its `tail_class` column is the class of a tail word, and is null for head words and words that remain RARE.
    """

    vocabulary: DataFrame
    tokens: int
    types: int
    head: HeadVocabulary

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        exchange: Exchange = Exchange(),
        head_words: int = 2**17,
        min_count: int = 3,
    ) -> ClassBigramModel:
        """Count and cluster the words in the `text` column of `docs`.

        Texts are not deduplicated, and a null text is treated as empty. Every word that occurs at least `min_count`
        times is assigned a class. The head holds the `head_words` most frequent words.
        """
        totals = Observation()
        n_end_tokens = F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count"))).alias(
            "ends"
        )
        n_clusterable = F.count_if(
            (F.col("count") >= min_count) & (F.col("word") != _END_TOKEN)
        ).alias("classed")
        vocabulary = materialize(
            map_batches(docs.select("text"), _count_words, "word binary, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .observe(
                totals,
                F.sum("count").alias("tokens"),
                F.count("*").alias("types"),
                n_end_tokens,
                n_clusterable,
            )
        )
        n_tokens, n_types, n_end_tokens, n_clusterable = (
            totals.get[name] or 0 for name in ("tokens", "types", "ends", "classed")
        )
        top_words = (
            vocabulary.where(
                (F.col("count") >= min_count)
                & F.octet_length("word").between(1, MAX_HEAD_WORD_BYTES)
            )
            .orderBy(F.desc("count"), "word")
            .limit(head_words)
            .toArrow()
        )
        words = pa.concat_arrays(
            [
                pa.array([_NO_TOKEN, _END_TOKEN]),
                *top_words["word"].cast(pa.binary()).chunks,
            ]
        )
        counts = np.concatenate([[0, n_end_tokens], top_words["count"].to_numpy()])
        encoded_schema = "struct<numbers: binary, rare: array<binary>>"
        encoded = apply_text_udf(
            docs, partial(_encode_texts, words=words), encoded_schema, _SLICE_BYTES
        )
        with materialized(
            docs.select(encoded.alias("parts")).select("parts.*")
        ) as corpus:
            classes = exchange.cluster(corpus, len(words))
            transitions = exchange.transitions(corpus, classes)
            class_counts = np.bincount(
                classes, counts + SMOOTHING_COUNT, exchange.classes
            )
            if n_clusterable > len(top_words):
                tail, size = materialize_and_measure(
                    exchange.tail_classes(corpus, classes, transitions, min_count)
                )
                transitions += exchange.tail_changes(corpus, tail, size)
                for tail_class, smoothed_count in (
                    tail.groupBy("tail_class")
                    .agg(F.sum(F.col("count") + SMOOTHING_COUNT))
                    .collect()
                ):
                    class_counts[tail_class] += smoothed_count
                vocabulary = materialize(
                    vocabulary.join(tail.select("word", "tail_class"), "word", "left")
                )
            else:
                vocabulary = vocabulary.withColumn(
                    "tail_class", F.lit(None).cast("int")
                )
        class_counts[RARE] += _smoothed_total(n_tokens, n_types) - class_counts.sum()
        return cls(
            vocabulary,
            n_tokens,
            n_types,
            HeadVocabulary(
                words, counts, classes, _transition_log_probs(transitions, class_counts)
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` for each row of `docs`.

        `score` is the log10 probability of the whole text. `unigram_score` is the same without classes or context,
        and `n_known` counts the tokens seen in training. A null or blank text is scored as just the end token.
        Duplicate rows and null ids are scored like any others, and extra columns are ignored. A model fitted on an
        empty corpus treats every token as unknown and still returns finite scores.
        """
        rare_schema = "array<struct<word: binary, at: int, before: int, after: int>>"
        scores_schema = f"struct<n_tokens: long, known: long, counts: double, steps: double, rare: {rare_schema}>"
        head_scores = apply_text_udf(
            docs,
            partial(_score_head_words, head=self.head),
            scores_schema,
            _SLICE_BYTES,
        )
        # Materialize the nondeterministic row ids so that both downstream reads and any retry see the same values.
        partial_scores = materialize(
            docs.select("doc_id", head_scores.alias("sums")).select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
            )
        )
        # A word that was rare in training can still be a hot key in `docs`.
        rare_words = partial_scores.select("row", F.inline("rare"))
        tail_adjustments = (
            lookup_join(rare_words, self.vocabulary, ["word"], facts_are_stored=True)
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING_COUNT)).alias("rare_gain"),
                _tail_class_adjustment(self.head.steps).alias("class_gain"),
            )
        )
        log_counts = F.col("counts") + F.coalesce("rare_gain", F.lit(0.0))
        log_total = float(np.log10(_smoothed_total(self.tokens, self.types)))
        score = log_counts + F.col("steps") + F.coalesce("class_gain", F.lit(0.0))
        return partial_scores.join(tail_adjustments, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def _smoothed_total(n_tokens: int, n_types: int) -> float:
    return n_tokens + SMOOTHING_COUNT * (n_types + 1)


def _transition_log_probs(
    transitions: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    class_counts[:FIRST_UNRESERVED_CLASS] = np.maximum(
        class_counts[:FIRST_UNRESERVED_CLASS], SMOOTHING_COUNT
    )
    scaled_transitions = transitions / np.maximum(class_counts, SMOOTHING_COUNT)
    return np.log10(
        (scaled_transitions + TRANSITION_PRIOR / class_counts.sum())
        / (transitions.sum(axis=1)[:, None] + TRANSITION_PRIOR)
    )


def _tail_class_adjustment(log_probs: np.ndarray) -> Column:
    """Aggregate a text's `rare` words into the change in transition score from using `tail_class` instead of RARE."""
    flat_log_probs = F.lit(log_probs.ravel())
    tail_class = F.col("tail_class")
    prev_class = F.col("before")
    next_class = F.col("after")

    def log_prob(from_class: Column | int, to_class: Column | int) -> Column:
        return flat_log_probs[from_class * len(log_probs) + to_class]

    def correct_adjacent_pair(left: Column, right: Column) -> Column:
        """Correct the transition between adjacent tail words, each of which was scored as if the other were RARE."""
        a, b = left["tail_class"], right["tail_class"]
        correction = (
            log_prob(a, b)
            - log_prob(a, RARE)
            - log_prob(RARE, b)
            + log_prob(RARE, RARE)
        )
        return F.when(right["at"] == left["at"] + 1, correction).otherwise(0.0)

    word_delta = (
        log_prob(prev_class, tail_class)
        - log_prob(prev_class, RARE)
        + log_prob(tail_class, next_class)
        - log_prob(RARE, next_class)
    )
    is_adjacent_to_rare = F.isnotnull(tail_class) & (
        (prev_class == RARE) | (next_class == RARE)
    )
    words = F.sort_array(
        F.collect_list(F.when(is_adjacent_to_rare, F.struct("at", "tail_class")))
    )
    corrections = F.zip_with(
        words, F.slice(words, 2, F.size(words)), correct_adjacent_pair
    )
    return F.sum(word_delta) + F.aggregate(
        corrections, F.lit(0.0), lambda acc, correction: acc + correction
    )


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the offsets at which each text starts."""
    words = Words.split(texts)
    lengths = np.insert(words.lengths, words.bounds[1:], len(_END_TOKEN))
    token_bytes = words.data.lower().translate(None, delete=b" \t\n\v\f\r")
    return binary_array(
        pa.py_buffer(token_bytes), sizes_to_offsets(lengths)
    ), sizes_to_offsets(words.counts + 1)


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        word_counts = pa.chunked_array(
            [_tokenize(texts)[0] for texts in iter_text_slices(batch["text"])]
        ).value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _lookup_word_ids(tokens: pa.Array, words: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, words).fill_null(RARE).to_numpy().astype(WORD_ID_TYPE)


def _encode_texts(texts: list[bytes], words: pa.Array) -> pa.Array:
    tokens, offsets = _tokenize(texts)
    word_ids = _lookup_word_ids(tokens, words)
    rare_indexes = np.flatnonzero(word_ids == RARE)
    rare_words = group_into_lists(
        tokens.take(rare_indexes),
        np.searchsorted(offsets, rare_indexes, "right") - 1,
        len(texts),
    )
    packed_ids = binary_array(pa.py_buffer(word_ids), offsets * WORD_ID_TYPE.itemsize)
    return pa.StructArray.from_arrays([packed_ids, rare_words], ["numbers", "rare"])


def _score_head_words(texts: list[bytes], head: HeadVocabulary) -> pa.Array:
    """Score each text treating non-head words as unknown, and list those `rare` words with their adjacent classes."""
    tokens, offsets = _tokenize(texts)
    word_ids = _lookup_word_ids(tokens, head.words)
    counts = head.counts[word_ids]
    classes = head.classes[word_ids]
    terms = (
        (counts > 0).astype(np.int64),
        np.log10(counts + SMOOTHING_COUNT),
        head.steps[np.roll(classes, 1), classes],
    )
    rare_indexes = np.flatnonzero(word_ids == RARE)
    text_indexes = np.searchsorted(offsets, rare_indexes, "right") - 1
    context_fields = (
        field.astype(np.int32)
        for field in (
            rare_indexes - offsets[text_indexes],
            classes[rare_indexes - 1],
            classes[rare_indexes + 1],
        )
    )
    rare_structs = pa.StructArray.from_arrays(
        [tokens.take(rare_indexes), *context_fields], ["word", "at", "before", "after"]
    )
    rare_words = group_into_lists(rare_structs, text_indexes, len(texts))
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            *(np.add.reduceat(term, offsets[:-1]) for term in terms),
            rare_words,
        ],
        ["n_tokens", "known", "counts", "steps", "rare"],
    )

"""Near-duplicate detection with SimHash: 64-bit document fingerprints matched by Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardledger.llm.batches import Batches, apply_text_udf, map_batches, concat_ranges
from wardledger.llm.documents import corpus_sort_key, document_key
from wardledger.llm.popcount_grid import PopcountGrid
from wardledger.llm.words import Words
from wardledger.operators.components import connected_components
from wardledger.operators.skew import (
    broadcast_if_small,
    lookup_join,
    adaptive_lookup_join,
)
from wardledger.storage.scratch import materialize, materialize_and_measure

# This seed makes shingle hashes match Spark's `xxhash64`.
SHINGLE_SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, grid: PopcountGrid = PopcountGrid()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the group) for each row of `docs`.

    A group is a connected component of fingerprints linked within Hamming distance `grid.max_distance`. Texts are
    split on whitespace and ASCII-lowercased. A text shorter than a shingle counts as one shingle. A null or blank
    text has fingerprint 0, which is matched like any other. Duplicate rows are preserved, and rows that share an
    id are each grouped by their own text. Rows with null ids are matched too; `component_id` is null if every id
    in the group is null. Other columns are ignored.
    """
    return _with_group_representative(docs, shingle_words, grid).select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, grid: PopcountGrid = PopcountGrid()
) -> DataFrame:
    """Keep one unchanged row from each of the `near_duplicate_groups`: the one with the smallest id, nulls last."""
    duplicate_keys = broadcast_if_small(
        _with_group_representative(docs, shingle_words, grid)
        .groupBy("document", (F.col("document") == F.col("first")).alias("is_first"))
        .count()
        .where(~F.col("is_first") | (F.col("count") > 1))
    )
    keyed_docs = docs.select(
        document_key(docs).alias("document"), F.struct("*").alias("row")
    )
    deduped_representatives = keyed_docs.join(
        duplicate_keys.where("is_first"), "document", "left_semi"
    ).dropDuplicates(["document"])
    return (
        keyed_docs.join(duplicate_keys, "document", "left_anti")
        .unionByName(deduped_representatives)
        .select("row.*")
    )


def label_small_graph(links: DataFrame) -> DataFrame:
    """Label connected components by running union-find on the bounded set of edges left by the distributed passes."""

    def label_components(batches: Batches) -> Batches:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for src, dst in zip(*batch.to_pydict().values(), strict=True):
                parents[find_root(src)] = find_root(dst)
        yield pa.record_batch(
            {"node": list(parents), "component": list(map(find_root, parents))}
        )

    return map_batches(links.coalesce(1), label_components, "node long, component long")


def _with_group_representative(
    docs: DataFrame, shingle_words: int, grid: PopcountGrid
) -> DataFrame:
    """Return each row's `document` key, its `fingerprint` and `first`, the key of its group's representative.

    Fingerprints are deduplicated before the search, so any number of exact duplicates becomes a single node.
    """
    fingerprint = apply_text_udf(
        docs, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprinted_docs = materialize(
        docs.select(
            document_key(docs).alias("document"), fingerprint.alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprinted_docs.groupBy("fingerprint").agg(
            F.min(corpus_sort_key(F.col("document"))).alias("earliest"),
            F.count("*").alias("copies"),
        )
    )
    components = connected_components(
        grid.spanning_links(distinct_fingerprints.select("fingerprint")),
        label_small_graph,
    )
    members = (
        distinct_fingerprints.join(
            broadcast_if_small(components.toDF("fingerprint", "component")),
            "fingerprint",
            "left",
        )
        .where(F.isnotnull("component") | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "earliest",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("earliest")["document"].alias("first")
    )
    representative_lookup, lookup_size = materialize_and_measure(
        adaptive_lookup_join(
            members.drop("earliest"), representatives, ["component"]
        ).drop("component")
    )
    return lookup_join(
        fingerprinted_docs,
        representative_lookup,
        ["fingerprint"],
        "left",
        lookup_size,
        facts_are_stored=True,
    ).withColumn("first", F.coalesce("first", "document"))


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: a bit is set if over half of its shingle hashes set it, counting duplicates."""
    words = Words.split(texts)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    text_idx = words.owners[shingle_starts].astype(np.intp)
    shingles = words.phrases(
        shingle_starts,
        np.minimum(shingle_starts + shingle_words, words.bounds[text_idx + 1]),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(shingle_starts)
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
    )

"""Connected components as DataFrame joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.skew import fits_broadcast, lookup_join
from wardledger.storage.scratch import (
    IterationCheckpointer,
    SizeEstimate,
    materialize_and_measure,
)


def connected_components(
    edges: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """A `component` label, itself one of the component's nodes, for every `node` with a neighbour.

    `edges` has two columns of one type. Each pass merges every node into the neighbour that comes first in a
    fresh pseudo-random order. That shrinks any graph, long chains too, by a constant share in expectation,
    so the passes are logarithmic in number and get ever cheaper (Bögeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020).

    The last passes handle little data but cost several jobs each. `finish` can replace them: it labels the
    contracted graph in the same way, once that is measured to be no larger than a broadcast.
    """
    one_way = edges.toDF("node", "neighbour")
    links, size = _materialize_distinct_edges(
        one_way.union(one_way.select("neighbour", "node"))
    )
    merges = []
    while size.rows:
        seed = len(merges)
        first = F.min(F.least(_priority("node", seed), _priority("neighbour", seed)))[
            "id"
        ]
        merge, size = materialize_and_measure(
            links.groupBy("node").agg(first.alias("component"))
        )
        merges.append((merge, size))
        links, size = _materialize_distinct_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(links, merge, size).distinct(), merge, size
            )
        )
        if finish and size.rows and fits_broadcast(edges.sparkSession, size):
            merges.append(materialize_and_measure(finish(links)))
            break

    labels, size = merges.pop() if merges else (links.toDF("node", "component"), size)
    passes = IterationCheckpointer(edges.sparkSession)
    for merge, merge_size in reversed(merges):
        later = labels.toDF("component", "later")
        relabelled = lookup_join(
            merge, later, ["component"], "left", size, facts_are_stored=True
        )
        labels = passes.materialize(
            relabelled.select(
                "node", F.coalesce("later", "component").alias("component")
            )
        )
        size = merge_size
    return labels


def _priority(node: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node).alias("draw"), F.col(node).alias("id")
    )


def _materialize_distinct_edges(links: DataFrame) -> tuple[DataFrame, SizeEstimate]:
    return materialize_and_measure(
        links.where(F.col("node") != F.col("neighbour")).distinct()
    )


def _relabel_and_reverse_edges(
    links: DataFrame, merge: DataFrame, merge_size: SizeEstimate
) -> DataFrame:
    """Rename the first end of each link and swap the ends. Done twice, it renames both."""
    renamed = lookup_join(
        links, merge, ["node"], dimension_size=merge_size, facts_are_stored=True
    )
    return renamed.select("neighbour", "component").toDF("node", "neighbour")

"""Document join keys and per-document span aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def document_key(docs: DataFrame) -> Column:
    """Return the key for joining results back to `docs`: the id and a hash of the text.

    Rows with a null or duplicate id therefore keep their own results, and rows that match on both are one document.
    """
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def corpus_sort_key(doc_key: Column) -> Column:
    """Return a sort key that orders document keys by id, nulls last, with the text hash as a tiebreaker."""
    return F.struct(
        F.isnull(doc_key["doc_id"]).alias("lacks_id"), doc_key.alias("document")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [`start`, `end`) ranges into a sorted `spans` array per `document`."""
    doc_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.select("document", "start", "end")
        .distinct()
        .withColumn("opening", new_span_start)
        .withColumn(
            "start",
            F.max("opening").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )

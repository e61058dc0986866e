"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

import random
import struct

import corpus_pipeline
from tests.llm.corpus import documents, sort_rows, edge_case_documents, random_text
from tests.support import collect_sorted_rows
from wardledger.operators.frames import create_small_df
from wardledger.storage.scratch import materialize


def write_corpus(spark, corpus_dir, docs, labels, benchmark_items):
    tables = {
        "documents": documents(spark, docs).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(3)
    benchmark_text = random_text(rng, 15)
    clean_docs = [(n, random_text(rng, 40)) for n in range(100)]
    toxic_docs = [
        (n, f"{random_text(rng, 20)} nincompoop {random_text(rng, 20)}")
        for n in range(100, 140)
    ]
    duplicate_doc = (200, clean_docs[5][1].upper())
    contaminated_doc = (201, f"{random_text(rng, 30)} {benchmark_text}")
    pii_doc = (202, "Please write to kim@example.org soon.")
    rows = [
        *clean_docs,
        *toxic_docs,
        duplicate_doc,
        contaminated_doc,
        pii_doc,
        *edge_case_documents(),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n >= 100)) for n in range(140)],
        [(1, benchmark_text)],
    )
    duplicates = [
        duplicate_doc,
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, None),
        (904, "Twice the same row."),
    ]
    expected_changes = [
        (toxic_docs, []),
        (duplicates, []),
        ([contaminated_doc], []),
        ([pii_doc], [(202, "Please write to [EMAIL] soon.")]),
    ]

    docs_df = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), (removed_rows, added_rows) in zip(
        filters, expected_changes, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        for row in removed_rows:
            rows.remove(row)
        rows += added_rows
        assert docs_df.schema == original_df.schema, name
        assert collect_sorted_rows(docs_df, "doc_id", "text") == sort_rows(rows), name
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    assert collect_sorted_rows(
        pack(spark, docs_df, corpus_dir).where("piece = 0"), "doc_id"
    ) == sort_rows(row[:1] for row in rows)


def test_empty_corpus_returns_empty_packing_plan(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_export_runs_without_labels_or_benchmark_items(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path / "corpus", [(2, "Hello world"), (1, "Hello world")], [], []
    )
    corpus_pipeline.export(spark, corpus_dir, f"{tmp_path}/output")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/documents.parquet"), "doc_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/sequences.parquet"), "ids", "offsets"
    ) == [(struct.pack("<3I", 15496, 995, 2), [0])]

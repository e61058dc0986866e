"""From raw documents to packed training sequences. This is the entry point of `wardledger.llm`.

A stage takes the session, the documents that the stage before kept, and the corpus folder. Rows with a null id,
a null text or further columns pass through like any others, and an empty table gives an empty result.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm.decontamination import BenchmarkIndex
from wardledger.llm.pii import PiiTagger
from wardledger.llm.pii_examples import generate_synthetic_examples
from wardledger.llm.queries import (
    TOXICITY_THRESHOLD,
    packing_plan,
    read_table,
    toxicity_model,
    training_sequences,
)
from wardledger.llm.simhash import drop_near_duplicates
from wardledger.session import build_session
from wardledger.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Null text is treated as empty."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id per group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return BenchmarkIndex.build(
        read_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every row. Adjust `n_chars`, if present, by the change in text length."""
    tagger = PiiTagger.fit(generate_synthetic_examples(spark))
    text_length = F.coalesce(F.length("text"), F.lit(0))
    if "n_chars" not in docs.columns:
        return tagger.redact(docs)
    redacted_df = tagger.redact(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document piece to a training sequence. Null text is encoded as just the end token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    return _apply_stages(spark, sf_dir, STAGES)


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write what a trainer needs to a new folder: the cleaned `documents`, and the `sequences` with their ids."""
    cleaned_df = _apply_stages(spark, sf_dir, STAGES[:-1])
    cleaned_df.write.parquet(f"{output_dir}/documents.parquet")
    training_sequences(cleaned_df).write.parquet(f"{output_dir}/sequences.parquet")


def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=export.__doc__)
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the results")
    options = parser.parse_args()
    export(build_session(), options.corpus, options.output)

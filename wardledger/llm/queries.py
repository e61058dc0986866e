"""Entry points that run each operator with production settings on the tables in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm.audits import compute_pii_digests, sha256
from wardledger.llm.class_language_model import ClassBigramModel
from wardledger.llm.decontamination import BenchmarkIndex
from wardledger.llm.documents import total_span_length
from wardledger.llm.multi_index import MultiIndex
from wardledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from wardledger.llm.pii import PiiTagger
from wardledger.llm.pii_examples import generate_synthetic_examples
from wardledger.llm.quality import QualityModel
from wardledger.llm.repeated_spans import remove_repeated_spans
from wardledger.llm.simhash import near_duplicate_groups
from wardledger.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

QUERY_SAMPLE_INTERVAL = 100
NUM_NEIGHBOURS = 10

# Recall is estimated on a sample of the queries, so leave a margin above the 0.9 required for the full set.
TARGET_RECALL = 0.97


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the PII spans in each document."""
    return compute_pii_digests(
        PiiTagger.fit(generate_synthetic_examples(spark)).find(
            read_table(spark, data_dir, "documents")
        )
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return ToxicityModel.fit(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A quarter of the corpus is held out for evaluation."""
    return _apply_threshold(
        toxicity_model(spark, data_dir).score(read_table(spark, data_dir, "documents")),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good training data. A quarter is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return _apply_threshold(
        QualityModel.fit(docs, _read_training_labels(spark, data_dir, "quality")).score(
            docs
        ),
        QUALITY_THRESHOLD,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on 80% of the corpus, alongside a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=5)
    model = ClassBigramModel.fit(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and a summary of the matched items."""
    index = BenchmarkIndex.build(read_table(spark, data_dir, "benchmark"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return index.overlaps(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        sha256(F.array_join(item_ids, ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document and report how much was removed."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        F.size("removed_spans").cast("long").alias("n_removed_spans"),
        total_span_length(F.col("removed_spans")).alias("removed_bytes"),
        (F.size("removed_spans") > 0).alias("has_repeats"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs`, replacing each piece's token ids with a checksum. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    pieces = _tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` as in `packing_plan`, but return the assembled sequences with their token ids."""
    return assemble_sequences(
        pack_pieces(
            _tokenize_documents(docs, tokenizer_dir).select("length", "ids"),
            SEQUENCE_TOKENS,
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = MultiIndex.build(embeddings)
    queries = embeddings.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    candidates = index.candidates_for_recall(queries, NUM_NEIGHBOURS, TARGET_RECALL)
    return index.search(queries, NUM_NEIGHBOURS, candidates).withColumnRenamed(
        "distance", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by hashing only the id, so folds are stable as the corpus grows. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _label_is_held_out() -> Column:
    return _in_fold(2, of=4)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_label_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )

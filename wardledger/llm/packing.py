"""Pack tokenized documents into fixed-size training sequences, splitting only documents that are too long."""

from __future__ import annotations

from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wardledger.llm.batches import ship_library
from wardledger.llm.bin_completion import BinCompletion
from wardledger.llm.tokenizing import ID_TYPE, token_ids
from wardledger.operators.skew import get_shuffle_partitions
from wardledger.storage.scratch import materialize


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split the tokens into pieces.

    The result has `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian 32-bit integers).
    A document of up to `capacity` tokens is a single piece. A longer one is split into full pieces, with the
    remainder first. Null or empty text yields only the EOS token. Every row is treated as a document, including
    duplicates and rows with a null id. Extra columns are ignored.
    """
    ids = F.concat(
        token_ids(docs, tokenizer_path), F.lit(np.array(eos_id, ID_TYPE).tobytes())
    )
    num_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    end_offsets = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)
    )
    return (
        docs.select("doc_id", ids.alias("ids"))
        .select("doc_id", "ids", F.posexplode(end_offsets).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            F.substring(
                "ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            ).alias("ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    shard_pieces: int = 32_768,
    steps_per_piece: int = 8,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    A full piece forms its own sequence and is not shuffled. The rest are distributed evenly, regardless of content,
    across shards of up to about `shard_pieces`, and each shard is packed with bin completion. `steps_per_piece`
    caps the search effort but never affects which pieces are packed. Which pieces share a sequence can vary with
    the input partitioning. All columns are passed through, so drop unneeded ones first. Both output columns are
    null for a piece whose `length` is not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    length = F.col("piece.length")
    observation = Observation()
    needs_packing = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    # Row ids spread even identical pieces across shards. Materialize them so that task retries see the same ids.
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset")
        .select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
        )
        .observe(observation, F.count_if(needs_packing).alias("sharing"))
    )
    shard = F.pmod(
        F.xxhash64("row"),
        F.lit(max(1, ceil(observation.get["sharing"] / shard_pieces))),
    )
    schema = (
        StructType([indexed_df.schema["piece"]])
        .add("bin", LongType())
        .add("offset", LongType())
    )
    ship_library(spark)
    # An explicit partition count stops AQE from coalescing the partitions based on their small byte size.
    packed_df = (
        indexed_df.where(needs_packing)
        .withColumns({"shard": shard, "length": length})
        .repartition(get_shuffle_partitions(spark), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda table: _pack_shard(table, capacity, steps_per_piece), schema
        )
        .select("piece", (2 * F.col("bin")).alias("sequence_id"), "offset")
    )
    passthrough_df = indexed_df.where(~needs_packing).select(
        "piece",
        F.when(length == capacity, 2 * F.col("row") + 1),
        F.when(length == capacity, 0),
    )
    return packed_df.union(passthrough_df).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `ids`, `length` and piece start `offsets`."""
    return packed_df.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack one shard. The solver only sees lengths, so slots are matched to pieces by sorting both by length."""
    shard = shard.sort_by([("length", "ascending"), ("row", "ascending")])
    bins = BinCompletion(
        shard["length"].to_numpy().tolist(), capacity, steps_per_piece * len(shard)
    ).solve()
    slots = [
        (length, bin_id, offset)
        for bin_id, piece_lengths in enumerate(bins, shard["shard"][0].as_py() << 32)
        for length, offset in zip(
            piece_lengths, accumulate(piece_lengths, initial=0), strict=False
        )
    ]
    _, bin_ids, offsets = np.array(sorted(slots)).T
    return pa.table({"piece": shard["piece"], "bin": bin_ids, "offset": offsets})

"""Range partitioning of stored records by ID."""

from __future__ import annotations

from pyspark.sql import SparkSession

IDS_PER_PARTITION_SETTING = "spark.wardledger.idsPerPartition"
DEFAULT_IDS_PER_PARTITION = 5_000_000

# Range numbers wrap around at this limit, which bounds the size of a table's pointer file for any ID values.
ID_RANGES = 16_384


def id_range_partition_expr(spark: SparkSession, id_column: str) -> str:
    """Build a SQL expression mapping the last number in an ID to its range. Nulls and IDs without digits map to 0.

    Hospitals assign IDs sequentially and mostly update recent records, so an extract affects few ranges. A table
    keeps the partition expression it was created with, and remains correct for any other ID format.
    """
    ids_per_partition = int(
        spark.conf.get(IDS_PER_PARTITION_SETTING, str(DEFAULT_IDS_PER_PARTITION))
    )
    numeric_id_expr = f"bigint(concat_ws('', '0', regexp_extract({id_column}, '([0-9]{{1,18}}+)[^0-9]*+$')))"
    return f"({numeric_id_expr} div {ids_per_partition} % {ID_RANGES})"

"""Stratified shards of equal row count, where any contiguous range has the corpus's source mix.

Each source is shuffled and its rows get evenly spaced fractional ranks between 0 and 1. Sorting all
rows by rank interleaves the sources proportionally, and the result is split into shards. Ranks and
positions are computed on keys alone, so texts are shuffled only to reach their output position.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, row_number

from macropanel.llm.frames import (
    DOCUMENT_KEY,
    join_lookup,
    document_key_columns,
    alias_columns,
    random_fraction,
    require_positive,
    source_key,
    store,
    compute_num_partitions,
    with_prefix_sum,
)
from macropanel.operators.joins import lookup_join
from macropanel.workspace import checkpoint

TARGET_FILE_BYTES = 128 * 2**20

_SHARDING_KEY = (*DOCUMENT_KEY, "source_key")


def _interleave(key_counts: DataFrame, seed: int) -> DataFrame:
    """Compute each key's row offset (``before``) in the interleaved sequence."""
    shuffle_order = random_fraction(seed, *DOCUMENT_KEY)
    source_offsets = with_prefix_sum(
        key_counts, ["source_key"], shuffle_order, DOCUMENT_KEY, "rows"
    )
    source_sizes = key_counts.groupBy("source_key").agg(
        F.sum("rows").alias("source_rows")
    )
    # Without a random offset per source, every single-row source would land in the middle shard.
    rank = (col("before") + random_fraction(seed, "source_key")) / col("source_rows")
    ranked = lookup_join(source_offsets, source_sizes, ["source_key"]).select(
        *_SHARDING_KEY, "rows", rank.alias("rank")
    )
    return with_prefix_sum(checkpoint(ranked), [], col("rank"), _SHARDING_KEY, "rows")


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's zero-based ``shard`` and its contiguous, zero-based ``slot`` in that shard.

    Shard row counts differ by at most one. The result is deterministic for the given rows and seed,
    regardless of row order or partitioning. Null sources, ids and texts are treated as regular
    values. Rows with the same id, text and source get consecutive slots.
    """
    require_positive(shards=num_shards)
    key_columns = document_key_columns() | {"source_key": source_key()}
    aggregations = count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
    key_counts = store(
        docs.groupBy(*alias_columns(key_columns)).agg(*aggregations), "shard-keys"
    )
    total_rows, total_bytes = (
        key_counts.agg(F.sum("rows"), F.sum("bytes")).fillna(1).first()
    )
    num_partitions = compute_num_partitions(docs, total_bytes, TARGET_FILE_BYTES)

    # Until the last step, `shard` holds the partition id and `slot` holds the global position.
    positions = _interleave(key_counts, seed).select(
        *_SHARDING_KEY, col("before").alias("slot")
    )
    duplicates_window = Window.partitionBy("shard", "slot").orderBy("slot")
    return (
        join_lookup(docs, key_columns, positions, "inner")
        .withColumn("shard", expr(f"int(slot * {num_partitions} div {total_rows})"))
        .repartitionById(num_partitions, "shard")
        .withColumn("slot", col("slot") + row_number().over(duplicates_window) - 1)
        .withColumn("shard", expr(f"int(slot * {num_shards} div {total_rows})"))
        .withColumn(
            "slot",
            expr(f"slot - (shard * {total_rows}L + {num_shards - 1}) div {num_shards}"),
        )
    )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory and return the written table.

    Each shard is a ``shard=N`` partition of Parquet files, with file names and rows in slot order.
    """
    sharded = assign_shards(docs, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.parquet(folder, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)

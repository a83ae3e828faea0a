"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from macropanel.llm.texts import CHUNK_BYTES, text_bytes
from macropanel.operators.joins import lookup_join, get_shuffle_partitions
from macropanel.workspace import new_scratch_path

DOCUMENT_KEY = ("doc_key", "text_key")

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ID = 2**63 - 1
_RANGES_PER_TASK = 8


def document_key_columns() -> dict[str, Column]:
    """Return the two non-null numeric key columns that identify and order documents."""
    doc_id = col("doc_id").cast("bigint")
    return {
        "doc_key": coalesce(doc_id, lit(_MAX_ID)),
        "text_key": xxhash64(doc_id.isNull(), "text"),
    }


def source_key() -> Column:
    """Return ``source`` as a null-safe join key that treats null as a distinct source."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its name in the mapping, for use in a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def limit_arrow_batch_size(docs: DataFrame) -> None:
    """Limit Arrow batches to about one text chunk, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, and Spark's default allows 16 chunks.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_OPTION, None) is None:
        # Leave headroom: a batch includes the row that exceeds the limit and should fit one chunk.
        conf.set(_BATCH_BYTES_OPTION, CHUNK_BYTES * 15 // 16)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the input for Python tasks: ``doc_id``, the document key and ``text`` as bytes."""
    limit_arrow_batch_size(docs)
    return docs.select(
        col("doc_id").cast("bigint"),
        *alias_columns(document_key_columns()),
        text_bytes(),
    )


def random_fraction(seed: int, *columns: str | Column) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def require_positive(**parameters: float) -> None:
    """Raise ``ValueError`` if any parameter is not greater than 0."""
    for name, value in parameters.items():
        if not value > 0:
            raise ValueError(f"{name} must be above 0, got {value}")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared scratch storage, so reads can prune columns."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def estimate_total_bytes(df: DataFrame) -> int:
    """Estimate the total size of ``text`` in bytes, including a fixed overhead per row."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint") + 32
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def compute_num_partitions(df: DataFrame, total_size: int, size_per_task: int) -> int:
    """Return the partition count for ``size_per_task``, at least the shuffle partition count."""
    return max(get_shuffle_partitions(df), math.ceil(total_size / size_per_task))


def join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` on computed keys to a lookup table with one row per key, and add its columns.

    The input columns are packed into a struct during the join to avoid name collisions with keys.
    """
    value_columns = [name for name in lookup.columns if name not in join_keys]
    input_struct = struct(
        *(_quote_identifier(name) for name in df.drop(*value_columns).columns)
    )
    keyed_df = df.select(*alias_columns(join_keys), input_struct.alias("own_columns"))
    return lookup_join(keyed_df, lookup, list(join_keys), how).select(
        "own_columns.*", *value_columns
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    fraction: Column,
    tiebreakers: Sequence[str],
    amount: str,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group.

    Rows are ordered by ``fraction``, which must be uniform from 0 to 1, then by ``tiebreakers``.
    Each window covers one range bucket of ``fraction`` and is offset by the totals of earlier
    buckets, so a group of any size is distributed across all tasks. ``df`` is scanned twice, so
    materialise it first.
    """
    num_buckets = _RANGES_PER_TASK * get_shuffle_partitions(df)
    bucketed_df = df.withColumns(
        {"fraction": fraction, "stretch": floor(fraction * num_buckets)}
    )
    totals = bucketed_df.groupBy(*keys, "stretch").agg(F.sum(amount).alias("total"))
    cumulative_total = F.sum("total").over(Window.partitionBy(*keys).orderBy("stretch"))
    offsets = totals.select(
        *keys, "stretch", (cumulative_total - col("total")).alias("offset")
    )
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy(
        "fraction", *tiebreakers
    )
    running_sum = F.sum(amount).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed_df.join(offsets, [*keys, "stretch"]).select(
        *df.columns, (col("offset") + running_sum - col(amount)).alias("before")
    )

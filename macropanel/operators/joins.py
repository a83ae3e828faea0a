"""Joins that broadcast only after measuring size, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from macropanel.workspace import checkpoint

BROADCAST_BYTES = 64 * 2**20
MIN_HOT_ROWS = 10_000

_FIELD_BYTES = 16
_SAMPLES_PER_HOT_KEY = 50


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is at most ``BROADCAST_BYTES``.

    This triggers a Spark job, so pass a materialized DataFrame.
    """
    size_exprs = [str(_FIELD_BYTES * len(rows.columns))]
    for name, data_type in rows.dtypes:
        if data_type.startswith(("string", "array", "struct", "map")):
            size_exprs.append(f"coalesce(bigint(octet_length(string(`{name}`))), 0)")
    return (
        rows.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable``; otherwise fall back to a shuffle join."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str | Column], threshold_factor: int = 1
) -> Column | None:
    """Return a condition matching keys that would skew a shuffle, or ``None`` if there are none.

    Hot keys are detected from a sample and capped at twice the number of shuffle partitions.
    Keys with an estimated row count below ``threshold_factor * MIN_HOT_ROWS`` are never hot.
    The condition is approximate, so use it only to balance load, never to determine results.
    """
    key_hash = xxhash64(*keys)
    max_hot_keys = 2 * get_shuffle_partitions(rows)
    min_rows = threshold_factor * MIN_HOT_ROWS
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
    )
    candidates = counts.filter(col("count") > fraction * min_rows).orderBy(
        desc("count"), "key"
    )
    top_counts = dict(candidates.take(max_hot_keys + 1))
    sample_size = top_counts.pop(None, 0)
    hot_hashes = [
        key for key, count in top_counts.items() if count > sample_size / max_hot_keys
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns, casting maps and variants to strings because Spark cannot hash them."""
    return F.hash(
        *(
            (
                col(name).cast("string")
                if "map<" in data_type or "variant" in data_type
                else name
            )
            for name, data_type in rows.dtypes
        )
    )


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a join to spread hot keys across the shuffle partitions.

    Return both DataFrames and the join keys, including the salt column. Only lookup rows with
    hot keys are replicated. If there are no hot keys, the inputs are returned unchanged.
    """
    is_hot = hot_key_condition(rows, keys)
    if is_hot is None:
        return rows, lookup, [*keys]
    num_partitions = get_shuffle_partitions(rows)
    row_salt = when(is_hot, pmod(_row_hash(rows), lit(num_partitions))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0)))
    return (
        rows.withColumn("salt", row_salt),
        lookup.withColumn("salt", all_salts),
        [*keys, "salt"],
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    The lookup is checkpointed eagerly and broadcast if it is small enough; otherwise the join
    uses ``salt_hot_keys``. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup = checkpoint(lookup)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    rows, lookup, keys = salt_hot_keys(rows, lookup, keys)
    return rows.join(lookup, keys, how).drop("salt")

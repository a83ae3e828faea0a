"""Stored tables in which a few keys can be found without a full scan.

A row's ``bucket`` is a hash of its key. Parquet records the range of every page, so in files that
are sorted by bucket a filter on it skips all other pages. That needs no shuffle and no folders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

NUM_BUCKETS = 1024


def _hash_bucket(key: str) -> Column:
    return pmod(F.hash(key), lit(NUM_BUCKETS)).alias("bucket")


def sort_by_bucket(rows: DataFrame, key: str) -> DataFrame:
    """Add ``bucket``, and sort each task's rows by it for writing."""
    return rows.select("*", _hash_bucket(key)).sortWithinPartitions("bucket")


def touched_by(rows: DataFrame, key: str) -> Column:
    """A condition on ``bucket`` that holds for all keys of the rows. This runs a job on them."""
    touched = [
        bucket for (bucket,) in rows.select(_hash_bucket(key)).distinct().collect()
    ]
    return col("bucket").isin(touched) if len(touched) <= NUM_BUCKETS / 4 else lit(True)

"""SparkSession configuration tuned for these jobs. They also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Use RocksDB because streaming state has one row per country or revision and outgrows the heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let AQE coalesce the partitions of small cached results, so they are written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Prefer shuffled hash join to sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("macropanel")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_OPTIONS | (options or {})).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply each option that is not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, options[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

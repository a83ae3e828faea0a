"""Helpers for shared storage, caching and concurrent Spark actions.

Intermediate data is written to ``spark.checkpoint.dir``, which must be accessible from every
executor, so that jobs can recover from executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_ACTIONS = 12

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="macropanel-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    # toDF assigns new attribute IDs; without them, Spark cannot join the result to its source.
    return rows.checkpoint().toDF(*rows.columns)


@contextmanager
def cache_scope() -> Iterator[Materializer]:
    """Yield a function that persists a DataFrame until the ``with`` block ends."""
    with ExitStack() as stack:

        def persist(rows: DataFrame) -> DataFrame:
            stack.callback(rows.unpersist)
            return rows.persist()

        yield persist


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions concurrently, so small jobs can use cores that large ones leave idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

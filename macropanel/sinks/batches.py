"""Parquet tables appended in numbered, atomic batches so that interrupted jobs can resume.

A batch is written to ``TABLE/batch=N`` and is committed once the marker ``_commits/N``, which
lists its tables, exists. Readers skip partially written batches, and a retry overwrites them
under the same batch number. Concurrent writers to the same folder are not supported.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macropanel.filesystem import (
    exists,
    move,
    publish,
    read_text,
    make_staging_path,
    write_text,
)
from macropanel.operators.buckets import sort_by_bucket, touched_by
from macropanel.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    get_shuffle_partitions,
)
from macropanel.operators.ordering import last_row_per_group
from macropanel.sources.tables import create_small_df
from macropanel.workspace import run_concurrently

CHANGES_PER_SNAPSHOT = 20
ROWS_PER_TASK = 500_000


class AtomicBatchStore:
    """A store that commits each batch atomically across multiple tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/_commits/{batch_id}"

    def is_committed(self, batch_id: int) -> bool:
        """Return whether the batch has a commit marker."""
        return exists(self.spark, self._marker(batch_id))

    def tables_of(self, batch_id: int) -> list[str]:
        """Return the names of the tables written by a committed batch."""
        return read_text(self.spark, self._marker(batch_id)).split()

    def next_batch(self) -> int:
        """Return the next batch ID. IDs are contiguous from 0, so a binary search finds it."""
        low, high = -1, 0
        while self.is_committed(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.is_committed(middle) else (low, middle)
        return high

    def commit(
        self,
        batch_id: int,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Write one batch of each table, then write the commit marker."""
        if self.is_committed(batch_id):
            raise ValueError(f"Batch {batch_id} of {self.folder} is committed already")
        if batch_id and not self.is_committed(batch_id - 1):
            raise ValueError(f"Batch {batch_id} of {self.folder} would leave a gap")

        def write_batch(table: str) -> None:
            writer = tables[table].write.partitionBy(
                *(partition_by or {}).get(table, ())
            )
            publish(
                self.spark, self.folder, f"{table}/batch={batch_id}", writer.parquet
            )

        run_concurrently(self.spark, (partial(write_batch, table) for table in tables))
        staging_path = make_staging_path(self.folder)
        write_text(self.spark, staging_path, "\n".join(tables))
        move(self.spark, staging_path, self._marker(batch_id))

    def read(
        self, table: str, schema: str, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        root = f"{self.folder}/{table}"
        schema = f"{schema}, batch bigint"
        reader = self.spark.read.schema(schema).option("basePath", root)
        if batch_ids:
            return reader.parquet(
                *(f"{root}/batch={batch_id}" for batch_id in batch_ids)
            )
        if batch_ids is None and exists(self.spark, root):
            is_committed = col("batch") < self.next_batch()
            return reader.parquet(root).filter(is_committed)
        return create_small_df(self.spark, [], schema)

    def read_last(self, table: str, schema: str) -> DataFrame:
        """Read the latest committed batch of a table that is fully rewritten in every batch."""
        return self.read(table, schema, range(self.next_batch())[-1:]).drop("batch")


class KeyedTable:
    """A merge-on-read table of the latest row per key, stored as a snapshot plus change batches.

    An update writes only the changed rows. After ``changes_per_snapshot`` change batches, the next
    update compacts them into a new snapshot, so reads never scan the full history. Rows are sorted
    by the ``bucket`` of their first key column, so a lookup of a few keys reads only a few pages.
    """

    def __init__(
        self,
        folder: AtomicBatchStore,
        keys: Sequence[str],
        schema: str,
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ) -> None:
        self.folder = folder
        self.keys = list(keys)
        self.schema = schema
        self.changes_per_snapshot = changes_per_snapshot

    def _live_batches(self) -> tuple[Sequence[int], Sequence[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        end = self.folder.next_batch()
        for batch_id in reversed(range(end)):
            if "snapshot" in self.folder.tables_of(batch_id):
                return [batch_id], range(batch_id + 1, end)
        return [], []

    def _read(self, table: str, batch_ids: Sequence[int]) -> DataFrame:
        return self.folder.read(table, f"{self.schema}, bucket int", batch_ids)

    def _versions(self, snapshot: Sequence[int], changes: Sequence[int]) -> DataFrame:
        return self._read("snapshot", snapshot).union(self._read("changes", changes))

    def _spread(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Repartition by key, with at least one partition per ``ROWS_PER_TASK`` of ``row_count``."""
        num_partitions = max(
            get_shuffle_partitions(rows), math.ceil(row_count / ROWS_PER_TASK)
        )
        return rows.repartition(num_partitions, *self.keys)

    def _with_changes(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge the stored changes into a snapshot's rows.

        The snapshot is the streamed side of a hash join, so it is never sorted or held in memory.
        The changed keys are broadcast if small; otherwise the partition count scales with them.
        """
        join_hint = "broadcast"
        if not is_broadcastable(changes_df.select(*self.keys)):
            join_hint = "shuffle_hash"
            row_count = changes_df.count()
            rows = self._spread(rows, row_count)
            changes_df = self._spread(changes_df, row_count)
        unchanged_df = rows.join(
            changes_df.select(*self.keys).hint(join_hint), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            last_row_per_group(changes_df, self.keys, ["batch"])
        )

    def touched_by(self, rows: DataFrame) -> Column:
        """Return a predicate on ``bucket`` that matches every key in ``rows``."""
        return touched_by(rows, self.keys[0])

    def in_buckets(self, condition: Column) -> DataFrame:
        """Return the current rows, including ``bucket``, of the buckets matching ``condition``."""
        snapshot, changes = self._live_batches()
        rows = self._read("snapshot", snapshot).filter(condition)
        if changes:
            rows = self._with_changes(
                rows, self._read("changes", changes).filter(condition)
            )
        return rows.drop("batch")

    def current(self) -> DataFrame:
        """Return the latest row for every key."""
        return self.in_buckets(lit(True)).drop("bucket")

    def lookup(
        self, keys_df: DataFrame, among: Column | None = None, since: int = 0
    ) -> DataFrame:
        """Return the latest stored row matching the predicate ``among`` for each key in ``keys_df``.

        Only the buckets of those keys are read, and only from batch ``since`` onward. If the keys
        are small enough to broadcast, only the matching rows are shuffled.
        """
        snapshot, changes = (
            [i for i in batch_ids if i >= since] for batch_ids in self._live_batches()
        )
        versions = self._versions(snapshot, changes)
        if not snapshot and not changes:
            return versions.drop("bucket", "batch")
        if among is not None:
            versions = versions.filter(among)
        lookup_keys = broadcast_if_small(keys_df.select(*self.keys))
        matched_df = versions.filter(self.touched_by(keys_df)).join(
            lookup_keys, self.keys, "left_semi"
        )
        return last_row_per_group(matched_df.drop("bucket"), self.keys, ["batch"]).drop(
            "batch"
        )

    def fill(
        self, packed_df: DataFrame, unpack: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write the initial snapshot from packed rows, each holding many rows with one first key.

        Sorting before unpacking takes far less memory, but requires ``unpack`` to preserve the row
        order and the ``bucket`` column.
        """
        rows = unpack(sort_by_bucket(packed_df, self.keys[0]))
        # Union with an empty DataFrame to align the columns and types with the table schema.
        empty_df = self._read("snapshot", []).drop("batch")
        self.folder.commit(0, {"snapshot": empty_df.unionByName(rows)})

    def update(
        self, batch_id: int, updates_df: DataFrame, **other_tables: DataFrame
    ) -> None:
        """Upsert rows, which must be unique by key, in the same commit as ``other_tables``."""
        snapshot, changes = self._live_batches()
        table, rows = "changes", updates_df
        if not snapshot or len(changes) >= self.changes_per_snapshot:
            current_df = self.current()
            if (
                snapshot
                and (row_count := self._versions(snapshot, changes).count())
                > ROWS_PER_TASK
            ):
                current_df = self._spread(current_df, row_count)
            unchanged_df = current_df.join(updates_df, self.keys, "left_anti")
            table = "snapshot"
            rows = unchanged_df.unionByName(updates_df)
        self.folder.commit(
            batch_id, {table: sort_by_bucket(rows, self.keys[0])} | other_tables
        )

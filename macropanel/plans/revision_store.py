"""A stored panel with one row per cell, kept up to date by upserting revisions."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from macropanel.columns import CELL_KEY, SERIES_KEY
from macropanel.operators.filters import drop_null_keys
from macropanel.operators.revisions import (
    PUBLICATION_ORDER,
    clean_revisions,
    get_latest_revisions,
)
from macropanel.operators.series import explode_series
from macropanel.sinks.batches import AtomicBatchStore, KeyedTable
from macropanel.sources.tables import REVISIONS_TABLE, SCHEMAS
from macropanel.workspace import cache_scope

_CELL_VALUE_COLUMNS = ("country_name", "continent", "value")
CELL_SCHEMA = (
    "country_code string, indicator_code string, year int, country_name string, continent string, "
    "value double, published_at timestamp_ntz, revision_id bigint"
)


@contextmanager
def _persisted_on_disk(feed: DataFrame) -> Iterator[None]:
    """Persist a batch to executor disk within a ``with`` block. No-op if it is already cached."""
    if feed.storageLevel != StorageLevel.NONE:
        yield
        return
    feed.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        feed.unpersist()


class RevisionStore:
    """A store of the current value of every cell.

    Each cell records the revision that last changed it, and a withdrawn cell is kept as a tombstone
    with a null value. A late-arriving older revision therefore cannot overwrite a newer one or
    restore a deleted cell, and merges are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.merges = AtomicBatchStore(spark, folder)
        self.table = KeyedTable(self.merges, CELL_KEY, CELL_SCHEMA)

    def start(self, base: DataFrame) -> None:
        """Initialize the store from ``cells.deduplicate_series`` output. No-op if it has commits."""
        if self.merges.next_batch():
            return
        null_revision_columns = {
            "published_at": lit(None).cast("timestamp_ntz"),
            "revision_id": lit(None).cast("bigint"),
        }
        series = base.select(
            *SERIES_KEY, "country_name", "continent", "years", "values"
        )
        self.table.fill(
            series, lambda df: explode_series(df).withColumns(null_revision_columns)
        )

    def _first_merge(self) -> int:
        """Return the first batch ID that can contain revisions, skipping any initial load."""
        has_initial_load = self.merges.is_committed(
            0
        ) and "set_aside" not in self.merges.tables_of(0)
        return 1 if has_initial_load else 0

    def merge(self, feed: DataFrame) -> None:
        """Apply raw revisions as inserts, updates and deletes. Only changed cells are written.

        Revisions with a null in the cell key are quarantined in ``set_aside``. The feed's source is
        read only once.
        """
        revisions = clean_revisions(feed).select(
            *CELL_KEY, *_CELL_VALUE_COLUMNS, *PUBLICATION_ORDER
        )
        version = struct(*PUBLICATION_ORDER)
        has_null_key = (
            isnull("country_code") | isnull("indicator_code") | isnull("obs_year")
        )
        batch_id = self.merges.next_batch()
        first_merge_id = self._first_merge()
        with _persisted_on_disk(feed), cache_scope() as persist:
            incoming = persist(get_latest_revisions(revisions))
            # Any revision supersedes an original value, so skip the files from the initial load.
            revised_cells = self.table.lookup(
                incoming, among=isnotnull("revision_id"), since=first_merge_id
            )
            if batch_id == first_merge_id:
                # The lookup triggered no job, so materialize the feed here. Otherwise the two
                # writes below would race to read the source.
                feed.count()
            stored_versions = revised_cells.select(*CELL_KEY, version.alias("stored"))
            upserts = incoming.join(stored_versions, list(CELL_KEY), "left").filter(
                isnull("stored") | (version > col("stored"))
            )
            self.table.update(
                batch_id, upserts.drop("stored"), set_aside=feed.filter(has_null_key)
            )

    def cells(self) -> DataFrame:
        """Return current cells, excluding tombstones. ``revision_id`` is null if never revised."""
        return drop_null_keys(self.table.current(), "value").select(
            *CELL_KEY, *_CELL_VALUE_COLUMNS, "revision_id"
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct revisions quarantined for having a null in the cell key."""
        return (
            self.merges.read("set_aside", SCHEMAS[REVISIONS_TABLE])
            .drop("batch")
            .distinct()
        )

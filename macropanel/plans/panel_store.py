"""Incrementally load CSV and JSON files of any layout into one panel, ingesting each file once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from macropanel.operators.joins import broadcast_if_small
from macropanel.operators.series import clean_series, explode_series
from macropanel.sinks.batches import AtomicBatchStore
from macropanel.sources import deliveries
from macropanel.sources.files import parse_listed_files, list_source_files
from macropanel.workspace import Materializer, cache_scope

_FILE_KEY_SCHEMA = "source_format string, file_id bigint"
PANEL_SCHEMA = (
    f"{_FILE_KEY_SCHEMA}, record_no int, country_name string, country_code string, indicator_name string, "
    "indicator_code string, continent string, year int, value double"
)
FILES_SCHEMA = f"{_FILE_KEY_SCHEMA}, file_path string, status string, record_count bigint, year_columns int"
REJECTED_SCHEMA = (
    f"{_FILE_KEY_SCHEMA}, file_path string, reason string, body string, part_no int"
)


def _filter_to_file_id_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the ``file_id`` range of ``reference_df``.

    File IDs are assigned in arrival order, so the filter lets the scan skip most older files.
    """
    min_id, max_id = reference_df.agg(F.min("file_id"), F.max("file_id")).first()
    return df.filter(col("file_id").between(min_id, max_id))


class PanelStore:
    """A directory containing the ``panel``, ``files`` and ``rejected_files`` tables.

    Files are keyed by format and ``file_id``. A file's cells and its entry in ``files`` are
    committed atomically, so an interrupted load is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.loads = AtomicBatchStore(spark, folder)

    def _unseen(self, files: DataFrame, share: Materializer) -> DataFrame:
        """Return the files not yet loaded, identified by key without reading their contents."""
        key_columns = list(deliveries.FILE_KEY)
        loaded_files = _filter_to_file_id_range(self.files(), files)
        new_keys = share(
            files.select(*key_columns).join(loaded_files, key_columns, "left_anti")
        )
        return _filter_to_file_id_range(files, new_keys).join(
            broadcast_if_small(new_keys), key_columns, "left_semi"
        )

    def load(self, files: DataFrame) -> int:
        """Load the files that are not yet in the store and return their count.

        Args:
            files: ``source_format``, ``file_id``, ``file_path`` and ``body`` of each input file.
        """
        with cache_scope() as persist:
            if self.loads.next_batch():
                files = self._unseen(files, persist)
            new_file_count = files.count()
            if new_file_count:
                self._commit(deliveries.parse_mixed_files(files))
        return new_file_count

    def load_path(self, path: str, source_format: str = "csv") -> int:
        """Load the files at a path that are not yet in the store and return their count.

        The path can be a file, a directory or a glob pattern, and files may be compressed. Files
        are identified by path. New IDs continue from the highest stored ID for their format.

        Raises:
            MissingSourceError: If the path matches no files.
        """
        loaded_files = self.files().filter(col("source_format") == source_format)
        source_files = list_source_files(self.loads.spark, path, source_format)
        new_files = source_files.join(loaded_files, "file_path", "left_anti")
        new_file_count = new_files.count()
        if new_file_count:
            first_id = (loaded_files.agg(F.max("file_id")).first()[0] or 0) + 1
            self._commit(
                parse_listed_files(new_files, source_format, first_id=first_id)
            )
        return new_file_count

    def _commit(self, parsed: DataFrame) -> None:
        with cache_scope() as persist:
            parsed = persist(clean_series(parsed))
            # Materialize the cache first; otherwise each of the three writes would parse the files.
            parsed.count()
            cells = explode_series(deliveries.accepted_records(parsed))
            tables = {
                # Sort by year so that queries on a few years can skip most of each file.
                "panel": cells.sortWithinPartitions("year"),
                "files": deliveries.get_file_statuses(parsed).drop(
                    "rejected_body", "part_no"
                ),
                "rejected_files": deliveries.rejected_files(parsed),
            }
            self.loads.commit(self.loads.next_batch(), tables)

    def panel(self) -> DataFrame:
        """Return the cleaned cells of all accepted files."""
        return self.loads.read("panel", PANEL_SCHEMA).drop("batch")

    def files(self) -> DataFrame:
        """Return every loaded file with its status."""
        return self.loads.read("files", FILES_SCHEMA).drop("batch")

    def rejected_files(self) -> DataFrame:
        """Return the rejected files with their rejection reason and contents."""
        return self.loads.read("rejected_files", REJECTED_SCHEMA).drop("batch")

    def ledger(self, *, with_paths: bool = False) -> DataFrame:
        """Return every loaded file with the count, year range and sum of its stored cells."""
        key_columns = list(deliveries.FILE_KEY)
        file_stats = (
            self.panel()
            .groupBy(*key_columns)
            .agg(
                count("*").alias("stored_cells"),
                F.min("year").alias("first_year"),
                F.max("year").alias("last_year"),
                F.sum("value").alias("value_sum"),
            )
        )
        files = self.files().select(
            *key_columns, *(["file_path"] if with_paths else []), "status"
        )
        return files.join(file_stats, key_columns, "left").fillna(0, "stored_cells")

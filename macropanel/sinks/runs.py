"""Manage an output folder that holds the tables of exactly one complete run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from macropanel.filesystem import COMPLETION_MARKER, exists, publish_outputs
from macropanel.results import ANALYSES
from macropanel.sinks.tables import validate_format, write_tables

QUARANTINE_TABLE = "rejected_files"

# Every output a run can write. A new run clears all of them, even those it does not rewrite.
_OUTPUT_TABLES = (*ANALYSES, "config", "report", "charts", QUARANTINE_TABLE)


def write_run(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> None:
    """Overwrite the run in ``folder`` with ``tables``, using ``filesystem.publish_outputs``."""
    validate_format(file_format)
    spark = next(iter(tables.values())).sparkSession
    names = dict.fromkeys(
        [*_OUTPUT_TABLES, *(name.partition("/")[0] for name in tables)]
    )
    publish_outputs(
        spark, folder, names, lambda path: write_tables(tables, path, file_format)
    )


def require_complete_run(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` if the folder has no completion marker."""
    if not exists(spark, f"{folder}/{COMPLETION_MARKER}"):
        raise FileNotFoundError(f"No complete run in {folder}")

"""Read and write named output tables as Parquet, CSV or JSON, with lossless round trips.

Writing an existing table overwrites it; see ``filesystem.publish``.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macropanel.columns import ID_HEADER_TO_COLUMN
from macropanel.filesystem import publish
from macropanel.operators.cleaning import get_year_columns
from macropanel.workspace import run_concurrently

# By default Spark's CSV writer trims whitespace and escapes quotes with a backslash.
_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
FILE_FORMATS = tuple(_OPTIONS)


def validate_format(file_format: str) -> None:
    """Raise ``ValueError`` if the output format is not supported."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}"
        )


def write_table(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> None:
    """Write the rows to ``folder/name``."""
    validate_format(file_format)
    writer = rows.write.format(file_format).options(**_OPTIONS[file_format])
    publish(rows.sparkSession, folder, name, writer.save)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> None:
    """Write multiple tables concurrently, each to ``folder/name``."""
    validate_format(file_format)
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, df, folder, name, file_format)
        for name, df in tables.items()
    )
    run_concurrently(spark, write_tasks)


def read_output_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_table``."""
    validate_format(file_format)
    options = _OPTIONS[file_format]
    if file_format == "csv":
        # Null is written as an empty field and the empty string as "". Spark distinguishes them on
        # read only if nullValue is a sentinel that never occurs in the data.
        options = options | {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    return spark.read.load(f"{folder}/{name}", file_format, schema, **options)


def stored_copy(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Materialize the rows by writing them and reading them back, to avoid recomputation."""
    write_table(rows, folder, name, file_format)
    return read_output_table(rows.sparkSession, folder, name, rows.schema, file_format)


def export_wide_csv(wide_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the output of ``clean_wide`` as CSV with the source file headers, and read it back."""
    year_columns = {
        str(year): column for column, year in get_year_columns(wide_df).items()
    }
    *leading_ids, continent = ID_HEADER_TO_COLUMN.items()
    headers = dict([*leading_ids, *year_columns.items(), continent])
    exported_df = stored_copy(
        wide_df.select(*headers.values()).toDF(*headers), folder, name, "csv"
    )
    return exported_df.toDF(*headers.values()).select(*wide_df.columns)

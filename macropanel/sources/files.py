"""Read CSV and JSON sources from a file, a folder, a glob pattern, or a table of deliveries.

The readers return the schema of ``deliveries.parse_files``. A path ending in ``.parquet`` is read
as a table with one row per file. Other files are assigned a ``file_id`` in path order, and may be
compressed with gzip, bzip2, xz or zip. The status and cell values of an intact file do not depend
on its size, compression or name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macropanel.filesystem import resolve_glob_pattern
from macropanel.operators.joins import lookup_join
from macropanel.operators.ordering import with_position
from macropanel.sources.deliveries import (
    MissingSourceError,
    parse_files,
    reject_unreadable_files,
)
from macropanel.sources.large_csv import parse_large_csv
from macropanel.sources.large_json import parse_large_json
from macropanel.sources.plain_files import read_plain_files
from macropanel.sources.storage import (
    UNCOMPRESSED,
    infer_compression,
    list_files,
    read_chunks,
)
from macropanel.sources.tables import read_deliveries
from macropanel.workspace import checkpoint

MAX_WHOLE_FILE_BYTES = 8 * 2**20


def list_source_files(spark: SparkSession, path: str, source_format: str) -> DataFrame:
    """List a source's files with ``storage.list_files``, requiring at least one.

    Raises:
        MissingSourceError: If the path matches no files.
    """
    files = list_files(spark, path, source_format)
    if files.isEmpty():
        raise MissingSourceError(path)
    return files


def _parse_whole_files(chunks: DataFrame, source_format: str) -> DataFrame:
    return parse_files(chunks.withColumnRenamed("text", "body"), source_format)


def parse_listed_files(
    files: DataFrame,
    source_format: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    first_id: int = 1,
) -> DataFrame:
    """Assign IDs to the listed files, then read, validate and parse them.

    A file whose uncompressed size exceeds ``whole_file_bytes`` is split across multiple tasks.
    """
    files = with_position(files, [], ["file_path"])
    files = files.withColumn("file_id", col("position") + first_id - 1)
    is_small_plain = infer_compression(col("file_path")) == UNCOMPRESSED
    is_small_plain &= col("size") <= whole_file_bytes
    plain_files = read_plain_files(
        files.filter(is_small_plain), source_format, whole_file_bytes
    )
    parsed_df = _parse_whole_files(plain_files, source_format)
    if files.filter(~is_small_plain).isEmpty():
        return parsed_df

    chunks = checkpoint(
        read_chunks(files.filter(~is_small_plain), source_format, whole_file_bytes)
    )
    readable_chunks = chunks.filter("NOT is_broken")
    parsed_df = parsed_df.unionByName(
        reject_unreadable_files(chunks.filter("is_broken"), source_format),
        allowMissingColumns=True,
    )
    large_file_ids = readable_chunks.filter("chunk > 0").select("file_id").distinct()
    if not large_file_ids.isEmpty():
        parse_large = parse_large_csv if source_format == "csv" else parse_large_json
        parsed_df = parsed_df.unionByName(
            parse_large(lookup_join(readable_chunks, large_file_ids, ["file_id"]))
        )
        readable_chunks = lookup_join(
            readable_chunks, large_file_ids, ["file_id"], "left_anti"
        )
    return parsed_df.unionByName(_parse_whole_files(readable_chunks, source_format))


def _read(
    spark: SparkSession, path: str, source_format: str, whole_file_bytes: int
) -> DataFrame:
    if path.rstrip("/").endswith(".parquet") and resolve_glob_pattern(spark, path):
        return parse_files(read_deliveries(spark, path), source_format)
    return parse_listed_files(
        list_source_files(spark, path, source_format), source_format, whole_file_bytes
    )


def read_csv(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read, validate and parse wide-format CSV files, each using its own header.

    Files larger than ``whole_file_bytes`` are split across multiple tasks.

    Raises:
        MissingSourceError: If the path matches no files.
    """
    return _read(spark, path, "csv", whole_file_bytes)


def read_json(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read, validate and parse JSON arrays of records, either top-level or nested under ``data``.

    Files larger than ``whole_file_bytes`` are split across multiple tasks.

    Raises:
        MissingSourceError: If the path matches no files.
    """
    return _read(spark, path, "json", whole_file_bytes)


READERS = {"csv": read_csv, "json": read_json}

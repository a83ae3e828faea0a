"""Read small uncompressed files in full with Spark's ``binaryFile`` source.

That source skips empty and hidden files, treats some characters as glob syntax, and needs the full
path list on the driver. Files it cannot handle fall back to ``storage.read_chunks``, which returns
the same text.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    raise_error,
    regexp_replace,
    substr,
)

from macropanel.operators.joins import lookup_join
from macropanel.session import with_defaults
from macropanel.sources.storage import open_filesystem, read_chunks

# Larger listings are not collected to the driver; tasks open all of the files directly.
MAX_PLANNED_PATHS = 50_000

_PLAIN_PATH_PATTERN = r"(?i)\A[\w .=+@()/-]*/[a-z0-9][\w .=+@()-]*\.(csv|json)\z"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPTIONS = {
    # Disable partition discovery so that key=value directories do not become columns.
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    # Skip checksum verification: a file edited after Hadoop wrote it no longer matches its .crc file.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _to_spark_path(store_uri: str) -> Column:
    """Convert a ``file_path`` listed under ``store_uri`` to a path that Spark's readers accept."""
    _, root = open_filesystem(store_uri)
    relative_path = substr("file_path", lit(len(root.rstrip("/")) + 1))
    return concat(lit(unquote(store_uri).rstrip("/")), relative_path)


def _path_join_key() -> Column:
    """Normalize ``path`` for use as a join key, so that ``file:///a`` matches ``file:/a``."""
    return regexp_replace("path", "/+", "/").alias("path")


def read_plain_files(
    files: DataFrame, source_format: str, max_file_bytes: int
) -> DataFrame:
    """Read the files of a single listing, returning ``file_id``, ``file_path`` and ``text``.

    Every file must have a ``file_id``, be uncompressed and be no larger than ``max_file_bytes``.
    """
    spark = files.sparkSession
    columns = ["file_id", "file_path", "text"]
    is_supported = col("file_path").rlike(_PLAIN_PATH_PATTERN) & (col("size") > 0)
    supported_files = files.filter(is_supported)
    file_count, store_uri = supported_files.agg(count("*"), first("store")).first()
    if not 0 < file_count <= MAX_PLANNED_PATHS:
        return read_chunks(files, source_format, max_file_bytes).select(columns)

    supported_files = supported_files.withColumn("path", _to_spark_path(store_uri))
    paths = [row.path for row in supported_files.select("path").collect()]
    # Cap listing parallelism, or Spark launches one task per path just to look up its size.
    with with_defaults(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        contents = spark.read.format("binaryFile").options(**_OPTIONS).load(paths)
    texts = contents.select(
        _path_join_key(), col("content").cast("string").alias("text")
    )
    listed_files = supported_files.select(_path_join_key(), "file_id", "file_path")
    # If the file system returns a path in a different form, fail rather than lose the file in the join.
    unlisted_error = raise_error(
        concat(lit("Read a file that was not listed: "), "path")
    )
    texts = lookup_join(texts, listed_files, ["path"], "left").select(
        coalesce("file_id", unlisted_error).alias("file_id"), "file_path", "text"
    )
    fallback_files = files.filter(~is_supported)
    if fallback_files.isEmpty():
        return texts
    return texts.union(
        read_chunks(fallback_files, source_format, max_file_bytes).select(columns)
    )

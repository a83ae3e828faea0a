"""Helpers for listing, small-file I/O and publishing output on Hadoop-compatible file systems."""

import re
import uuid
from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"
STAGING_FOLDER = "_staging"
COMPLETION_MARKER = "_COMPLETE"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to, for use outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def resolve_glob_pattern(spark: SparkSession, path: str) -> str | None:
    """Convert a literal path or glob to a Spark reader pattern, or ``None`` if nothing matches."""
    if not path:
        return None
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
    return path if fs.globStatus(hadoop_path) else None


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def make_staging_path(folder: str) -> str:
    """Return a unique staging path under ``folder`` for in-progress output."""
    return f"{folder}/{STAGING_FOLDER}/{_make_unique_suffix()}"


def _make_unique_suffix() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def publish(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], object]
) -> None:
    """Call ``write`` with an unused path and publish its output as ``folder/name``.

    Existing output stays in place until the new write completes, so a failed rerun loses no data.
    It is then archived under ``folder/_replaced``; nothing is ever deleted.
    """
    target = f"{folder}/{name}"
    staging_path = make_staging_path(folder)
    if not exists(spark, target):
        write(target)
        return
    write(staging_path)
    move(spark, target, f"{folder}/{REPLACED_FOLDER}/{name}.{_make_unique_suffix()}")
    move(spark, staging_path, target)


def publish_outputs(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    write: Callable[[str], object],
) -> None:
    """Like ``publish``, but replace all ``names`` with what ``write`` puts in its given directory.

    All new outputs are written before any old ones are moved. The completion marker is moved out
    first and written last, so an interrupted run never leaves mixed outputs that look complete.
    """
    existing_names = list_directory(spark, folder)
    names_to_archive = [
        name for name in (COMPLETION_MARKER, *names) if name in existing_names
    ]
    if names_to_archive:
        staging_dir = make_staging_path(folder)
        archive_dir = f"{folder}/{REPLACED_FOLDER}/{_make_unique_suffix()}"
        write(staging_dir)
        for name in names_to_archive:
            move(spark, f"{folder}/{name}", f"{archive_dir}/{name}")
        for name in list_directory(spark, staging_dir):
            move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    else:
        write(folder)
    write_text(spark, f"{folder}/{COMPLETION_MARKER}", "")

"""List and read source files on executors, including compressed files.

Spark's file listing skips names that start with ``_`` or ``.``, and its readers support neither xz
nor zip. Tasks therefore use PyArrow for both, which supports local, HDFS, S3, GCS and Azure paths.
"""

import base64
import bz2
import gzip
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    lower,
    sequence,
    substring_index,
    try_element_at,
    when,
)

from macropanel.filesystem import (
    REPLACED_FOLDER,
    STAGING_FOLDER,
    exists,
    get_qualified_uri,
    is_directory,
)
from macropanel.operators.joins import get_shuffle_partitions
from macropanel.sources.tables import create_small_df
from macropanel.workspace import checkpoint

# Maps file extensions to compression codecs.
COMPRESSIONS = {"gz": "gzip", "bz2": "bz2", "xz": "xz", "zip": "zip"}
UNCOMPRESSED = "none"
TASK_BYTES = 64 * 2**20

# Marker files, checksums and temporary directories that writers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    rf"_SUCCESS|_temporary|{REPLACED_FOLDER}|{STAGING_FOLDER}|\..*\.crc"
)
_GLOB_SYNTAX = {"*": ".*", "?": ".", "{": "(?:", "}": ")", "[!": "[^", "[^": "[^"}
_LINE_END = re.compile(b"[\r\n]")
_JSON_STRING = rb'"(?:[^"\\]++|\\.)*+"'
_NON_BRACKET_TEXT = re.compile(rb'(?:[^"\[\]{}]++|%s)*+' % _JSON_STRING, re.DOTALL)
_NEXT_BRACKET = re.compile(rb"(%s)([\[\]{}])" % _NON_BRACKET_TEXT.pattern, re.DOTALL)
_NEXT_DELIMITER = re.compile(
    rb'((?:[^"\[\]{},]++|%s)*+)([\[\]{},])' % _JSON_STRING, re.DOTALL
)
_DATA_KEY = re.compile(rb'"(d|\\u0064)(a|\\u0061)(t|\\u0074)(a|\\u0061)"')
_JSON_KEY = re.compile(rb"(%s)(?:\s*+(:))?" % _JSON_STRING, re.DOTALL)
_OPEN_COST_BYTES = 2**18
_LOOK_AHEAD_BYTES = 2**16
_ROWS_PER_BATCH = 1024
_ENTRY_SCHEMA = "file_path string, size bigint, is_file boolean"
_CHUNK_SCHEMA = (
    "file_id bigint, file_path string, chunk bigint, text binary, data_keys bigint, "
    "is_broken boolean"
)
_CHUNK_FIELDS = ("chunk", "text", "data_keys", "is_broken")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI from ``filesystem.get_qualified_uri``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def infer_compression(path: Column) -> Column:
    """Infer the compression codec from the file extension, defaulting to ``none``."""
    codec_by_extension = create_map(
        *(lit(part) for entry in COMPRESSIONS.items() for part in entry)
    )
    extension = lower(substring_index(path, ".", -1))
    return coalesce(try_element_at(codec_by_extension, extension), lit(UNCOMPRESSED))


def _glob_to_regex(pattern: str) -> str:
    def translate_token(match: re.Match) -> str:
        prefix, token = pattern[: match.start()], match[0]
        if token == "," and prefix.count("{") > prefix.count("}"):
            return "|"
        return (
            token
            if token in ("[", "]", "-")
            else _GLOB_SYNTAX.get(token, re.escape(token[-1]))
        )

    return re.sub(r"(?s)\\.|\[[!^]|.", translate_token, pattern)


def _list_children(directories: DataFrame, uri: str, name_regex: str) -> DataFrame:
    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = open_filesystem(uri)
        for directory in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = [
                {
                    "file_path": entry.path,
                    "size": entry.size or 0,
                    "is_file": entry.is_file,
                }
                for entry in fs.get_file_info(FileSelector(directory))
                if re.fullmatch(name_regex, entry.base_name, re.DOTALL)
                and not _METADATA_FILE_PATTERN.fullmatch(entry.base_name)
            ]
            yield from pa.Table.from_pylist(entries).to_batches(_ROWS_PER_BATCH)

    repartitioned = directories.repartition(
        get_shuffle_partitions(directories), "file_path"
    )
    return checkpoint(repartitioned.mapInArrow(list_directories, _ENTRY_SCHEMA))


def list_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """List the ``file_path`` and ``size`` of files at a path or glob pattern; empty if none exist.

    Files named directly or matched by the glob are included regardless of extension. Directories
    are searched recursively for files with ``extension``, compressed or not. The listing runs on
    executors, one directory level at a time.
    """
    root, patterns = path, []
    while root and not exists(spark, root):
        root, separator, name = root.rpartition("/")
        root = root or separator or "."
        patterns = [_glob_to_regex(name), *patterns]
    root_entries = []
    uri = root and get_qualified_uri(spark, root)
    if root:
        fs, root_path = open_filesystem(uri)
        size = fs.get_file_info(root_path).size
        root_entries.append(
            {
                "file_path": root_path,
                "size": size,
                "is_file": not is_directory(spark, root),
            }
        )
    entries = create_small_df(spark, root_entries, _ENTRY_SCHEMA)
    for name_regex in filter(None, patterns):
        entries = _list_children(entries.filter("NOT is_file"), uri, name_regex)

    files_by_level = [entries.filter("is_file")]
    has_extension = col("file_path").rlike(
        rf"(?i)\.{extension}(\.({'|'.join(COMPRESSIONS)}))?\z"
    )
    while not entries.filter("NOT is_file").isEmpty():
        entries = _list_children(entries.filter("NOT is_file"), uri, ".*")
        files_by_level.append(entries.filter(col("is_file") & has_extension))
    return reduce(DataFrame.union, files_by_level).select(
        "file_path", "size", lit(uri).alias("store")
    )


def _open_decompressed(file: BinaryIO, compression: str) -> BinaryIO:
    if compression != "zip":
        return {"gzip": gzip, "bz2": bz2, "xz": lzma}[compression].open(file)
    archive = zipfile.ZipFile(file)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1 or members[0].flag_bits & 1:
        raise zipfile.BadZipFile("An archive must hold one file without a password")
    return archive.open(members[0])


def _is_valid_archive(file: pa.NativeFile, compression: str) -> bool:
    """Check whether an archive decompresses completely. Storage I/O errors are re-raised."""
    try:
        stream = _open_decompressed(file, compression)
        while stream.read(_LOOK_AHEAD_BYTES):
            pass
    except (
        EOFError,
        NotImplementedError,
        zlib.error,
        lzma.LZMAError,
        zipfile.BadZipFile,
    ):
        return False
    except OSError as error:
        # The bz2 module has no dedicated exception class, so match on the message.
        if isinstance(error, gzip.BadGzipFile) or str(error) == "Invalid data stream":
            return False
        raise
    finally:
        file.seek(0)
    return file.size() > 0


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the position of the first line start at or after ``offset``, capped at ``limit``."""
    while 0 < offset < limit:
        if match := _LINE_END.search(file.read_at(_LOOK_AHEAD_BYTES, offset - 1)):
            return min(offset + match.start(), limit)
        offset += _LOOK_AHEAD_BYTES
    return min(offset, limit)


def _iter_line_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Split a stream into one or more chunks. All but the last end on a line boundary."""
    buffer = stream.read(chunk_bytes)
    while block := stream.read(chunk_bytes):
        split_pos = max(buffer.rfind(b"\n"), buffer.rfind(b"\r")) + 1
        if split_pos:
            yield buffer[:split_pos], 0
        buffer = buffer[split_pos:] + block
    yield buffer, 0


def _find_next_delimiter(
    text: bytes, pos: int, min_comma_pos: int | None
) -> re.Match | None:
    """Match up to the next unquoted bracket, or unquoted comma at or after ``min_comma_pos``."""
    if min_comma_pos is None:
        return _NEXT_BRACKET.match(text, pos)
    return _NEXT_DELIMITER.match(
        text, _NON_BRACKET_TEXT.match(text, pos, max(pos, min_comma_pos)).end()
    )


def _iter_json_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Split a JSON stream into chunks, only within the root array or the value of the ``data`` key.

    A split falls before the ``{`` of a record that follows another, or before the ``,`` or ``]``
    after a column value. Each chunk is yielded with the running count of top-level ``data`` keys.
    """
    buffer = b""
    pos = 0
    depth = 0
    record_depth = None
    data_key_count = 0
    is_column_oriented, column_depth = False, None
    while block := stream.read(chunk_bytes):
        buffer += block
        while match := _find_next_delimiter(
            buffer, pos, chunk_bytes if depth == column_depth else None
        ):
            (skipped, delimiter), follows_object = (
                match.groups(),
                buffer[pos - 1 : pos] == b"}",
            )
            is_split_due = pos >= chunk_bytes and depth == record_depth
            pos = match.end()
            should_split = (
                is_split_due
                and follows_object
                and skipped.strip(b" \t\r\n") + delimiter == b",{"
            )
            if depth == column_depth and pos > chunk_bytes and delimiter in b",]":
                should_split = not buffer[: pos - 1].rstrip().endswith(b"[")
            if should_split:
                yield buffer[: pos - 1], data_key_count
                buffer, pos = buffer[pos - 1 :], 1
            if depth == 0:
                record_depth = 1 if delimiter == b"[" else None
                is_column_oriented = False
            elif depth == 1 and record_depth != 1:
                keys = [key for key, colon in _JSON_KEY.findall(skipped) if colon]
                is_data_key = [bool(_DATA_KEY.fullmatch(key)) for key in keys]
                data_key_count += sum(is_data_key)
                record_depth = (
                    2 if delimiter == b"[" and any(is_data_key[-1:]) else None
                )
                is_column_oriented = delimiter == b"{" and any(is_data_key[-1:])
            elif depth == 2:
                column_depth = 3 if delimiter == b"[" and is_column_oriented else None
            depth += (delimiter in b"[{") - (delimiter in b"]}")
    yield buffer, data_key_count


def _read_split(
    file: pa.NativeFile,
    compression: str,
    split_index: int,
    source_format: str,
    chunk_bytes: int,
) -> Iterator[tuple[int, bytes, int, bool]]:
    """Yield all chunks of a file or, for uncompressed CSV, the lines that start in the given split."""
    size = file.size()
    if compression == UNCOMPRESSED and (source_format == "csv" or size <= chunk_bytes):
        stop = min((split_index + 1) * chunk_bytes, size)
        start = _find_line_start(file, split_index * chunk_bytes, stop)
        if start < stop or not split_index:
            yield split_index, file.read_at(
                _find_line_start(file, stop, size) - start, start
            ), 0, False
    elif compression == UNCOMPRESSED or _is_valid_archive(file, compression):
        stream = (
            file
            if compression == UNCOMPRESSED
            else _open_decompressed(file, compression)
        )
        iter_chunks = _iter_line_chunks if source_format == "csv" else _iter_json_chunks
        for chunk_index, (text, data_key_count) in enumerate(
            iter_chunks(stream, chunk_bytes)
        ):
            yield chunk_index, text, data_key_count, False
    else:
        block_bytes = 3 * 2**20
        for chunk_index, start in enumerate(range(0, size or 1, block_bytes)):
            yield chunk_index, base64.b64encode(
                file.read_at(block_bytes, start)
            ), 0, True


def read_chunks(files: DataFrame, source_format: str, chunk_bytes: int) -> DataFrame:
    """Read listed files that have a ``file_id`` into rows of decompressed ``text``, indexed by ``chunk``.

    Each chunk holds about ``chunk_bytes`` of complete CSV lines, JSON records or JSON column values.
    Uncompressed CSV files are split across tasks; any other file is streamed by a single task. A
    corrupt archive is flagged ``is_broken``, and its chunks hold its raw bytes encoded as Base64.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems, rows, buffered_bytes = {}, [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            store_uri, compression, split_index = map(
                split.pop, ("store", "compression", "piece")
            )
            if store_uri not in filesystems:
                filesystems[store_uri], _ = open_filesystem(store_uri)
            with filesystems[store_uri].open_input_file(split["file_path"]) as file:
                for chunk in _read_split(
                    file, compression, split_index, source_format, chunk_bytes
                ):
                    rows.append(split | dict(zip(_CHUNK_FIELDS, chunk)))
                    buffered_bytes += len(rows[-1]["text"])
                    if buffered_bytes > TASK_BYTES // 8 or len(rows) == _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    total_cost_bytes = files.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_cost_bytes // TASK_BYTES,
    )
    compression = infer_compression(col("file_path"))
    is_splittable = (compression == UNCOMPRESSED) & lit(source_format == "csv")
    last_split_index = when(
        is_splittable, expr(f"greatest(size - 1, 0) div {chunk_bytes}")
    ).otherwise(0)
    split_indices = sequence(lit(0), last_split_index)
    return (
        files.withColumns({"compression": compression, "piece": explode(split_indices)})
        .select("file_id", "file_path", "store", "compression", "piece")
        .repartition(num_partitions, "file_id", "piece")
        .mapInArrow(read_partition, _CHUNK_SCHEMA)
        .withColumn("text", col("text").cast("string"))
    )

"""Validate delivered CSV and JSON files, given as one row per file, and parse them into records.

Each file is parsed using its own header or keys and is accepted or rejected as a whole, so one bad
file never fails a run. Parsing is a single pass of built-in expressions with no shuffle.

A file's ``status`` is the first of these that applies:

``unreadable``
    The file is an archive that cannot be fully decompressed.
``empty``
    The text is null or only whitespace.
``malformed``
    The text is not valid UTF-8, a CSV quote is unclosed, a CSV record has more fields than the
    header, or the JSON is invalid.
``bad_shape``
    The JSON is neither an array of objects nor an object whose ``data`` key holds such an array or
    an object of equal-length arrays.
``missing_column``
    One of the five ID headers is missing.
``ok``
    Everything else, including files with duplicate headers, no year columns or no records.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from macropanel.columns import ID_COLUMNS, ID_HEADER_TO_COLUMN
from macropanel.functions import csv_text, json_text
from macropanel.functions.text import is_blank, is_digits, strip
from macropanel.operators.joins import broadcast_if_small
from macropanel.operators.staging import with_columns_evaluated_once
from macropanel.workspace import checkpoint

FieldParser = Callable[[Column], Column]

STATUS_ACCEPTED = "ok"
FILE_KEY = ("source_format", "file_id")

_VALIDATION_COLUMNS = (
    "file_path",
    "status",
    "record_count",
    "year_columns",
    "rejected_body",
    "part_no",
)
_FILE_COLUMNS = ("file_id", *_VALIDATION_COLUMNS)


class MissingSourceError(FileNotFoundError):
    """Raised when a source contains no files."""

    def __init__(self, source: str) -> None:
        super().__init__(f"No data source at {source}")


class UnreadableSourceError(ValueError):
    """Raised when every file of a source is rejected."""

    def __init__(self, source: str) -> None:
        super().__init__(f"Every file of the data source {source} was rejected")


def _is_accepted() -> Column:
    return col("status") == STATUS_ACCEPTED


def _with_field_positions(df: DataFrame, names_col: str) -> DataFrame:
    """Add ``layout``: the index of the first occurrence of each ID and year in ``names_col``."""

    def to_year_position(name: Column, index: Column) -> Column:
        return struct(
            when(is_digits(name), name.try_cast("int")).alias("year"), index.alias("at")
        )

    is_first = "NOT slot.year <=> get(slots, index - 1).year"
    ids = ", ".join(
        f"int(array_position({names_col}, '{header}')) - 1"
        for header in ID_HEADER_TO_COLUMN
    )
    layout = f"struct(array({ids}) AS ids, filter(slots, (slot, index) -> {is_first}) AS years)"
    df = with_columns_evaluated_once(
        df, slots=sort_array(transform(names_col, to_year_position))
    )
    return with_columns_evaluated_once(df, layout=expr(layout)).drop("slots")


def _extract_fields(
    records: DataFrame, fields: Column, parse_ids: FieldParser, parse_cells: FieldParser
) -> DataFrame:
    """Extract the ID columns, ``years`` and ``cells`` using the ``layout`` of a field array."""

    def get_fields_at(positions_col: str) -> Column:
        return transform(positions_col, lambda index: get(fields, index))

    extracted_df = records.withColumns(
        {
            "ids": parse_ids(get_fields_at("layout.ids")),
            "cells": parse_cells(get_fields_at("layout.years.at")),
        }
    )
    id_exprs = (f"ids[{index}] AS {name}" for index, name in enumerate(ID_COLUMNS))
    return extracted_df.selectExpr(
        *_FILE_COLUMNS,
        "index + 1 AS record_no",
        *id_exprs,
        "layout.years.year AS years",
        "cells",
    )


def _validate(
    files: DataFrame, is_empty: Column, is_malformed: Column, *extra_cols: str
) -> DataFrame:
    """Assign a status to files with ``header`` and ``rows``, and explode the accepted records."""
    body = col("body")
    header = col("header")
    rows = col("rows")
    has_missing_ids = (
        size(array_except(array(*map(lit, ID_HEADER_TO_COLUMN)), header)) > 0
    )
    status = (
        when(is_empty, "empty")
        .when(is_malformed | ~is_valid_utf8(body), "malformed")
        .when(rows.isNull(), "bad_shape")
        .when(has_missing_ids, "missing_column")
        .otherwise(STATUS_ACCEPTED)
    )
    year_headers = array_distinct(F.filter(header, is_digits))
    validated_df = with_columns_evaluated_once(files, status=status).select(
        "file_id",
        "file_path",
        "status",
        when(_is_accepted(), size(rows)).cast("bigint").alias("record_count"),
        when(_is_accepted(), size(year_headers)).alias("year_columns"),
        when(~_is_accepted(), body).alias("rejected_body"),
        lit(1).alias("part_no"),
        when(_is_accepted(), rows).alias("rows"),
        *extra_cols,
    )
    return validated_df.select(
        "*", posexplode_outer("rows").alias("index", "row")
    ).drop("rows")


def _parse_csv_header(record: Column) -> Column:
    return transform(csv_text.split_fields(record), csv_text.unquote)


def _parse_csv_cells(fields: Column) -> Column:
    return transform(transform(fields, csv_text.unquote), csv_text.null_if_missing)


def _validate_csv(
    files: DataFrame, is_empty: Column, is_malformed: Column, *extra_cols: str
) -> DataFrame:
    lines, header = col("lines"), col("header")
    files = with_columns_evaluated_once(
        files, lines=csv_text.split_records(col("body"))
    )
    files = with_columns_evaluated_once(
        files,
        header=transform(_parse_csv_header(coalesce(get(lines, 0), lit(""))), strip),
        rows=transform(F.slice(lines, 2, size(lines)), csv_text.split_fields),
    )
    is_malformed |= csv_text.has_unclosed_quote(try_element_at(lines, lit(-1)))
    is_malformed |= exists("rows", lambda row: size(row) > size(header))
    return _validate(
        _with_field_positions(files, "header"),
        is_empty,
        is_malformed,
        "layout",
        *extra_cols,
    )


def _parse_csv(files: DataFrame) -> DataFrame:
    records = _validate_csv(files, is_blank(col("body")), lit(False))
    return _extract_fields(records, col("row"), _parse_csv_cells, _parse_csv_cells)


def unwrap_envelope(files: DataFrame) -> DataFrame:
    """Extract the records of each JSON ``body``, either top-level or nested under ``data``.

    Adds ``rows``, the ``keys`` and ``values`` of each record, and ``header``, all keys with their
    whitespace stripped. ``rows`` is null for any other shape and for invalid JSON.
    """
    text = col("text")
    records = col("listed")
    columnar = col("columnar")
    files = with_columns_evaluated_once(
        files, marked=json_text.escape_leading_quotes(col("body"))
    )
    files = with_columns_evaluated_once(
        files, text=json_text.resolve_duplicate_key(col("marked"), "data")
    )

    def parse_data_field(data_type: str, example: str) -> Column:
        envelope = json_text.parse_json_strict(
            text, f"struct<data {data_type}>", f'{{"data":{example}}}'
        )
        return envelope["data"]

    records_spec = "array<map<string, string>>", '[{"%s":""}]'
    top_level = when(
        json_text.starts_with_bracket(text, "["),
        json_text.parse_json_strict(text, *records_spec),
    )
    files = with_columns_evaluated_once(
        files, listed=top_level.otherwise(parse_data_field(*records_spec))
    )
    columnar_data = parse_data_field("map<string, array<string>>", '{"%s":[]}')
    files = with_columns_evaluated_once(
        files, columnar=when(records.isNull(), columnar_data)
    )

    def make_row(keys: Column, values: Column) -> Column:
        return struct(keys.alias("keys"), values.alias("values"))

    is_record_array = forall(records, isnotnull)
    record_rows = transform(
        records, lambda record: make_row(map_keys(record), map_values(record))
    )

    names = map_keys(columnar)
    columns = map_values(columnar)
    first_column = coalesce(get(columns, 0), array())
    is_columnar = forall(
        columns,
        lambda column: column.isNotNull() & (size(column) == size(first_column)),
    )
    columnar_rows = transform(
        first_column,
        lambda _, index: make_row(
            names, transform(columns, lambda cells: get(cells, index))
        ),
    )

    keys = when(is_record_array, flatten(transform(records, map_keys))).otherwise(names)
    return with_columns_evaluated_once(
        files,
        header=transform(array_distinct(keys), strip),
        rows=when(is_record_array, record_rows).when(is_columnar, columnar_rows),
    )


def is_invalid_json() -> Column:
    """Flag invalid JSON in ``unwrap_envelope`` output, reparsing only where ``rows`` is null."""
    body = col("body")
    is_nonstandard = json_text.has_nonstandard_infinity(body)
    return when(isnull("rows"), ~json_text.is_json(body)).otherwise(is_nonstandard)


def _parse_json(files: DataFrame) -> DataFrame:
    records = _validate(
        unwrap_envelope(files), is_blank(col("body")), is_invalid_json()
    )
    return _extract_json_fields(records)


def _extract_json_fields(records: DataFrame) -> DataFrame:
    # Reverse each record so that the last occurrence of a duplicate JSON key takes precedence.
    records = with_columns_evaluated_once(
        records,
        names=transform(reverse("row.keys"), strip),
        fields=reverse("row.values"),
    )
    return _extract_fields(
        _with_field_positions(records, "names"),
        col("fields"),
        lambda ids: transform(ids, json_text.string_text),
        lambda cells: transform(cells, json_text.number_text),
    )


_PARSERS = {"csv": _parse_csv, "json": _parse_json}


def parse_files(files: DataFrame, source_format: str) -> DataFrame:
    """Validate and parse files of one format, given as ``file_id``, ``file_path`` and ``body``.

    The result has one row per accepted record, plus one row with a null ``record_no`` for each
    rejected or recordless file. Query it with ``accepted_records``, ``get_file_statuses`` and
    ``rejected_files``, and persist it to avoid reparsing when using more than one of them.
    """
    if source_format not in _PARSERS:
        raise ValueError(
            f"Unknown input {source_format!r}; use one of {tuple(_PARSERS)}"
        )
    records = _PARSERS[source_format](files.select("file_id", "file_path", "body"))
    return records.select(lit(source_format).alias("source_format"), "*")


def _with_split_records(
    summaries: DataFrame, records: DataFrame, text_parts: DataFrame
) -> DataFrame:
    """Join validated large-file summaries to their records, or to their raw text if rejected."""
    summaries = summaries.withColumn(
        "record_count", when(_is_accepted(), col("records"))
    )
    summaries = checkpoint(summaries.drop("index", "row"))
    has_records = col("record_count") > 0
    accepted_df = records.join(
        broadcast_if_small(summaries.filter(has_records)), "file_id"
    )
    reasons_df = broadcast_if_small(
        summaries.filter(~_is_accepted()).drop("rejected_body", "part_no")
    )
    rejected_df = text_parts.withColumnRenamed("text", "rejected_body").join(
        reasons_df, "file_id"
    )
    no_records_df = summaries.filter(~has_records).unionByName(rejected_df)
    return accepted_df.unionByName(no_records_df, allowMissingColumns=True)


def parse_csv_lines(
    headers: DataFrame, lines: DataFrame, text_parts: DataFrame
) -> DataFrame:
    """Parse large CSV files already split into one row per record, like ``parse_files``.

    Args:
        headers: One row per file with ``file_id``, ``file_path``, the header line as ``body``, the
            record count as ``records``, and the flags ``is_empty`` and ``is_malformed``.
        lines: ``file_id``, ``record_no`` and ``line`` of every record.
        text_parts: ``file_id``, ``part_no`` and ``text`` of the consecutive parts of every file.
    """
    validated_df = _validate_csv(
        headers, col("is_empty"), col("is_malformed"), "records"
    )
    records = lines.select(
        "file_id",
        (col("record_no") - 1).cast("int").alias("index"),
        csv_text.split_fields(col("line")).alias("row"),
    )
    joined_df = _with_split_records(validated_df, records, text_parts)
    extracted_df = _extract_fields(
        joined_df, col("row"), _parse_csv_cells, _parse_csv_cells
    )
    return extracted_df.select(lit("csv").alias("source_format"), "*")


def parse_json_rows(
    files: DataFrame, records: DataFrame, text_parts: DataFrame
) -> DataFrame:
    """Parse large JSON files already split into one row per record, like ``parse_files``.

    Args:
        files: One row per file with ``file_id``, ``file_path``, all its keys as ``header``, the
            record count as ``records``, and the flags ``is_malformed`` and ``has_bad_shape``.
        records: ``file_id``, a zero-based ``index``, and the ``row`` from ``unwrap_envelope``.
        text_parts: Same as for ``parse_csv_lines``.
    """
    placeholder_rows = when(~col("has_bad_shape"), array())
    files = files.withColumns({"body": lit(""), "rows": placeholder_rows})
    validated_df = _validate(files, lit(False), col("is_malformed"), "records")
    extracted_df = _extract_json_fields(
        _with_split_records(validated_df, records, text_parts)
    )
    return extracted_df.select(lit("json").alias("source_format"), "*")


def reject_unreadable_files(chunks: DataFrame, source_format: str) -> DataFrame:
    """Mark chunks of corrupt archives ``unreadable``, using the ``parse_files`` status columns."""
    return chunks.select(
        lit(source_format).alias("source_format"),
        "file_id",
        "file_path",
        lit("unreadable").alias("status"),
        col("text").alias("rejected_body"),
        (col("chunk") + 1).cast("int").alias("part_no"),
    )


def is_under_path(source: str) -> Column:
    """Return a predicate for files at or under ``source``. It can be pushed down to the scan."""
    return (col("file_path") == source) | col("file_path").startswith(f"{source}/")


def parse_mixed_files(files: DataFrame) -> DataFrame:
    """Apply ``parse_files`` to each file according to its ``source_format`` column."""
    csv_df, json_df = (
        parse_files(files.filter(col("source_format") == name), name)
        for name in _PARSERS
    )
    return csv_df.unionByName(json_df)


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records of accepted files, keyed by format, file ID and ``record_no``."""
    return parsed_df.filter("record_no IS NOT NULL").drop(*_VALIDATION_COLUMNS)


def get_file_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its status and its record and year counts or rejected text."""
    return parsed_df.filter("coalesce(record_no, part_no) = 1").select(
        *FILE_KEY, *_VALIDATION_COLUMNS
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files with their reason and full text, for a quarantine table.

    Text too long for one row is split across multiple rows, ordered by ``part_no``. For an
    unreadable archive, the text is its Base64-encoded bytes.
    """
    return parsed_df.filter(~_is_accepted()).select(
        *FILE_KEY,
        "file_path",
        col("status").alias("reason"),
        col("rejected_body").alias("body"),
        "part_no",
    )


def csv_header_drift(files: DataFrame) -> DataFrame:
    """Report schema drift: each CSV header's role, file counts, and first and last time received.

    Rejected files are included, unless the header line itself has an unclosed quote.
    """
    body = col("body")
    line = col("line")
    header = col("header")
    files = with_columns_evaluated_once(
        files.filter(~is_blank(body)), line=csv_text.extract_header(body)
    )
    files = files.filter((line != "") & ~csv_text.has_unclosed_quote(line))
    header_lines = files.groupBy(line).agg(
        count("*").alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    header_lines = with_columns_evaluated_once(
        header_lines, spelled=_parse_csv_header(line)
    )
    headers = header_lines.withColumn(
        "header", explode(array_distinct(transform("spelled", strip)))
    )
    headers = with_columns_evaluated_once(
        headers, spellings=F.filter("spelled", lambda raw: strip(raw) == header)
    )

    def count_files_where(condition: Column) -> Column:
        return F.sum(when(condition, col("files")).otherwise(0))

    role = (
        when(header.isin(*ID_HEADER_TO_COLUMN), "id")
        .when(is_digits(header), "year")
        .otherwise("ignored")
    )
    return headers.groupBy(header, role.alias("header_role")).agg(
        F.sum("files").alias("file_count"),
        count_files_where(exists("spellings", lambda raw: raw != header)).alias(
            "padded_files"
        ),
        count_files_where(size("spellings") > 1).alias("repeated_files"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )

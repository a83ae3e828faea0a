"""Independent reference implementation of file and settings parsing, using the standard library.

Expected analysis results come from running the library's SQL on the parsed panel, with the given
settings substituted for the defaults.
"""

import csv
import io
import json
import re
from fractions import Fraction
from typing import NamedTuple

import duckdb
import pyarrow as pa

from macropanel.functions.csv_text import NULL_TOKENS
from macropanel.queries.sql import build_equivalent_sql
from macropanel.settings import DEFAULTS, Settings
from tests.odd_tables import BYTE_ORDER_MARK, ID_HEADERS, ID_COLUMNS
from tests.support import read_table_rows

FILE_PANEL_SCHEMA = pa.schema(
    {"source_format": "string", "file_id": "int64", "record_no": "int32"}
    | dict.fromkeys(ID_COLUMNS, "string")
    | {"year": "int32", "value": "float64"}
)


class ParsedFile(NamedTuple):
    source_format: str
    file_id: int
    file_path: str
    body: str | None
    status: str
    header: list[str] = []
    records: list[dict] = []


def is_year(header: str) -> bool:
    return header.isascii() and header.isdigit()


def number(cell: object) -> float | None:
    if type(cell) in (int, float):
        return float(cell)
    if not isinstance(cell, str) or not re.fullmatch(r"(?ai)[\s\d.e+\-infty]+", cell):
        return None
    try:
        return float(cell)
    except ValueError:
        return None


def csv_rows(body: str) -> tuple[list[list[str]], bool]:
    """Return the complete, non-blank CSV rows and whether all quoted fields are terminated."""
    lines = io.StringIO(
        body.removeprefix(BYTE_ORDER_MARK) + "\nEND", newline=""
    ).readlines()
    reader = csv.reader(lines)
    *rows, last_row = (
        row for row in reader if lines[reader.line_num - 1].strip(" \t\r\n")
    )
    return rows, last_row == ["END"]


def _read_csv(body: str) -> tuple:
    rows, quotes_closed = csv_rows(body)
    if not quotes_closed or any(len(row) > len(rows[0]) for row in rows):
        return ("malformed",)
    header = [name.strip() for name in rows[0]] if rows else []
    padded_rows = [row + [None] * (len(header) - len(row)) for row in rows[1:]]
    cells = [
        [None if cell in NULL_TOKENS else cell for cell in row] for row in padded_rows
    ]
    return (
        "ok",
        header,
        [{name: row[header.index(name)] for name in header} for row in cells],
    )


class JsonObjectPairs(tuple):
    """A JSON object stored as key-value pairs to preserve duplicate keys."""


def _read_json(body: str) -> tuple:
    try:
        data = json.loads(body, object_pairs_hook=JsonObjectPairs)
    except ValueError:
        return ("malformed",)
    data = dict(data).get("data") if isinstance(data, JsonObjectPairs) else data
    if isinstance(data, list) and all(
        isinstance(record, JsonObjectPairs) for record in data
    ):
        keys = [key for record in data for key, _ in record]
    elif isinstance(data, JsonObjectPairs) and all(
        isinstance(cells, list) for _, cells in data
    ):
        if len({len(cells) for _, cells in data}) > 1:
            return ("bad_shape",)
        keys = [key for key, _ in data]
        data = [zip(keys, row) for row in zip(*(cells for _, cells in data))]
    else:
        return ("bad_shape",)
    records = [{key.strip(): cell for key, cell in record} for record in data]
    return "ok", [key.strip() for key in keys], records


def read_file(source_format: str, row: dict) -> ParsedFile:
    body = row["body"]
    parse = {"csv": _read_csv, "json": _read_json}[source_format]
    result = parse(body) if body and body.strip() else ("empty",)
    if result[0] == "ok" and not set(ID_HEADERS) <= set(result[1]):
        result = ("missing_column",)
    return ParsedFile(source_format, row["file_id"], row["file_path"], body, *result)


def read_files(data_dir: str, *formats: str) -> list[ParsedFile]:
    return [
        read_file(fmt, row)
        for fmt in formats
        for row in read_table_rows(data_dir, f"{fmt}_files")
    ]


def verdict(file: ParsedFile) -> tuple:
    counts = (len(file.records), len(set(filter(is_year, file.header))))
    return *file[:2], file.status, *(counts if file.status == "ok" else (None, None))


def raw_cells(files: list[ParsedFile]) -> list[tuple]:
    return [
        (
            file.source_format,
            file.file_id,
            record_no,
            *map(record.get, ID_HEADERS),
            int(key),
            cell,
        )
        for file in files
        for record_no, record in enumerate(file.records, 1)
        for key, cell in record.items()
        if is_year(key)
    ]


def build_file_panel(files: list[ParsedFile]) -> list[dict]:
    rows = [dict(zip(FILE_PANEL_SCHEMA.names, cell)) for cell in raw_cells(files)]
    for row in rows:
        row["value"] = number(row["value"])
        for key in ("country_name", "country_code", "continent"):
            row[key] = row[key] and row[key].strip()
    return [row for row in rows if (row["value"] or 0) > 0]


def run_reference_sql(
    files: list[ParsedFile], statement: str, settings: Settings = DEFAULTS
) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB on the files' panel with the given settings."""
    replacements = {
        "'Asia'": f"'{settings.continent}'",
        "2000": settings.start_year,
        "2020": settings.end_year,
        "2015": settings.top_n_year,
        "5": settings.decline_years,
    }
    query = build_equivalent_sql(statement, given=["clean_panel"])
    query = re.sub(
        r"'Asia'|\b(2000|2020|2015|5)\b",
        lambda match: str(replacements[match[0]]),
        query,
    )
    panel = pa.Table.from_pylist(build_file_panel(files), FILE_PANEL_SCHEMA)
    with duckdb.connect() as connection:
        panel_with_row_id = connection.from_arrow(panel).select(
            "*, [file_id, record_no] AS row_id"
        )
        panel_with_row_id.create("clean_panel")
        return connection.sql(query).to_arrow_table()


def parse_settings_body(body: str | None) -> tuple[str, Settings | None]:
    try:
        config = json.loads(body or "")
    except ValueError:
        config = None
    if not isinstance(config, dict):
        return "malformed", None
    if config.setdefault("input", "csv") not in ("csv", "json"):
        return "unknown_input", None
    if config.setdefault("output", "console") not in ("console", "graphics"):
        return "unknown_output", None
    strings = [
        config.get("data_source", "data/gdp_data.csv"),
        config.get("continent", "Asia"),
    ]
    years = config.get("year_range", [2000, 2020])
    if not (
        isinstance(years, list)
        and len(years) > 1
        and all(type(s) is str for s in strings)
    ):
        return "bad_parameter", None
    numbers = [
        *years[:2],
        config.get("top_n_year", 2015),
        config.get("decline_years", 5),
    ]
    is_numeric = (
        is_year(n) if type(n) is str else type(n) in (int, float) for n in numbers
    )
    if (
        not all(is_numeric)
        or float(numbers[-1]) < 0
        or not all(abs(float(n)) < 2**31 for n in numbers)
    ):
        return "bad_parameter", None
    return "ok", Settings(
        config["input"], config["output"], *strings, *map(int, numbers)
    )


def dollars(amount: float) -> str:
    scale, suffix = max(
        (scale, suffix)
        for scale, suffix in zip([0, 1e6, 1e9, 1e12], "-MBT")
        if abs(amount) >= scale
    )
    return "$" + (
        format(amount / scale, ".2f") + suffix if scale else format(amount, ",.0f")
    )


def pie_label(share: float, shares: list[float]) -> str:
    percent = Fraction(str(share)) / sum(Fraction(str(value)) for value in shares) * 100
    return f"{round(percent * 10) / 10:.1f}%" if percent > 2 else ""

"""Test queries on source files and config files against the standard library's parsers."""

import math
from collections import defaultdict
from dataclasses import astuple

import duckdb
import pyarrow.parquet as pq
import pytest

from macropanel.queries import ingest, jobs, revisions, streams
from tests import brute_force
from tests.brute_force import dollars, build_file_panel, raw_cells, read_files
from tests.odd_tables import ID_HEADERS, write_part_files
from tests.support import assert_same_rows, run_named_sql, read_table_rows


def test_csv_cells_match_reference(spark, data_dir):
    expected = [cell[1:] for cell in raw_cells(read_files(data_dir, "csv"))]
    assert_same_rows(ingest.read_csv_files(spark, data_dir), expected)


def test_json_cells_match_reference(spark, data_dir):
    expected = [
        (*cell[1:-1], brute_force.number(cell[-1]))
        for cell in raw_cells(read_files(data_dir, "json"))
        if cell[-1] is not None
    ]
    assert_same_rows(ingest.read_json_files(spark, data_dir), expected)


def test_unquoted_non_finite_json_numbers_differ_from_strings(spark, tmp_path):
    cells = [
        "NaN",
        "Infinity",
        "-Infinity",
        "1e400",
        '"inf"',
        '"NaN"',
        r'"\"NaN\""',
        '"+INF"',
    ]
    fields = [
        f'"{key}": {cell}'
        for key, cell in [*enumerate(cells), *zip(ID_HEADERS, ["null"] * 5)]
    ]
    write_part_files(
        tmp_path, "json_files", [{"file_id": 1, "body": "[{" + ",".join(fields) + "}]"}]
    )
    first, *rest = (
        row.value for row in ingest.read_json_files(spark, str(tmp_path)).collect()
    )
    assert math.isnan(first)
    assert rest == [math.inf, -math.inf, *[math.inf] * 2, None, None, math.inf]


def test_validation_and_quarantine(spark, data_dir, tmp_path):
    files = read_files(data_dir, "csv", "json")
    validation_df = ingest.validate_source_files(spark, data_dir, str(tmp_path))
    assert_same_rows(validation_df, map(brute_force.verdict, files))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejected_files")),
        [
            (*file[:3], file.status, file.body, 1)
            for file in files
            if file.status != "ok"
        ],
    )


def test_header_drift(spark, data_dir):
    occurrences_by_header = defaultdict(list)
    for file in read_table_rows(data_dir, "csv_files"):
        rows, _ = brute_force.csv_rows(
            file["body"] if (file["body"] or "").strip() else ""
        )
        for header in {name.strip() for row in rows[:1] for name in row}:
            raw_headers = [name for name in rows[0] if name.strip() == header]
            is_padded = set(raw_headers) != {header}
            is_duplicated = len(raw_headers) > 1
            occurrences_by_header[header].append(
                (is_padded, is_duplicated, file["received_at"])
            )
    expected = []
    for header, occurrences in occurrences_by_header.items():
        padded_flags, duplicate_flags, timestamps = zip(*occurrences)
        role = (
            "id"
            if header in ID_HEADERS
            else "year" if brute_force.is_year(header) else "ignored"
        )
        counts = len(occurrences), sum(padded_flags), sum(duplicate_flags)
        expected.append((header, role, *counts, min(timestamps), max(timestamps)))
    assert_same_rows(ingest.csv_header_drift(spark, data_dir), expected)


def test_resolve_job_configs(spark, data_dir):
    expected = []
    for config in read_table_rows(data_dir, "job_configs"):
        status, settings = brute_force.parse_settings_body(config["body"])
        expected.append(
            (
                config["config_id"],
                status,
                *(astuple(settings) if settings else [None] * 8),
            )
        )
    assert_same_rows(ingest.resolve_job_configs(spark, data_dir), expected)


def test_delivery_reconciliation(spark, data_dir):
    def get_latest_per_key(rows, *order_by):
        sorted_rows = sorted(rows, key=lambda row: [row[name] for name in order_by])
        return {
            (row["country_code"], row["indicator_code"], row["year"]): row
            for row in sorted_rows
        }

    delivered = get_latest_per_key(
        build_file_panel(read_files(data_dir, "csv")), "file_id", "record_no"
    )
    stored = get_latest_per_key(
        run_named_sql("clean_panel", data_dir).to_pylist(), "row_id"
    )
    expected = [
        (
            *key,
            "changed" if old_value else "new",
            row["file_id"],
            row["value"],
            old_value,
        )
        for key, row in delivered.items()
        if None not in key
        and (old_value := stored.get(key, {}).get("value")) != row["value"]
    ]
    assert_same_rows(ingest.delivery_reconciliation(spark, data_dir), expected)


def test_panel_store(spark, data_dir):
    expected = [
        row.values() for row in build_file_panel(read_files(data_dir, "csv", "json"))
    ]
    assert_same_rows(jobs.panel_store_job(spark, data_dir), expected)


def test_streaming_ingest_summarizes_each_file(spark, data_dir):
    expected = []
    for file in read_files(data_dir, "csv", "json"):
        years, values = (
            [row[name] for row in build_file_panel([file])]
            for name in ("year", "value")
        )
        summary = (min(years), max(years), sum(values)) if years else (None, None, None)
        expected.append((*file[:2], file.status, len(years), *summary))
    assert_same_rows(streams.stream_file_ingest(spark, data_dir), expected)

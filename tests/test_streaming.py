"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import os

import pytest

from macropanel.queries import streams
from macropanel.sources.tables import stream_table
from macropanel.streaming.revision_feed import RevisedTotalsStream
from macropanel.streaming.wide_rows import DeclineWatchStream, TopCountriesStream
from tests.odd_tables import ID_COLUMNS, generate_edge_case_rows, write_part_files
from tests.support import (
    assert_same_rows,
    run_named_sql,
    stopping_before_commit,
    to_tuples,
)

SQL_NAME_BY_STREAM = {
    streams.stream_global_trend: "counted_trend",
    streams.stream_top_countries: "top_countries_by_continent",
    streams.stream_decline_watch: "consistent_decline",
    streams.stream_revised_totals: "revised_totals",
    streams.stream_revision_activity: "revision_activity",
    streams.stream_revision_alerts: "revision_alerts",
}


def write_input_batch(folder, batch_index, static_tables):
    """Append a third of each table's rows. Static tables are written in full in the first batch."""
    for name, rows in generate_edge_case_rows().items():
        if name not in static_tables:
            write_part_files(folder, name, rows[batch_index::3], first=batch_index)
        elif batch_index == 0:
            write_part_files(folder, name, rows)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash right after the sink write."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        file.unlink()


@pytest.mark.parametrize("query", [*SQL_NAME_BY_STREAM, streams.stream_file_ingest])
def test_stream_recovers_from_crash_at_any_point(spark, tmp_path, query):
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    static_tables = ["gdp_wide"] if query is streams.stream_revision_alerts else []

    def assert_output_up_to_date():
        if query in SQL_NAME_BY_STREAM:
            expected = run_named_sql(SQL_NAME_BY_STREAM[query], str(input_dir))
        else:
            expected = query(spark, str(input_dir))
        assert_same_rows(query(spark, str(input_dir), str(output_dir)), expected)

    write_input_batch(input_dir, 0, static_tables)
    assert_output_up_to_date()
    write_input_batch(input_dir, 1, static_tables)
    with stopping_before_commit():
        query(spark, str(input_dir), str(output_dir))
    assert_output_up_to_date()
    delete_last_commit(output_dir)
    write_input_batch(input_dir, 2, static_tables)
    assert_output_up_to_date()


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    write_input_batch(input_dir, 0, [])
    streams.stream_global_trend(spark, str(input_dir), output_dir)
    write_input_batch(input_dir, 1, [])
    os.utime(input_dir / "gdp_wide.parquet" / "part-1.parquet", (10**9, 10**9))
    result_df = streams.stream_global_trend(spark, str(input_dir), output_dir)
    assert_same_rows(result_df, run_named_sql("counted_trend", str(input_dir)))


def test_uses_rocksdb_state_store_without_session_config(spark, odd_dir, tmp_path):
    stream_df = stream_table(spark, odd_dir, "gdp_wide")
    query = TopCountriesStream(spark, str(tmp_path)).start(stream_df, availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_single_row_batch_reads_small_fraction_of_large_store(spark, tmp_path):
    def generate_revisions(num_rows, value):
        return spark.range(num_rows, numPartitions=8).selectExpr(
            f"id + {value} * 10000000 AS revision_id",
            "string(id div 10) AS country_code",
            "int(2000 + id % 10) AS obs_year",
            f"'{value}' AS raw_value",
            *(f"'x' AS {name}" for name in ID_COLUMNS if name != "country_code"),
            *(
                f"timestamp_ntz'2026-01-01' AS {name}"
                for name in ("published_at", "received_at")
            ),
        )

    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    job = RevisedTotalsStream(spark, str(tmp_path))
    spark.conf.set("parquet.page.row.count.limit", "1000")
    try:
        job.store(generate_revisions(1_000_000, 1), 0)
    finally:
        spark.conf.unset("parquet.page.row.count.limit")
    bytes_before = get_bytes_read()
    job.store(generate_revisions(1, 5), 1)
    store_bytes = sum(
        file.stat().st_size for file in (tmp_path / "cells").rglob("*.parquet")
    )
    assert 0 < get_bytes_read() - bytes_before < store_bytes / 4
    assert to_tuples(job.result().filter("year = 2000")) == [
        ("x", 2000, 100_000, 100_004)
    ]


def test_active_decline_stream_adds_and_removes_country(spark, tmp_path):
    def make_row(row_id, **cells):
        return {"row_id": row_id, "country_name": "Alba", "continent": "Asia", **cells}

    declining_values = {f"y{year}": str(3000 - year) for year in range(2016, 2021)}
    steps = [
        (make_row(5, **declining_values), []),
        (make_row(9, y1990="5000"), [("Alba", "Asia", 2020, 980, 5)]),
        (make_row(1, y2020="1"), []),
    ]
    write_part_files(tmp_path, "gdp_wide", [])
    job = DeclineWatchStream(spark, str(tmp_path / "watch"))
    query = job.start(stream_table(spark, str(tmp_path), "gdp_wide"))
    try:
        for batch_index, (input_row, expected) in enumerate(steps, 1):
            write_part_files(tmp_path, "gdp_wide", [input_row], first=batch_index)
            query.processAllAvailable()
            assert to_tuples(job.result()) == expected
    finally:
        query.stop()

"""Tests for table write/read round trips, store idempotency and crash recovery."""

import json
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import month, udf

from macropanel.plans.configured_runs import RUNS_SCHEMA, ConfiguredRunStore
from macropanel.plans.panel_store import PanelStore
from macropanel.plans.revision_store import RevisionStore
from macropanel.queries import ingest, inputs, jobs
from macropanel.results import ANALYSES
from macropanel.sinks import batches, tables
from macropanel.sinks.batches import AtomicBatchStore, KeyedTable
from macropanel.sources.tables import REVISIONS_TABLE, SCHEMAS, read_table
from tests import brute_force, golden
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    assert_same_rows,
    create_df,
    run_named_sql,
    stopping_before_commit,
    read_table_rows,
    to_tuples,
)


@pytest.mark.parametrize("file_format", tables.FILE_FORMATS)
def test_edge_case_values_round_trip(spark, tmp_path, file_format):
    names = [
        *EDGE_CASE_NAMES,
        '"',
        '""',
        '"a',
        'a"',
        "a\rb",
        "\r",
        "\n",
        " a ",
        "\\",
        '\\"',
        ",",
        "\0",
        "a\0b",
    ]
    values = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf, 2e23]
    rows = [(name, value, name) for name in names for value in values]
    schema = "first string, value double, last string"
    tables.write_table(
        create_df(spark, rows, schema), str(tmp_path), "odd", file_format
    )
    actual = to_tuples(
        tables.read_output_table(spark, str(tmp_path), "odd", schema, file_format)
    )
    assert sorted(actual, key=repr) == sorted(rows, key=repr)


def test_overwrite_preserves_previous_table_data(spark, tmp_path):
    def read_rows(path):
        return sorted(to_tuples(spark.read.parquet(str(path))))

    tables.write_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="failed on purpose"):
        failing_df = spark.range(2).selectExpr(
            "int(raise_error('failed on purpose')) AS id"
        )
        tables.write_table(failing_df, str(tmp_path), "numbers")
    assert read_rows(tmp_path / "numbers") == [(0,), (1,)]
    tables.write_table(spark.range(5, 6), str(tmp_path), "numbers")
    assert read_rows(tmp_path / "numbers") == [(5,)]
    assert [read_rows(path) for path in (tmp_path / "_replaced").iterdir()] == [
        [(0,), (1,)]
    ]


def test_growth_rates_round_trip_in_every_format(spark, data_dir):
    rates = to_tuples(run_named_sql("growth_rate", data_dir))
    expected = [
        (file_format, *row)
        for file_format in ("parquet", "csv", "json")
        for row in rates
    ]
    assert sorted(to_tuples(jobs.write_result_formats(spark, data_dir))) == sorted(
        expected
    )


def test_unknown_format_raises_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        jobs.write_result_formats(
            spark, odd_dir, str(tmp_path), file_formats=("csv", "xlsx")
        )
    assert not any(tmp_path.iterdir())


def test_dropped_cells_are_written_with_drop_reason(spark, odd_dir, tmp_path):
    ingest.cell_quality_audit(spark, odd_dir, str(tmp_path))
    expected = [
        (row_id, year, text, {None: "unparsed", 0: "zero"}.get(value, "negative"))
        for row_id, *_, year, text, value in to_tuples(
            run_named_sql("unpivot_years", odd_dir)
        )
        if text is not None and not (value or 0) > 0
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "dropped_cells")), expected)


def test_keyed_table_upserts_across_snapshots(spark, tmp_path):
    batch_store = AtomicBatchStore(spark, str(tmp_path))
    expected = {}
    table = KeyedTable(
        batch_store, ["key"], "key int, value int", changes_per_snapshot=2
    )
    for batch_id in range(6):
        updates = {0: batch_id, batch_id: batch_id, batch_id + 1: None}
        table.update(batch_id, create_df(spark, updates.items(), table.schema))
        expected |= updates
        assert_same_rows(table.current(), expected.items())
    assert [
        batch_id
        for batch_id in range(6)
        if batch_store.tables_of(batch_id) == ["snapshot"]
    ] == [0, 3]
    assert_same_rows(
        table.lookup(create_df(spark, zip([0, 2, 99]), "key int")), [(0, 5), (2, 2)]
    )
    with pytest.raises(ValueError, match="committed already"):
        table.update(5, table.current())


def test_large_keyed_table_is_read_and_compacted_with_bounded_task_size(
    spark, tmp_path, as_if_large, monkeypatch, capsys
):
    def create_range_df(start, end, value):
        return spark.range(start, end).selectExpr("int(id) AS key", f"{value} AS value")

    monkeypatch.setattr(batches, "ROWS_PER_TASK", 100, raising=False)
    batch_store = AtomicBatchStore(spark, str(tmp_path))
    table = KeyedTable(
        batch_store, ["key"], "key int, value int", changes_per_snapshot=1
    )
    table.update(0, create_range_df(0, 3000, 0))
    table.update(1, create_range_df(2000, 4000, 1))
    expected = {key: int(key >= 2000) for key in range(4000)}
    current_df = table.current()
    current_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    updates_per_task = current_df.rdd.glom().map(
        lambda partition: sum(row.value for row in partition)
    )
    assert updates_per_task.max() <= 150
    assert_same_rows(current_df, expected.items())

    table.update(2, create_range_df(0, 1, 2))
    files = (tmp_path / "snapshot" / "batch=2").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 150
    assert_same_rows(table.current(), (expected | {0: 2}).items())


def test_new_revision_store_sorts_series_before_exploding(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_commit(batch_id, dfs_by_table):
        dfs_by_table["snapshot"].explain()
        original_commit(batch_id, dfs_by_table)

    schema = (
        "country_code string, indicator_code string, country_name string, continent string, "
        "years array<int>, values array<double>"
    )
    codes = [f"C{i}" for i in range(200)]
    series = [
        (code, "GDP", None, "Asia", [2000, 2001], [2000.0, 2001.0]) for code in codes
    ]
    store = RevisionStore(spark, str(tmp_path))
    original_commit = store.merges.commit
    monkeypatch.setattr(store.merges, "commit", explain_and_commit)
    store.start(create_df(spark, series, schema))

    post_explode_plan, _, pre_explode_plan = capsys.readouterr().out.partition(
        "Generate posexplode"
    )
    assert "Sort [" not in post_explode_plan and "Sort [bucket" in pre_explode_plan
    for file in (tmp_path / "snapshot" / "batch=0").glob("*.parquet"):
        buckets = pq.read_table(file)["bucket"].to_pylist()
        assert buckets == sorted(buckets)
    assert_same_rows(
        store.cells(),
        [
            (code, "GDP", y, None, "Asia", float(y), None)
            for code in codes
            for y in (2000, 2001)
        ],
    )


def test_latest_commit_is_found_without_full_listing(spark, tmp_path, monkeypatch):
    (tmp_path / "_commits").mkdir()
    for batch_id in range(1000):
        (tmp_path / "_commits" / str(batch_id)).touch()
    calls, original_exists = [], batches.exists
    monkeypatch.setattr(
        batches, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert (
        AtomicBatchStore(spark, str(tmp_path)).next_batch() == 1000 and len(calls) < 25
    )


def test_run_is_reprocessed_when_source_arrives_or_config_changes(spark, tmp_path):
    def run_and_get_top_country(continent, *paths):
        body = json.dumps(
            golden.SETTINGS_FILE | {"data_source": "desk", "continent": continent}
        )
        rows = [
            ("csv", file_id, path, golden.CSV) for file_id, path in enumerate(paths)
        ]
        file_schema = "file_path string, body string"
        store.run(
            create_df(
                spark, [(1, "run.json", body)], f"config_id bigint, {file_schema}"
            ),
            create_df(
                spark, rows, f"source_format string, file_id bigint, {file_schema}"
            ),
        )
        return to_tuples(
            store.tables(1)["top_10"].filter("rank = 1").select("country_name")
        )

    store = ConfiguredRunStore(spark, str(tmp_path))
    assert run_and_get_top_country("Asia", "other/a.csv") == []
    assert run_and_get_top_country("Asia", "desk/a.csv") == [("Brel",)]
    assert run_and_get_top_country("Europe", "desk/a.csv") == [("Esk",)]
    assert (
        run_and_get_top_country("Europe", "desk/a.csv") == [("Esk",)]
        and store.waves.next_batch() == 3
    )


def test_run_batch_aggregates_once_and_writes_sorted_tables(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_commit(batch_id, dfs_by_table, layout):
        dfs_by_table["results"].explain()
        original_commit(batch_id, dfs_by_table, layout)

    def make_config_row(config_id, data_source, decline_years):
        settings = golden.SETTINGS_FILE | {
            "data_source": data_source,
            "decline_years": decline_years,
        }
        return config_id, "run.json", json.dumps(settings)

    header = golden.CSV.splitlines()[0]
    edge_case_csv = (
        header + "\n,,,,5,4,3,2,1,Asia,no name\nIda,,,,9,8,7,6,5,,comes twice" * 2
    )
    files = [
        ("csv", 1, "a/1.csv", golden.CSV),
        ("csv", 2, "b/1.csv", edge_case_csv),
        ("csv", 2, "b/2", None),
    ]
    configs = [
        make_config_row(1, "a", 2),
        make_config_row(2, "a", 4),
        make_config_row(3, "b", 0),
        make_config_row(4, "b", 1),
    ]
    store = ConfiguredRunStore(spark, str(tmp_path))
    file_schema = "file_path string, body string"
    original_commit = store.waves.commit
    monkeypatch.setattr(store.waves, "commit", explain_and_commit)
    store.run(
        create_df(
            spark,
            [*configs, configs[0], (5, "run.json", None)],
            f"config_id bigint, {file_schema}",
        ),
        create_df(spark, files, f"source_format string, file_id bigint, {file_schema}"),
    )

    plan = capsys.readouterr().out
    assert "collect_list" not in plan and plan.count("rangepartitioning") == 3
    for name, columns in ANALYSES.items():
        part_files = sorted(
            tmp_path.glob(f"results/batch=0/config_id=1/analysis={name}/*.parquet")
        )
        rows = [
            row
            for path in part_files
            for row in to_tuples(pq.ParquetFile(path).read(list(columns)))
        ]
        assert_same_rows(rows, golden.TABLES[name], ordered=True)
    declines_df = store.results().filter("analysis = 'decline' AND config_id > 1")
    assert_same_rows(
        declines_df.select("config_id", "country_name", "continent"),
        [(2, "Brel", "Asia"), (2, "Hox", None), (3, "Ida", None)],
    )


def test_panel_store_resumes_and_skips_loaded_files(spark, odd_dir, tmp_path):
    store = PanelStore(spark, str(tmp_path))
    files_df = inputs.read_all_delivered_files(spark, odd_dir)
    expected = brute_force.read_files(odd_dir, "csv", "json")
    loaded_count = store.load(files_df.filter(month("received_at") < 3))
    rows_before_crash = to_tuples(store.panel())
    with stopping_before_commit():
        store.load(files_df)
    assert_same_rows(store.panel(), rows_before_crash)

    assert store.load(files_df) == len(expected) - loaded_count
    assert store.load(files_df) == 0
    assert_same_rows(
        store.panel(), [row.values() for row in brute_force.build_file_panel(expected)]
    )
    assert_same_rows(
        store.rejected_files(),
        [
            (*file[:3], file.status, file.body, 1)
            for file in expected
            if file.status != "ok"
        ],
    )


def test_revision_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    store = RevisionStore(spark, str(tmp_path))
    feed_df = inputs.read_revision_feed(spark, odd_dir)
    in_first_batch = month("published_at").between(4, 7)
    store.start(inputs.base(spark, odd_dir))
    store.merge(feed_df.filter(in_first_batch))
    with stopping_before_commit():
        store.merge(feed_df)
    store.start(inputs.base(spark, odd_dir))
    store.merge(feed_df.filter(~in_first_batch))
    store.merge(feed_df.filter(in_first_batch))
    assert_same_rows(store.cells(), run_named_sql("revised_panel", odd_dir))
    null_key_rows = {
        tuple(row.values())
        for row in read_table_rows(odd_dir, "gdp_revisions")
        if None in (row["country_code"], row["indicator_code"], row["obs_year"])
    }
    assert_same_rows(store.set_aside(), null_key_rows)


def make_revision_row(revision_id, country_code, year, text):
    timestamp = datetime(2026, 1, revision_id)
    return (
        revision_id,
        "Alba",
        country_code,
        "GDP",
        "NY",
        "Asia",
        year,
        text,
        timestamp,
        timestamp,
    )


def create_revisions_df(spark, rows):
    return create_df(spark, rows, SCHEMAS[REVISIONS_TABLE])


@pytest.fixture
def started_store(spark, tmp_path):
    schema = (
        "country_code string, indicator_code string, country_name string, continent string, "
        "years array<int>, values array<double>"
    )
    store = RevisionStore(spark, str(tmp_path))
    store.start(
        create_df(
            spark, [("ALB", "NY", "Alba", "Asia", [2000, 2001], [1.0, 2.0])], schema
        )
    )
    return store


def test_merge_scans_feed_once_and_quarantines_null_keys(spark, started_store):
    def count_row():
        rows_read.add(1)
        return True

    rows_read = spark.sparkContext.accumulator(0)
    null_key_rows = [
        make_revision_row(1, None, 2000, "5"),
        make_revision_row(2, "ALB", None, None),
    ] * 2
    rows = [
        *null_key_rows,
        *[make_revision_row(3, " ALB", 2000, "7")] * 2,
        make_revision_row(4, "ALB", 2001, None),
    ]
    count_row_udf = udf(count_row, "boolean").asNondeterministic()
    feed_df = create_revisions_df(spark, rows).filter(count_row_udf())
    started_store.merge(feed_df)
    assert rows_read.value == len(rows) and feed_df.storageLevel == StorageLevel.NONE

    started_store.merge(create_revisions_df(spark, []))
    assert_same_rows(
        started_store.cells(), [("ALB", "NY", 2000, "Alba", "Asia", 7.0, 3)]
    )
    quarantined_df = started_store.merges.read("set_aside", SCHEMAS[REVISIONS_TABLE])
    assert_same_rows(quarantined_df.drop("batch"), null_key_rows)


def test_merge_skips_revision_lookup_in_base_panel(spark, started_store, monkeypatch):
    monkeypatch.setattr(
        batches, "broadcast_if_small", lambda _: pytest.fail("keys were measured")
    )
    started_store.merge(
        create_revisions_df(spark, [make_revision_row(1, "ALB", 2000, "7")])
    )
    assert_same_rows(
        started_store.cells().select("year", "value"), [(2000, 7.0), (2001, 2.0)]
    )


def test_store_without_base_panel_retains_first_merge(spark, tmp_path):
    store = RevisionStore(spark, str(tmp_path))
    store.merge(create_revisions_df(spark, [make_revision_row(2, "ALB", 2000, "7")]))
    late_df = create_revisions_df(
        spark, [make_revision_row(1, "ALB", 2000, "5")]
    ).persist(StorageLevel.MEMORY_ONLY)
    store.merge(late_df)
    assert late_df.storageLevel == StorageLevel.MEMORY_ONLY
    late_df.unpersist()
    assert_same_rows(store.cells().select("value", "revision_id"), [(7.0, 2)])


def test_configured_runs_resume_and_record_every_outcome(spark, odd_dir, tmp_path):
    store = ConfiguredRunStore(spark, str(tmp_path))
    files_df = inputs.read_all_delivered_files(spark, odd_dir)
    configs_df = read_table(spark, odd_dir, "job_configs")
    store.run(configs_df.filter("config_id = 22"), files_df)
    with stopping_before_commit():
        store.run(configs_df, files_df)
    store.run(configs_df, files_df, runs_per_wave=5)
    store.run(configs_df, files_df)

    assert store.waves.read("runs", RUNS_SCHEMA).filter("config_id = 22").count() == 1
    assert_same_rows(store.results(), jobs.configured_runs_job(spark, odd_dir))
    outcomes = dict(to_tuples(store.runs().select("data_source", "outcome")))
    assert outcomes["inbox/csv/odd/11.csv"] == "done"
    assert outcomes["inbox/csv/odd/1.csv"] == "no_accepted_file"
    assert outcomes["inbox/csv/nor"] == outcomes["inbox/csv/"] == "missing_source"
    assert store.settings_files().count() == configs_df.count()
    assert store.tables(22)["global_trend"].count() == 8

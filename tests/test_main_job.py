"""End-to-end tests of the main job on real files, from config file to output tables."""

import csv
import io
import json

import pytest

from macropanel import filesystem, run_analyses, run_job
from macropanel.cli import main
from macropanel.operators.cleaning import clean_records
from macropanel.plans import job
from macropanel.queries import catalog, jobs
from macropanel.sinks.charts import read_charts
from macropanel.sinks.report import read_report, build_report_lines
from macropanel.sinks.result_tables import read_results
from macropanel.sinks.runs import write_run
from macropanel.sources import deliveries
from macropanel.sources.files import read_csv
from tests import golden
from tests.support import assert_same_rows, create_df, create_panel_df, to_tuples


def write_config_file(folder, **given):
    path = folder / "config.json"
    path.write_text(json.dumps(golden.SETTINGS_FILE | given))
    return str(path)


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "_gdp.txt"
    path.write_text(golden.CSV)
    return str(path)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def assert_matches_golden(spark, output_dir, file_format="parquet"):
    for name, df in read_results(spark, output_dir, file_format).items():
        assert_same_rows(df, golden.TABLES[name], ordered=True)


def test_single_csv_file_produces_tables_and_report(spark, tmp_path, source, output):
    run_job(spark, write_config_file(tmp_path, data_source=source), output)
    assert_matches_golden(spark, output)
    assert to_tuples(spark.read.parquet(f"{output}/config")) == [
        ("csv", "console", source, "Asia", 2000, 2004, 2002, 2)
    ]
    lines = to_tuples(read_report(spark, output))
    assert lines[0] == ("top_10", "Brel", "$300", "1")
    assert ("growth_rate", "Brel", "▼50.00%", "2004") in lines
    assert [len(line[3]) for line in lines if line[0] == "global_trend"] == [
        29,
        24,
        25,
        28,
        30,
    ]
    assert [len(line[3]) for line in lines if line[0] == "contribution"] == [24, 14, 0]


def test_json_directory_produces_charts_and_quarantines_invalid_files(
    spark, tmp_path, output
):
    rows = [
        {key: cell or None for key, cell in row.items()}
        for row in csv.DictReader(io.StringIO(golden.CSV))
    ]
    input_dir = tmp_path / "in box"
    (input_dir / "desk=1").mkdir(parents=True)
    (input_dir / "array.json").write_text(json.dumps(rows[:3]))
    (input_dir / "envelope [2].JSON").write_text(
        json.dumps({"unit": "USD", "data": rows[3:6]})
    )
    columns = {key: [row[key] for row in rows[6:]] for key in rows[0]}
    (input_dir / "desk=1" / "columns.json").write_text(json.dumps({"data": columns}))
    # These invalid files are synthetic test data.
    (input_dir / "cut.json").write_text("[{")
    (input_dir / "empty.json").write_text("")
    (input_dir / "readme.txt").write_text("not data")

    config_path = write_config_file(
        tmp_path, input="json", output="graphics", data_source=str(input_dir)
    )
    run_job(spark, config_path, output, file_format="json")
    assert_matches_golden(spark, output, "json")
    assert ("fastest", "Asia", -31.7, "", True) in to_tuples(
        read_charts(spark, output, "json")
    )
    rejected_rows = spark.read.json(f"{output}/rejected_files").collect()
    assert {
        (row.file_path.rsplit("/")[-1], row.reason, row.body) for row in rejected_rows
    } == {
        ("cut.json", "malformed", "[{"),
        ("empty.json", "empty", ""),
    }


def test_rerun_overwrites_output(spark, tmp_path, source, output):
    run_job(
        spark,
        write_config_file(tmp_path, data_source=source),
        output,
        file_format="csv",
    )
    assert_matches_golden(spark, output, "csv")
    run_job(
        spark,
        write_config_file(tmp_path, data_source=source, continent="Mars"),
        output,
        file_format="csv",
    )
    top_10_df = spark.read.csv(f"{output}/top_10", header=True)
    assert (
        top_10_df.columns == ["rank", "country_name", "gdp_usd"] and top_10_df.isEmpty()
    )
    assert read_results(spark, output, "csv")["global_trend"].count() == 5


@pytest.mark.parametrize(
    "given, error, message",
    [
        ({"input": "xlsx"}, ValueError, "unknown_input"),
        ({"output": "slides"}, ValueError, "unknown_output"),
        ({"decline_years": -1}, ValueError, "bad_parameter"),
        ({"data_source": "nowhere.csv"}, FileNotFoundError, "nowhere.csv"),
        ({"data_source": ""}, FileNotFoundError, "No data source"),
    ],
)
def test_invalid_config_writes_no_output(
    spark, tmp_path, output, given, error, message
):
    with pytest.raises(error, match=message):
        run_job(spark, write_config_file(tmp_path, **given), output)
    assert not (tmp_path / "output").exists()


def test_rerun_removes_stale_output(spark, tmp_path, source, output):
    run_job(spark, write_config_file(tmp_path, data_source=source), output)
    new_config_path = write_config_file(
        tmp_path, data_source=source, output="graphics", continent="Europe"
    )
    run_job(spark, new_config_path, output)
    assert not (tmp_path / "output" / "report").exists()
    assert spark.read.parquet(f"{output}/config").first().continent == "Europe"
    assert read_results(spark, output)["top_10"].first().country_name == "Esk"
    assert read_charts(spark, output).first().category == "Esk"


def test_interrupted_commit_is_not_read_as_complete_run(
    spark, tmp_path, source, output
):
    def move_or_fail(session, src, dst):
        if dst == f"{output}/decline":
            raise RuntimeError("stopped for the test")
        original_move(session, src, dst)

    config_path = write_config_file(tmp_path, data_source=source)
    original_move = filesystem.move
    write_run({name: spark.range(1) for name in golden.TABLES}, output)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="for the test"
    ):
        patch.setattr(filesystem, "move", move_or_fail)
        run_job(spark, config_path, output)
    with pytest.raises(FileNotFoundError, match="No complete run"):
        read_results(spark, output)
    run_job(spark, config_path, output)
    assert_matches_golden(spark, output)


def test_missing_or_unreadable_source_preserves_previous_results(
    spark, tmp_path, source, output
):
    run_job(spark, write_config_file(tmp_path, data_source=source), output)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    config_path = write_config_file(tmp_path, data_source=str(input_dir))
    with pytest.raises(deliveries.MissingSourceError, match="inbox"):
        run_job(spark, config_path, output)
    (input_dir / "bad.csv").write_text("no,ids")
    with pytest.raises(deliveries.UnreadableSourceError, match="inbox"):
        run_job(spark, config_path, output)
    assert_matches_golden(spark, output)
    rejected_df = spark.read.parquet(f"{output}/failed_run/rejected_files")
    assert to_tuples(rejected_df.select("reason", "body")) == [
        ("missing_column", "no,ids")
    ]


def parse_csv_bodies(spark, *bodies):
    rows = [(1, "inbox/a.csv", body) for body in bodies]
    files_df = create_df(spark, rows, "file_id bigint, file_path string, body string")
    return deliveries.parse_files(files_df, "csv")


def test_missing_or_unreadable_source_fails_before_analysis(spark, output, monkeypatch):
    monkeypatch.setattr(
        job, "analyse_series", lambda *_: pytest.fail("analyses were started")
    )
    with pytest.raises(deliveries.MissingSourceError):
        job.publish_analyses(parse_csv_bodies(spark), golden.SETTINGS, output)
    with pytest.raises(deliveries.UnreadableSourceError):
        job.publish_analyses(
            parse_csv_bodies(spark, None, None), golden.SETTINGS, output
        )
    rejected_df = spark.read.parquet(f"{output}/failed_run/rejected_files")
    assert to_tuples(rejected_df) == [("csv", 1, "inbox/a.csv", "empty", None, 1)] * 2


def test_tables_and_report_reuse_analyses_with_edge_case_rows(spark, output, capsys):
    def build_and_explain_report(results):
        tables = job.presentation_tables(results)
        tables["report"].explain()
        return tables

    edge_case_rows = (
        ",,,,5,4,3,2,1,Asia,no name\nIda,IDA,GDP,NY,9,8,7,6,5,Asia,comes twice\n" * 2
    )
    parsed_df = parse_csv_bodies(spark, golden.CSV + edge_case_rows, None, "")
    output_builders = [job.result_tables, build_and_explain_report]
    job.publish_analyses(parsed_df, golden.SETTINGS, output, products=output_builders)
    plan = capsys.readouterr().out
    assert "Union" in plan and "Aggregate" not in plan

    panel_df = clean_records(deliveries.accepted_records(parsed_df)).localCheckpoint()
    expected_df = build_report_lines(run_analyses(panel_df, golden.SETTINGS)).drop(
        "section_no", "sort_key"
    )
    assert_same_rows(read_report(spark, output), expected_df, ordered=True)


def test_report_sorts_by_unrounded_mean(spark):
    panel_df = create_panel_df(
        spark, [("Alba", "Asia", 2000, 5.001), ("Esk", "Europe", 2000, 5.004)]
    )
    lines = build_report_lines(run_analyses(panel_df)).collect()
    assert [line.item for line in lines if line.analysis == "avg_continent"] == [
        "Europe",
        "Asia",
    ]


def test_exported_csv_round_trips(spark, odd_dir, output):
    exported_rows = to_tuples(jobs.export_wide_csv(spark, odd_dir, output))
    panel_df = clean_records(
        deliveries.accepted_records(read_csv(spark, f"{output}/wide_panel"))
    )
    expected = [
        (year, cell)
        for row in exported_rows
        for year, cell in enumerate(row[5:], 2000)
        if cell
    ]
    assert_same_rows(panel_df.select("year", "value"), expected)


def test_cli_commands(spark, tmp_path, source, output, odd_dir, capsys):
    config_path = write_config_file(tmp_path, data_source=source)
    assert main(["run", config_path, "--output", output]) == 0
    assert_matches_golden(spark, output)
    query_args = [
        "query",
        "global_trend",
        "--data",
        odd_dir,
        "--settings",
        config_path,
        "--output",
        output,
    ]
    assert main(query_args) == 0
    assert spark.read.parquet(f"{output}/result").count() == 5
    assert main(["list"]) == 0
    assert main(["run", str(tmp_path / "absent.json")]) == 1
    captured = capsys.readouterr()
    assert (
        all(name in captured.out for name in catalog())
        and "No settings file" in captured.err
    )

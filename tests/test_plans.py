"""Test that physical plans retain the properties the queries need to scale."""

import re

import pyarrow.parquet as pq
import pytest

from macropanel import workspace
from macropanel.plans.configured_runs import RunBatch
from macropanel.queries import catalog, inputs
from macropanel.settings import Settings
from macropanel.sources import deliveries, tables

MAX_SHUFFLES = {
    "clean_panel": 0,
    "unpivot_years": 0,
    "usd_labels": 0,
    "series_coverage": 0,
    "read_csv_files": 0,
    "read_json_files": 0,
    "resolve_job_configs": 0,
    "growth_rate": 2,
    "top_countries": 1,
    "top_latest_growth": 1,
    "latest_per_country": 1,
    "country_totals": 1,
    "annual_growth": 1,
    "compound_growth": 1,
    "rolling_growth": 1,
    "decline_streaks": 1,
    "drawdown_recovery": 1,
    "fill_gaps": 1,
    "growth_outliers": 1,
    "trend_forecast": 1,
}


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(query_name):
        catalog()[query_name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"(?m)^\(\d+\) Exchange", plan_text)) <= MAX_SHUFFLES[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize("name", ["approx_gdp_quantiles", "approx_country_counts"])
def test_sketches_are_merged_in_exactly_two_shuffles(plan, name):
    first_keys, second_keys = re.findall(
        r"Arguments: hashpartitioning\((.*)", plan(name)
    )
    assert "year" not in first_keys and "year" in second_keys
    assert "SPARK_PARTITION_ID" in plan(name)


def test_ranking_prunes_columns_pushes_down_filter_and_avoids_full_sort(plan):
    plan_text = plan("top_countries")
    assert (
        "ReadSchema: struct<country_name:string,continent:string,y2015:string>"
        in plan_text
    )
    assert "StringContains(continent,Asia)" in plan_text
    assert "TakeOrderedAndProject" in plan_text


@pytest.mark.parametrize(
    "name", ["consistent_decline", "latest_growth", "rankings_every_year"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name, costly, times",
    [
        ("clean_panel", "RLIKE", 1),
        ("annual_growth", "RLIKE", 1),
        ("consistent_decline", "RLIKE", 1),
        ("read_csv_files", "regexp_extract_all", 3),
        ("read_json_files", "from_json", 8),
    ],
)
def test_optimizer_does_not_duplicate_parsing_expressions(plan, name, costly, times):
    assert plan(name).count(costly) == times


def test_run_batch_scans_only_its_own_sources(spark, odd_dir, capsys):
    batch = RunBatch({1: Settings(data_source="desk")})
    files_df = batch.own_files(inputs.read_all_delivered_files(spark, odd_dir))
    deliveries.parse_mixed_files(files_df).explain("formatted")
    plan_text = capsys.readouterr().out
    assert (
        "StringStartsWith(file_path,desk/)" in plan_text
        and "json_files" not in plan_text
    )


def test_large_row_group_is_repartitioned_to_default_parallelism(
    spark, odd_dir, tmp_path, monkeypatch
):
    path = str(tmp_path / "files.parquet")
    pq.write_table(pq.read_table(f"{odd_dir}/csv_files.parquet"), path)
    assert tables.read_deliveries(spark, path).rdd.getNumPartitions() == 1
    monkeypatch.setattr(tables, "LARGE_TASK_BYTES", 1000)
    parallelism = spark.sparkContext.defaultParallelism
    assert tables.read_deliveries(spark, path).rdd.getNumPartitions() == parallelism


def test_scratch_path_is_under_shared_directory(spark):
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or workspace.get_shared_folder(spark)
    assert workspace.new_scratch_path(spark, "job").startswith(shared_dir)

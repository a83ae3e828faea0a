"""Tests for the eight analyses, using small panels with known results."""

import csv
import io

import pytest
from pyspark.sql.functions import col, explode, lit

from macropanel import Settings, analyse_table, run_analyses
from macropanel.operators import continents, decline, growth, rankings
from macropanel.queries import breakdowns, inputs
from macropanel.results import ANALYSES, union_tables, get_table_schema
from tests import golden
from tests.support import assert_same_rows, create_df, create_panel_df, to_tuples


def make_series_rows(name, values, continent="Asia"):
    return [(name, continent, year, value) for year, value in enumerate(values, 2000)]


def names(df):
    return [row.country_name for row in df.collect()]


@pytest.mark.parametrize("settings", [golden.SETTINGS, golden.SETTINGS_FILE])
def test_sink_receives_all_tables_in_report_order(spark, settings):
    header, *rows = csv.reader(io.StringIO(golden.CSV))
    schema = ", ".join(f"`{name}` string" for name in header)
    wide_df = create_df(spark, ([cell or None for cell in row] for row in rows), schema)

    def sink(results):
        return results.settings, {
            name: to_tuples(df) for name, df in results.tables.items()
        }

    resolved_settings, tables = analyse_table(wide_df, sink, settings)
    assert resolved_settings == golden.SETTINGS
    assert list(tables) == list(golden.TABLES)
    for name, expected in golden.TABLES.items():
        assert_same_rows(tables[name], expected, ordered=True)


def test_empty_results_preserve_schemas(spark):
    for name, df in run_analyses(create_panel_df(spark, [])).tables.items():
        assert df.dtypes == create_df(spark, [], get_table_schema(name)).dtypes
        assert df.isEmpty()


@pytest.mark.parametrize(
    "settings, empty",
    [
        (Settings(continent="asia"), {"top_10", "bottom_10", "growth_rate"}),
        (Settings(continent="Global"), set()),
        (Settings(top_n_year=1890), {"top_10", "bottom_10"}),
        (Settings(decline_years=21), {"decline"}),
        (
            Settings(start_year=2020, end_year=2000),
            {"growth_rate", "avg_continent", "global_trend", "contribution"},
        ),
    ],
)
def test_settings_produce_expected_empty_tables(spark, settings, empty):
    declining_values = range(30, 9, -1)
    panel_df = create_panel_df(
        spark,
        make_series_rows("Alba", declining_values)
        + make_series_rows("World", declining_values, "Global"),
    )
    tables = run_analyses(panel_df, settings).tables
    assert {name for name in ANALYSES if tables[name].isEmpty()} == empty


def test_ranking_ties_at_cutoff_are_broken_by_name(spark):
    panel_df = create_panel_df(
        spark, [(name, "Asia", 2000, 5) for name in "LKJIHGFEDCBA"]
    )
    for ranking_fn in (rankings.top_countries, rankings.bottom_countries):
        assert names(ranking_fn(panel_df, "Asia", 2000)) == list("ABCDEFGHIJ")


def test_duplicate_year_is_summed_in_rankings_but_a_separate_period_in_growth(spark):
    panel_df = create_panel_df(
        spark, [("Alba", "Asia", 2000, 10), ("Alba", "Asia", 2000, 20)]
    )
    assert to_tuples(rankings.top_countries(panel_df, "Asia", 2000)) == [
        (1, "Alba", 30)
    ]
    assert to_tuples(growth.growth_rate(panel_df, "Asia", 2000, 2000)) == [
        (1, "Alba", 2000, 20, 100)
    ]


def test_top_latest_growth_ranks_by_signed_rate(spark):
    growing_rows = [
        row for name in "BCDEFGHIJKLMNOP" for row in make_series_rows(name, [100, 101])
    ]
    latest_df = growth.latest_growth(
        create_panel_df(spark, make_series_rows("A", [100, 10]) + growing_rows),
        "Asia",
        2000,
        2001,
    )
    assert to_tuples(latest_df)[-1] == ("A", 2001, 10, -90, "▼", 90)
    assert names(growth.top_latest_growth(latest_df)) == list("BCDEFGHIJKLMNOP")


def test_fastest_continent_has_one_winner_when_negative_growth_ties(spark):
    panel_df = create_panel_df(
        spark,
        make_series_rows("A", [10, 5], "Europe")
        + make_series_rows(None, [8, 4], "Africa"),
    )
    result_df = continents.fastest_continent(panel_df, 2000, 2001).select(
        "continent", "winner"
    )
    assert to_tuples(result_df) == [("Africa", "*** FASTEST ***"), ("Europe", "")]


def test_decline_considers_only_trailing_periods(spark):
    cases = {
        "a": [3, 2, 1],
        "b": [1, 3, 2, 1],
        "c": [2, 1],
        "d": [3, 2, 2],
        None: [3, 2, 1],
    }
    panel_df = create_panel_df(
        spark, [row for case in cases.items() for row in make_series_rows(*case)]
    )
    assert names(decline.consistent_decline(panel_df, 2)) == ["a", "b"]
    assert names(decline.consistent_decline(panel_df, 0)) == ["a", "b", "c", "d"]
    with pytest.raises(ValueError, match="negative"):
        decline.consistent_decline(panel_df, -1)


def test_decline_reports_last_non_null_continent(spark):
    rows = [
        ("A", "Asia", 1980, 1),
        ("A", "Europe", 1990, 1),
        *make_series_rows("A", range(9, 0, -1), None),
    ]
    result_df = decline.consistent_decline(create_panel_df(spark, rows), 2)
    assert to_tuples(result_df) == [("A", "Europe", 2008, 1, 2)]


def test_decline_supports_more_than_1000_periods(spark):
    rows = [
        ("A", "Asia", 2000 + period // 400, 5000 - period) for period in range(1201)
    ]
    panel_df = create_panel_df(spark, rows + [("B", *row[1:]) for row in rows[1:]])
    assert to_tuples(decline.consistent_decline(panel_df, 1200)) == [
        ("A", "Asia", 2003, 3800, 1200)
    ]
    assert_same_rows(
        decline.compute_decline_flags(panel_df, 1200),
        [("A", 1201, 1200, True), ("B", 1200, 1199, False)],
    )


def test_decline_filters_countries_by_trailing_decline_count(spark, odd_dir):
    panel_df = inputs.panel(spark, odd_dir)
    decline_counts = dict(
        to_tuples(
            decline.compute_decline_flags(panel_df, 0).select(
                "country_name", "trailing_declines"
            )
        )
    )
    for min_declines in (0, 1, 2, 9):
        expected = {
            name for name, count in decline_counts.items() if count >= min_declines
        }
        assert (
            set(names(decline.consistent_decline(panel_df, min_declines))) == expected
        )


def test_grouped_analysis_supports_per_group_parameters(spark):
    panel_df = create_panel_df(
        spark, make_series_rows("A", [1, 2]) + make_series_rows("B", [3, 1])
    )
    grouped_df = panel_df.withColumn("desk", explode(lit([0, 1])))
    result_df = rankings.top_countries(
        grouped_df, "Asia", col("desk") + 2000, 1, by=["desk"]
    )
    assert to_tuples(result_df) == [(0, 1, "B", 3), (1, 1, "A", 2)]


def test_analyses_by_indicator_match_separate_runs(spark, odd_dir):
    wide_df = inputs.read_wide_table(spark, odd_dir)

    def analyse_indicator(code):
        indicator_df = wide_df.filter(col("indicator_code") == code)
        return analyse_table(
            indicator_df, lambda results: to_tuples(union_tables(results.tables))
        )

    expected = [
        (code, *row) for code in ("NY", "NY ", "") for row in analyse_indicator(code)
    ]
    assert_same_rows(breakdowns.analyses_by_indicator(spark, odd_dir), expected)

"""Tests for cleaning a user-supplied wide table."""

import math

import pytest

from macropanel.columns import ID_COLUMNS
from macropanel.operators import cleaning, totals
from macropanel.queries import inputs
from tests.support import assert_same_rows, create_df, to_tuples

ID_VALUES = ("Alba", "ALB", "GDP", "NY", "Asia")
ID_SCHEMA = (
    "`Country Name` string, `Country Code` string, `Indicator Name` string, "
    "`Indicator Code` string, `Continent` string"
)


def figures(wide_df, years=None):
    return to_tuples(cleaning.clean(wide_df, years).select("year", "value"))


def test_headers_are_trimmed_and_extra_columns_ignored(spark):
    schema = f"{ID_SCHEMA}, `\t2000 ` string, `2000` string, `2020 est.` string, y2001 string"
    wide_df = create_df(
        spark,
        [(*ID_VALUES, "1", "2", "3", "4")],
        schema.replace("`Continent", "` Continent"),
    )
    assert figures(wide_df) == [(2000, 1.0)]


def test_extra_columns_differing_only_by_case_are_ignored(spark):
    schema = f"{ID_SCHEMA}, `2000` string, CONTINENT string, ROW_ID string"
    panel_df = cleaning.clean(
        create_df(spark, [(*ID_VALUES, "1", "Mars", "first")], schema)
    )
    assert to_tuples(panel_df) == [(0, *ID_VALUES, 2000, 1.0)]


def test_row_id_accepts_only_integral_types(spark):
    wide_df = create_df(
        spark,
        [(*ID_VALUES, 1, 9), (*ID_VALUES, 2, 4)],
        f"{ID_SCHEMA}, `2000` int, row_id int",
    )
    for id_type in ("tinyint", "decimal(18,0)"):
        panel_df = cleaning.clean(
            wide_df.withColumn("row_id", wide_df.row_id.cast(id_type))
        )
        assert to_tuples(panel_df.select("row_id", "value")) == [(9, 1.0), (4, 2.0)]
    for id_type in ("string", "double", "decimal(18,2)"):
        with pytest.raises(ValueError, match="whole number"):
            cleaning.clean(wide_df.withColumn("row_id", wide_df.row_id.cast(id_type)))


def test_handles_mixed_type_year_columns(spark):
    schema = f"{ID_SCHEMA}, `2000` double, `2001` string, `2002` bigint, `2003` double"
    wide_df = create_df(spark, [(*ID_VALUES, 0.1 + 0.2, "1e3", 7, math.nan)], schema)
    assert figures(wide_df) == [(2000, 0.1 + 0.2), (2001, 1000.0), (2002, 7.0)]
    assert figures(wide_df, years=[2002, 1900]) == [(2002, 7.0)]


def test_trims_id_columns_except_indicator_name_and_code(spark):
    wide_df = create_df(
        spark, [("\tA ", " ", " GDP", "NY ", None, "5")], f"{ID_SCHEMA}, `2000` string"
    )
    assert to_tuples(cleaning.clean(wide_df).select(*ID_COLUMNS)) == [
        ("A", "", " GDP", "NY ", None)
    ]


def test_table_without_year_columns_returns_empty_panel(spark):
    panel_df = cleaning.clean(create_df(spark, [ID_VALUES], ID_SCHEMA))
    assert panel_df.columns == ["row_id", *ID_COLUMNS, "year", "value"]
    assert panel_df.isEmpty()


def test_missing_id_column_raises_error_with_column_name(spark, odd_dir):
    with pytest.raises(ValueError, match="Indicator Code"):
        cleaning.clean(create_df(spark, [ID_VALUES], ID_SCHEMA).drop("Indicator Code"))
    with pytest.raises(ValueError, match="country_code"):
        cleaning.clean(inputs.read_wide_table(spark, odd_dir).drop("country_code"))


def test_generated_row_ids_preserve_input_order(spark):
    wide_df = create_df(
        spark,
        [(*ID_VALUES, value) for value in range(1, 30)],
        f"{ID_SCHEMA}, `2000` int",
    )
    sorted_rows = cleaning.clean(wide_df).orderBy("row_id").collect()
    assert [row.value for row in sorted_rows] == [*range(1, 30)]


def test_drop_invalid_removes_nan(spark):
    values_df = create_df(
        spark, zip([None, math.nan, 0.0, -1.0, 2.0, math.inf]), "value double"
    )
    assert to_tuples(cleaning.drop_invalid(values_df)) == [(2.0,), (math.inf,)]


def test_totals_match_when_aggregated_before_or_after_unpivot(spark, data_dir):
    wide_df = inputs.read_wide_table(spark, data_dir)
    assert_same_rows(
        totals.wide_country_totals(wide_df),
        totals.country_totals(cleaning.clean(wide_df)),
    )


def test_duplicate_year_headers_use_first_column(spark):
    wide_df = create_df(
        spark, [(*ID_VALUES, "1", "2")], f"{ID_SCHEMA}, `2000` string, `02000` string"
    )
    assert to_tuples(totals.wide_country_totals(wide_df)) == [("Alba", 2000, 1.0, 1)]

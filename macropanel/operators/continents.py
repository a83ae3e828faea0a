"""Continent-level averages, trends, growth and shares.

Every function aggregates first, so even a skewed continent with a third of all rows shuffles only
one row per task. Subsequent windows process only one row per continent or year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    row_number,
    struct,
    when,
)

from macropanel.columns import AGGREGATE_LABEL
from macropanel.functions.labels import (
    WINNER_LABEL,
    build_share_bar,
    format_share_label,
    build_trend_bar,
    usd_label,
)
from macropanel.functions.numbers import round2, span_pct_change
from macropanel.operators.filters import (
    exclude_aggregates,
    filter_years,
    drop_null_keys,
)
from macropanel.operators.joins import lookup_join


def _filter_valid_continents(panel: DataFrame) -> DataFrame:
    return drop_null_keys(exclude_aggregates(panel), "continent")


def _sum_endpoint_years(
    panel: DataFrame,
    keys: Sequence[str],
    start_year: int | Column,
    end_year: int | Column,
) -> DataFrame:
    """Compute ``gdp_start`` and ``gdp_end`` per key in one scan; null if the year has no rows."""
    is_start_year = col("year") == start_year
    is_end_year = col("year") == end_year
    return (
        _filter_valid_continents(panel)
        .filter(is_start_year | is_end_year)
        .groupBy(*keys)
        .agg(
            F.sum(when(is_start_year, col("value"))).alias("gdp_start"),
            F.sum(when(is_end_year, col("value"))).alias("gdp_end"),
        )
    )


def _rounded_growth_rate() -> Column:
    return round2(span_pct_change(col("gdp_start"), col("gdp_end"))).alias(
        "growth_rate_pct"
    )


def _is_fastest(by: Sequence[str]) -> Column:
    growth_window = Window.partitionBy(*by).orderBy(
        desc("growth_rate_pct"), "continent"
    )
    return row_number().over(growth_window) == 1


def avg_by_continent(
    panel: DataFrame,
    start_year: int | Column,
    end_year: int | Column,
    *,
    by: Sequence[str] = (),
    count_column: str | None = None,
) -> DataFrame:
    """Compute the mean value per continent over a year range, sorted in descending order.

    Aggregate rows are treated as a separate continent. For a pre-aggregated panel, ``count_column``
    names the column with the number of observations in each row.
    """
    observation_count = F.sum(count_column) if count_column else count("*")
    return (
        drop_null_keys(filter_years(panel, start_year, end_year), "continent")
        .groupBy(*by, "continent")
        .agg((F.sum("value") / observation_count).alias("mean"))
        .orderBy(*by, desc("mean"), "continent")
        .select(*by, "continent", round2(col("mean")).alias("avg_gdp_usd"))
    )


def global_trend(
    panel: DataFrame,
    start_year: int | Column,
    end_year: int | Column,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum GDP per year in a range, excluding aggregate rows but including rows with null keys."""
    return (
        filter_years(exclude_aggregates(panel), start_year, end_year)
        .groupBy(*by, "year")
        .agg(F.sum("value").alias("total_gdp_usd"))
        .orderBy(*by, "year")
    )


def compute_endpoint_totals(
    panel: DataFrame,
    start_year: int | Column,
    end_year: int | Column,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the start and end year totals for each continent with rows in both years."""
    totals_df = _sum_endpoint_years(panel, [*by, "continent"], start_year, end_year)
    return drop_null_keys(totals_df, "gdp_start", "gdp_end")


def mark_fastest_continent(
    growth_df: DataFrame, *, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``winner`` column labelling the single continent with the highest ``growth_rate_pct``."""
    return growth_df.withColumn(
        "winner", when(_is_fastest(by), WINNER_LABEL).otherwise("")
    )


def fastest_continent(
    panel: DataFrame,
    start_year: int | Column,
    end_year: int | Column,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank continents by total growth between two years and label the fastest.

    The two totals may cover different countries. A winner is labelled even if all growth is negative.
    """
    growth_df = compute_endpoint_totals(panel, start_year, end_year, by=by).select(
        *by,
        "continent",
        round2(col("gdp_start")).alias("gdp_start"),
        round2(col("gdp_end")).alias("gdp_end"),
        _rounded_growth_rate(),
    )
    return mark_fastest_continent(growth_df, by=by).orderBy(
        *by, desc("growth_rate_pct"), "continent"
    )


def continent_contribution(
    panel: DataFrame,
    start_year: int | Column,
    end_year: int | Column,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each continent's total over a year range and its rounded share of the grand total."""
    total = col("total")
    share = total / F.sum(total).over(Window.partitionBy(*by)) * 100
    return (
        filter_years(_filter_valid_continents(panel), start_year, end_year)
        .groupBy(*by, "continent")
        .agg(F.sum("value").alias("total"))
        .select(
            *by,
            "continent",
            round2(total).alias("total_gdp_usd"),
            round2(share).alias("contribution_pct"),
        )
        .orderBy(*by, desc("contribution_pct"), "continent")
    )


def add_trend_bars(trend_df: DataFrame) -> DataFrame:
    """Add dollar labels and text bars to the result of ``global_trend``."""
    total = col("total_gdp_usd")
    bar_columns = build_trend_bar(total, F.max(total).over(Window.partitionBy()))
    return trend_df.withColumns({"usd_label": usd_label(total), **bar_columns}).orderBy(
        "year"
    )


def add_share_bars(contribution_df: DataFrame) -> DataFrame:
    """Build text bars and pie chart labels from the result of ``continent_contribution``."""
    share = col("contribution_pct")
    label = format_share_label(share, F.sum(share).over(Window.partitionBy()))
    return (
        contribution_df.select("continent", share)
        .withColumns({**build_share_bar(share), "pie_label": label})
        .orderBy(share.desc(), "continent")
    )


def trend_reconciliation(panel: DataFrame) -> DataFrame:
    """Break down each year's total by exclusion category to reconcile the analyses.

    The trend excludes aggregate rows, the shares also exclude null continents, and the rankings
    also exclude null country names.
    """
    category = (
        when(col("continent") == AGGREGATE_LABEL, "bloc_usd")
        .when(col("continent").isNull(), "no_continent_usd")
        .when(col("country_name").isNull(), "no_name_usd")
        .otherwise("ranked_usd")
    )
    sum_exprs = (
        F.sum(when(category == name, col("value")).otherwise(0.0)).alias(name)
        for name in ("bloc_usd", "no_continent_usd", "no_name_usd", "ranked_usd")
    )
    return panel.groupBy("year").agg(*sum_exprs, F.sum("value").alias("all_usd"))


def continent_share_by_year(panel: DataFrame) -> DataFrame:
    """Compute each continent's share of the yearly total and its year-over-year change."""
    total = col("total_gdp_usd")
    prev_year_window = (
        Window.partitionBy("continent").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _filter_valid_continents(panel)
        .groupBy("continent", "year")
        .agg(F.sum("value").alias("total_gdp_usd"))
        .withColumn(
            "share_pct", total / F.sum(total).over(Window.partitionBy("year")) * 100
        )
        .withColumn(
            "share_change_pts",
            col("share_pct") - F.max("share_pct").over(prev_year_window),
        )
    )


def country_endpoint_totals(
    panel: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Compute the start and end year totals per continent and country, with 0 for missing years.

    Null country names form a single group per continent.
    """
    totals_df = _sum_endpoint_years(
        panel, ["continent", "country_name"], start_year, end_year
    )
    return totals_df.fillna(0.0, ["gdp_start", "gdp_end"])


def country_growth_contribution(
    panel: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Decompose each continent's growth between two years into percentage points per country."""
    baseline_df = compute_endpoint_totals(panel, start_year, end_year).select(
        "continent", col("gdp_start").alias("continent_start")
    )
    contribution_pts = (
        (col("gdp_end") - col("gdp_start")) / col("continent_start") * 100
    )
    return (
        lookup_join(
            country_endpoint_totals(panel, start_year, end_year),
            baseline_df,
            ["continent"],
        )
        .withColumn("contribution_pts", contribution_pts)
        .drop("continent_start")
    )


def like_for_like_growth(panel: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Compute continent growth using only the countries that report in both years.

    Unlike ``fastest_continent``, this does not count changes in coverage as growth.
    """
    named_df = drop_null_keys(panel, "country_name")
    gdp_start = col("gdp_start")
    gdp_end = col("gdp_end")
    has_both_years = gdp_start.isNotNull() & gdp_end.isNotNull()
    return (
        _sum_endpoint_years(
            named_df, ["continent", "country_name"], start_year, end_year
        )
        .groupBy("continent")
        .agg(
            count_if(has_both_years).alias("countries_both"),
            count_if(gdp_start.isNull()).alias("countries_entered"),
            count_if(gdp_end.isNull()).alias("countries_left"),
            F.sum(when(has_both_years, gdp_start)).alias("gdp_start"),
            F.sum(when(has_both_years, gdp_end)).alias("gdp_end"),
        )
        .select("*", _rounded_growth_rate())
    )


def fastest_continent_all_ranges(panel: DataFrame) -> DataFrame:
    """Compute continent growth and flag the fastest continent for every year range.

    Ranges are generated from the yearly totals, so their count depends only on the number of years.
    """
    year_window = Window.partitionBy("continent").orderBy("start_year")
    later_totals = collect_list(struct("start_year", "gdp_start")).over(
        year_window.rowsBetween(1, Window.unboundedFollowing)
    )
    return (
        _filter_valid_continents(panel)
        .groupBy("continent", col("year").alias("start_year"))
        .agg(F.sum("value").alias("gdp_start"))
        .withColumn("later", later_totals)
        .select("*", inline("later").alias("end_year", "gdp_end"))
        .select("start_year", "end_year", "continent", _rounded_growth_rate())
        .withColumn("is_fastest", _is_fastest(["start_year", "end_year"]))
    )

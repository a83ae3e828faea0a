"""Queries that extend the standard analyses to all years and break down their results."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators import continents, distribution, rankings
from macropanel.operators.cleaning import get_year_columns
from macropanel.operators.totals import wide_country_totals
from macropanel.plans.analyses import analyse_by_indicator
from macropanel.queries import inputs
from macropanel.settings import DEFAULTS, Settings


def analyses_by_indicator(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the eight analyses per indicator to avoid aggregating incomparable values."""
    return analyse_by_indicator(inputs.read_wide_table(spark, data_dir), settings)


def trend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each yearly total into the amounts excluded by the trend, shares and rankings."""
    return continents.trend_reconciliation(inputs.panel(spark, data_dir))


def rankings_every_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten countries per continent and year."""
    return rankings.rankings_every_year(
        inputs.read_continent_country_totals(spark, data_dir)
    )


def rank_movers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each country's overall rank in the start and end years, and the rank change."""
    totals = inputs.read_country_totals(spark, data_dir, settings.end_years)
    return rankings.rank_movers(totals, *settings.end_years)


def continent_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each continent's share of total GDP from year to year."""
    return continents.continent_share_by_year(inputs.panel(spark, data_dir))


def country_growth_contribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each country's percentage-point contribution to continent growth over the range."""
    panel = inputs.panel(spark, data_dir, settings.end_years)
    return continents.country_growth_contribution(panel, *settings.end_years)


def gdp_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals, averages and country counts by continent and decade, with all subtotals."""
    return distribution.gdp_rollup(inputs.panel(spark, data_dir))


def fastest_continent_all_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute continent growth and the fastest-growing continent for every possible year range."""
    return continents.fastest_continent_all_ranges(inputs.panel(spark, data_dir))


def like_for_like_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute continent growth using only countries with data in both the start and end years."""
    panel = inputs.panel(spark, data_dir, settings.end_years)
    return continents.like_for_like_growth(panel, *settings.end_years)


def gdp_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure GDP concentration across countries per continent and year."""
    return distribution.gdp_concentration(
        inputs.read_continent_country_totals(spark, data_dir)
    )


def size_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between the million, billion and trillion GDP classes per full decade."""
    wide_df = inputs.read_wide_table(spark, data_dir)
    decades = {year for year in get_year_columns(wide_df).values() if year % 10 == 0}
    start_years = [year for year in sorted(decades) if year + 10 in decades]
    return distribution.size_class_transitions(
        wide_country_totals(wide_df, decades), start_years
    )


def approx_gdp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate GDP percentiles per continent and year."""
    return distribution.approx_gdp_quantiles(inputs.read_wide_table(spark, data_dir))


def approx_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate counts of reporting countries per continent and year, with subtotals."""
    return distribution.approx_country_counts(inputs.read_wide_table(spark, data_dir))

"""Queries for the eight standard analyses, their intermediate results and their report columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macropanel.functions.labels import usd_label
from macropanel.functions.numbers import round2
from macropanel.operators import continents, decline, growth, rankings
from macropanel.operators.cleaning import clean_records
from macropanel.operators.filters import filter_continent_year
from macropanel.operators.ordering import with_hot_key_blocks, with_source_block
from macropanel.operators.series import clean_series, trim_series_to_tails
from macropanel.queries import inputs
from macropanel.settings import DEFAULTS, Settings


def top_countries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the continent's ten largest economies in the ranking year."""
    panel = inputs.panel(spark, data_dir, [settings.top_n_year], settings.continent)
    return rankings.top_countries(panel, settings.continent, settings.top_n_year)


def bottom_countries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the continent's ten smallest economies in the ranking year."""
    panel = inputs.panel(spark, data_dir, [settings.top_n_year], settings.continent)
    return rankings.bottom_countries(panel, settings.continent, settings.top_n_year)


def growth_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the percent change between consecutive observations per country in the continent."""
    records = inputs.records(spark, data_dir, settings.years, settings.continent)
    panel = clean_records(with_hot_key_blocks(records))
    return growth.growth_rate(panel, settings.continent, *settings.end_years)


def avg_by_continent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each continent's average GDP over the year range."""
    panel = inputs.panel(spark, data_dir, settings.years)
    return continents.avg_by_continent(panel, *settings.end_years)


def global_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total GDP for each year in the range, without double-counting blocs."""
    panel = inputs.panel(spark, data_dir, settings.years)
    return continents.global_trend(panel, *settings.end_years)


def endpoint_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unrounded start-year and end-year totals for each continent with data in both."""
    panel = inputs.panel(spark, data_dir, settings.end_years)
    return continents.compute_endpoint_totals(panel, *settings.end_years)


def fastest_continent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each continent's growth from the start year to the end year, flagging the fastest."""
    panel = inputs.panel(spark, data_dir, settings.end_years)
    return continents.fastest_continent(panel, *settings.end_years)


def consistent_decline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the countries whose GDP declined in each of their last ``decline_years`` periods."""
    series_tails = trim_series_to_tails(inputs.read_series(spark, data_dir))
    return decline.consistent_decline(series_tails, settings.decline_years)


def continent_contribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each continent's share of total GDP over the year range."""
    panel = inputs.panel(spark, data_dir, settings.years)
    return continents.continent_contribution(panel, *settings.end_years)


def latest_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each country's latest growth rate and its direction, as listed in the report."""
    panel = inputs.panel(spark, data_dir, settings.years, settings.continent)
    return growth.latest_growth(panel, settings.continent, *settings.end_years)


def top_latest_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top fifteen countries by latest growth rate, as shown in the chart."""
    return growth.top_latest_growth(latest_growth(spark, data_dir, settings))


def panel_slice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned observations for the configured continent and year range."""
    panel = inputs.panel(spark, data_dir, settings.years, settings.continent)
    return filter_continent_year(panel, settings.continent)


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one GDP total per country and year, excluding bloc rows."""
    return inputs.read_country_totals(spark, data_dir)


def latest_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of every column for each country."""
    series_tails = trim_series_to_tails(inputs.read_series(spark, data_dir))
    return growth.latest_per_country(series_tails.drop("observations"))


def decline_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each country's decline flag and its number of consecutive trailing declines."""
    series_tails = trim_series_to_tails(
        clean_series(with_source_block(inputs.records(spark, data_dir)))
    )
    return decline.compute_decline_flags(
        series_tails, settings.decline_years, count_column="observations"
    )


def declining_country_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full history of the countries in consistent decline."""
    records = inputs.records(spark, data_dir)
    return decline.declining_country_history(records, settings.decline_years)


def usd_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's value rounded to two decimals and its compact USD label."""
    value = col("value")
    return inputs.panel(spark, data_dir).select(
        "row_id",
        "year",
        round2(value).alias("rounded_value"),
        usd_label(value).alias("usd_label"),
    )


def trend_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the yearly trend with USD labels and text bars scaled to the largest yearly total."""
    return continents.add_trend_bars(global_trend(spark, data_dir, settings))


def share_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each continent's GDP share with its text bar and pie chart label."""
    return continents.add_share_bars(continent_contribution(spark, data_dir, settings))

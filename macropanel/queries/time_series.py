"""Time series queries over each country's yearly totals."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators import time_series
from macropanel.queries import inputs
from macropanel.settings import DEFAULTS, Settings


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's year-on-year growth, between consecutive years only."""
    return time_series.annual_growth(inputs.read_country_totals(spark, data_dir))


def compound_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each country's compound annual growth rate (CAGR) within the year range."""
    totals = inputs.read_country_totals(spark, data_dir, settings.years)
    return time_series.compound_growth(totals, *settings.end_years)


def rolling_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-year moving average and volatility of each country's growth."""
    return time_series.rolling_growth(inputs.read_country_totals(spark, data_dir))


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every recession in each country's history, with its duration and depth."""
    return time_series.decline_streaks(inputs.read_country_totals(spark, data_dir))


def drawdown_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's maximum drawdown and when it recovered."""
    return time_series.drawdown_recovery(inputs.read_country_totals(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the missing years within each country's series."""
    return time_series.fill_gaps(inputs.read_country_totals(spark, data_dir))


def growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the growth rates that are outliers relative to their country's history."""
    return time_series.growth_outliers(inputs.read_country_totals(spark, data_dir))


def growth_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation and sensitivity of each country's growth to the common cycle."""
    return time_series.growth_comovement(inputs.read_country_totals(spark, data_dir))

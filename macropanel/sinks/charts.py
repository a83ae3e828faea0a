"""Data points and labels for the eight charts, one table per chart, usable by any plotting tool."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macropanel.functions.labels import usd_label
from macropanel.operators.continents import add_share_bars
from macropanel.operators.growth import top_latest_growth
from macropanel.results import ANALYSES, Results
from macropanel.sinks.runs import require_complete_run, write_run
from macropanel.sinks.tables import read_output_table

CHART_SCHEMA = (
    "analysis string, category string, amount double, label string, is_falling boolean"
)


def build_chart_series(results: Results) -> dict[str, DataFrame]:
    """Build one DataFrame per analysis, with one row per data point in plotting order."""
    source_tables = {
        **results.tables,
        "growth_rate": top_latest_growth(results.latest_growth),
        "contribution": add_share_bars(results.tables["contribution"]),
    }
    amount = col("amount")
    amount_label = usd_label(amount)
    no_label = lit(None).cast("string")
    chart_specs = {
        "top_10": ("country_name", "gdp_usd", amount_label),
        "bottom_10": ("country_name", "gdp_usd", amount_label),
        "growth_rate": ("country_name", "growth_rate_pct", no_label),
        "avg_continent": ("continent", "avg_gdp_usd", amount_label),
        "global_trend": ("year", "total_gdp_usd", no_label),
        "fastest": ("continent", "growth_rate_pct", col("winner")),
        "decline": ("country_name", "last_gdp_usd", amount_label),
        "contribution": ("continent", "contribution_pct", col("pie_label")),
    }

    def build_series(analysis: str) -> DataFrame:
        category_column, amount_column, label = chart_specs[analysis]
        return (
            source_tables[analysis]
            .withColumnRenamed(amount_column, "amount")
            .select(
                lit(analysis).alias("analysis"),
                col(category_column).cast("string").alias("category"),
                amount,
                label.alias("label"),
                (amount < 0).alias("is_falling"),
            )
        )

    return {analysis: build_series(analysis) for analysis in ANALYSES}


def chart_tables(results: Results) -> dict[str, DataFrame]:
    """Return the chart tables and the run config, keyed by output table name."""
    charts = {f"charts/{name}": df for name, df in build_chart_series(results).items()}
    return {**charts, "config": results.config}


def write_charts(results: Results, folder: str, file_format: str = "parquet") -> None:
    """Overwrite the run in ``folder`` with the tables from ``chart_tables``."""
    write_run(chart_tables(results), folder, file_format)


def read_charts(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the data points of all charts into a single DataFrame."""
    require_complete_run(spark, folder)
    charts = (
        read_output_table(spark, folder, f"charts/{name}", CHART_SCHEMA, file_format)
        for name in ANALYSES
    )
    return reduce(DataFrame.union, charts)

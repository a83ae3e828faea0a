"""The text report as a table with one row per line, formatted with USD labels, arrows and bars.

Two sections have one line per country, so the report is written to storage rather than printed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id

from macropanel.functions.labels import percent_label, build_share_bar, usd_label
from macropanel.operators.continents import add_trend_bars
from macropanel.results import ANALYSES, Results
from macropanel.sinks.runs import require_complete_run, write_run
from macropanel.sinks.tables import read_output_table

LINE_SCHEMA = "analysis string, item string, figure string, detail string"
REPORT_SCHEMA = f"{LINE_SCHEMA}, section_no int, sort_key double"
REPORT_ORDER = ("section_no", "sort_key", "item")


def build_report_lines(results: Results) -> DataFrame:
    """Build one row per line of the eight report sections, sorted by ``REPORT_ORDER``."""
    source_tables = {
        **results.tables,
        "growth_rate": results.latest_growth,
        "global_trend": add_trend_bars(results.tables["global_trend"]),
    }
    country, continent, year, rank = map(
        col, ("country_name", "continent", "year", "rank")
    )
    rate, avg_gdp, share = map(
        col, ("growth_rate_pct", "avg_gdp_usd", "contribution_pct")
    )
    growth_label = concat("direction", percent_label(col("abs_growth_pct")))
    ranking_spec = (country, usd_label(col("gdp_usd")), rank, rank)
    # Preserve the input order: the averages were sorted before rounding, which can introduce ties.
    input_order = monotonically_increasing_id()
    section_specs = {
        "top_10": ranking_spec,
        "bottom_10": ranking_spec,
        "growth_rate": (country, growth_label, year, -rate),
        "avg_continent": (continent, usd_label(avg_gdp), lit(None), input_order),
        "global_trend": (year, col("usd_label"), col("bar"), year),
        "fastest": (continent, percent_label(rate), col("winner"), -rate),
        "decline": (country, usd_label(col("last_gdp_usd")), continent, lit(0)),
        "contribution": (
            continent,
            percent_label(share),
            build_share_bar(share)["bar"],
            -share,
        ),
    }

    def build_section(section_no: int, analysis: str) -> DataFrame:
        item, figure, detail, sort_key = section_specs[analysis]
        return source_tables[analysis].select(
            lit(analysis).alias("analysis"),
            item.cast("string").alias("item"),
            figure.alias("figure"),
            detail.cast("string").alias("detail"),
            lit(section_no).alias("section_no"),
            sort_key.cast("double").alias("sort_key"),
        )

    sections = (build_section(*entry) for entry in enumerate(ANALYSES, 1))
    return reduce(DataFrame.union, sections).orderBy(*REPORT_ORDER)


def report_tables(results: Results) -> dict[str, DataFrame]:
    """Return the report and the run config, keyed by output table name."""
    return {"report": build_report_lines(results), "config": results.config}


def write_report(results: Results, folder: str, file_format: str = "parquet") -> None:
    """Overwrite the run in ``folder`` with ``report_tables``, writing the lines in report order."""
    write_run(report_tables(results), folder, file_format)


def read_report(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the report lines in order, as ``analysis``, ``item``, ``figure`` and ``detail``."""
    require_complete_run(spark, folder)
    lines = read_output_table(spark, folder, "report", REPORT_SCHEMA, file_format)
    return lines.orderBy(*REPORT_ORDER).drop("section_no", "sort_key")

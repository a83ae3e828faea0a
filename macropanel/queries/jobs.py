"""Batch jobs that write tables. Each reads its output back from disk and returns it."""

import json
import warnings
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from macropanel.filesystem import exists, publish, write_text
from macropanel.operators.totals import clean_wide
from macropanel.plans.analyses import analyse_table
from macropanel.plans.configured_runs import ConfiguredRunStore
from macropanel.plans.job import OutputBuilder, presentation_tables, run_job
from macropanel.plans.panel_store import PanelStore
from macropanel.queries import analyses, inputs
from macropanel.results import STACKED_SCHEMA, union_tables
from macropanel.settings import DEFAULTS, Settings
from macropanel.sinks import tables
from macropanel.sinks.charts import CHART_SCHEMA, read_charts
from macropanel.sinks.report import LINE_SCHEMA, read_report
from macropanel.sinks.result_tables import read_results, result_tables, write_results
from macropanel.sources.deliveries import MissingSourceError, UnreadableSourceError
from macropanel.sources.settings_files import to_settings_dict
from macropanel.sources.tables import (
    DELIVERY_TABLES,
    SETTINGS_TABLE,
    read_table,
    create_small_df,
    table_path,
)
from macropanel.workspace import checkpoint, new_scratch_path, run_concurrently


def _run_on_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings,
    product: OutputBuilder,
) -> bool:
    """Run the main job on the delivered files, and return whether any of them were readable.

    If none are, the job publishes nothing and the queries below return empty DataFrames. The
    settings file is kept in the output directory.
    """
    source_path = table_path(data_dir, DELIVERY_TABLES[settings.input_format])
    if not exists(spark, source_path):
        raise MissingSourceError(source_path)
    settings_json = json.dumps(
        to_settings_dict(replace(settings, data_source=source_path)), indent=2
    )
    publish(
        spark,
        output_dir,
        "run_settings.json",
        partial(write_text, spark, text=settings_json),
    )
    try:
        run_job(
            spark, f"{output_dir}/run_settings.json", output_dir, products=[product]
        )
    except (MissingSourceError, UnreadableSourceError) as exc:
        warnings.warn(f"Nothing was published: {exc}", stacklevel=3)
        return False
    return True


def _run_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str, settings: Settings
) -> DataFrame:
    if _run_on_deliveries(spark, data_dir, output_dir, settings, result_tables):
        return union_tables(read_results(spark, output_dir))
    return create_small_df(spark, [], STACKED_SCHEMA)


def csv_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the eight analysis tables for all accepted CSV files and return their union."""
    output_dir = output_dir or new_scratch_path(spark, "csv_analysis_job")
    return _run_analysis_job(
        spark, data_dir, output_dir, replace(settings, input_format="csv")
    )


def json_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the eight analysis tables for all accepted JSON files and return their union."""
    output_dir = output_dir or new_scratch_path(spark, "json_analysis_job")
    return _run_analysis_job(
        spark, data_dir, output_dir, replace(settings, input_format="json")
    )


def table_analysis_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the eight analysis tables for the wide table and return their union."""
    output_dir = output_dir or new_scratch_path(spark, "table_analysis_job")
    sink = partial(write_results, folder=output_dir)
    analyse_table(inputs.read_wide_table(spark, data_dir), sink, settings)
    return union_tables(read_results(spark, output_dir))


def chart_series_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the data points and labels of the eight charts for the delivered files."""
    output_dir = output_dir or new_scratch_path(spark, "chart_series_job")
    settings = replace(settings, output_kind="graphics")
    if _run_on_deliveries(spark, data_dir, output_dir, settings, presentation_tables):
        return read_charts(spark, output_dir)
    return create_small_df(spark, [], CHART_SCHEMA)


def text_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the lines of the eight report sections for the delivered files."""
    output_dir = output_dir or new_scratch_path(spark, "text_report_job")
    settings = replace(settings, output_kind="console")
    if _run_on_deliveries(spark, data_dir, output_dir, settings, presentation_tables):
        return read_report(spark, output_dir)
    return create_small_df(spark, [], LINE_SCHEMA)


def configured_runs_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the eight analyses for each valid settings file against its configured source."""
    store = ConfiguredRunStore(
        spark, output_dir or new_scratch_path(spark, "configured_runs_job")
    )
    store.run(
        read_table(spark, data_dir, SETTINGS_TABLE),
        inputs.read_all_delivered_files(spark, data_dir),
    )
    return store.results()


def panel_store_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = inputs.BACKLOG_CUTOFF,
) -> DataFrame:
    """Load the files received before the cutoff, then all files, and return the stored panel."""
    store = PanelStore(spark, output_dir or new_scratch_path(spark, "panel_store_job"))
    files = inputs.read_all_delivered_files(spark, data_dir)
    store.load(files.filter(inputs.received_before(cutoff)))
    store.load(files)
    return store.panel()


def write_result_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    file_formats: tuple[str, ...] = tables.FILE_FORMATS,
) -> DataFrame:
    """Write the growth rates in each file format, read them back and return their union."""
    for file_format in file_formats:
        tables.validate_format(file_format)
    output_dir = output_dir or new_scratch_path(spark, "write_result_formats")
    rates = checkpoint(analyses.growth_rate(spark, data_dir, settings))

    def write_and_read(file_format: str) -> DataFrame:
        format_dir = f"{output_dir}/{file_format}"
        written_df = tables.stored_copy(rates, format_dir, "growth_rate", file_format)
        return written_df.select(lit(file_format).alias("file_format"), "*")

    round_trip_dfs = run_concurrently(
        spark, (partial(write_and_read, file_format) for file_format in file_formats)
    )
    return reduce(DataFrame.union, round_trip_dfs)


def export_wide_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the cleaned panel for the year range in the wide CSV layout the main job reads."""
    output_dir = output_dir or new_scratch_path(spark, "export_wide_csv")
    wide_df = clean_wide(inputs.read_wide_table(spark, data_dir), settings.years)
    return tables.export_wide_csv(wide_df, output_dir, "wide_panel")

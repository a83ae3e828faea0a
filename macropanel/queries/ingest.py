"""Queries that read, clean and validate the source data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from macropanel.functions.json_text import NAN_LITERAL
from macropanel.operators import cleaning, identity, quality
from macropanel.operators.filters import drop_null_keys
from macropanel.queries import inputs
from macropanel.sinks.tables import read_output_table, write_table, write_tables
from macropanel.sources import deliveries
from macropanel.sources.settings_files import resolve_settings
from macropanel.sources.tables import SETTINGS_TABLE, read_table
from macropanel.workspace import checkpoint, new_scratch_path


def resolve_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settings file with defaults applied, or its rejection reason."""
    return resolve_settings(read_table(spark, data_dir, SETTINGS_TABLE)).drop(
        "file_path"
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw year cells of all accepted CSV files, parsing each with its own header."""
    return cleaning.explode_cells(inputs.read_delivered_records(spark, data_dir, "csv"))


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-null year cells of all accepted JSON files as numeric values."""
    cells = cleaning.explode_cells(
        inputs.read_delivered_records(spark, data_dir, "json")
    )
    value = when(col("raw_value") == NAN_LITERAL, math.nan).otherwise(col("value"))
    numeric_df = cleaning.coerce_numeric(drop_null_keys(cells, "raw_value"))
    return numeric_df.withColumn("value", value).drop("raw_value")


def validate_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every delivered file, and write the rejected ones to a quarantine table."""
    output_dir = output_dir or new_scratch_path(spark, "validate_source_files")
    parsed = deliveries.parse_mixed_files(
        inputs.read_all_delivered_files(spark, data_dir)
    )
    file_statuses = checkpoint(deliveries.get_file_statuses(parsed))
    write_table(deliveries.rejected_files(file_statuses), output_dir, "rejected_files")
    return file_statuses.drop("file_path", "rejected_body", "part_no")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers found in the CSV deliveries, flagging those that the jobs ignore."""
    return deliveries.csv_header_drift(
        inputs.read_delivered_files(spark, data_dir, "csv")
    )


def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table to one row per cell, with its raw string and numeric value."""
    return cleaning.unpivot_years(inputs.read_wide_table(spark, data_dir))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned long-format panel that every analysis reads."""
    return inputs.panel(spark, data_dir)


def cell_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit kept and dropped cells per continent and year; write dropped raw values to a table."""
    output_dir = output_dir or new_scratch_path(spark, "cell_quality_audit")
    cells = quality.classify_cells(inputs.read_wide_table(spark, data_dir))
    audit = quality.cell_quality_audit(cells)
    write_tables(
        {"dropped_cells": quality.dropped_cells(cells), "audit": audit}, output_dir
    )
    return read_output_table(spark, output_dir, "audit", audit.schema)


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country-years with more than one observation."""
    records = quality.find_duplicate_name_records(
        inputs.read_wide_table(spark, data_dir)
    )
    return quality.duplicate_observations(cleaning.clean_records(records))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values in the CSV deliveries that are new or differ from the wide table."""
    delivered_df = cleaning.clean_records(
        inputs.read_delivered_records(spark, data_dir, "csv")
    )
    return quality.reconcile_deliveries(delivered_df, inputs.base(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last valid year and the gaps of each source series."""
    return quality.series_coverage(inputs.read_series(spark, data_dir))


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country names into connected components, linked by shared country codes."""
    records = inputs.records(spark, data_dir, years=())
    return identity.country_identity_groups(cleaning.trim_keys(records))


def linked_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one GDP series per group of linked names, deduplicating overlapping years."""
    groups = country_identity_groups(spark, data_dir)
    return identity.merge_linked_totals(
        inputs.read_country_totals(spark, data_dir), groups
    )

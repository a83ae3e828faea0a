"""Readers that load the shared query inputs from a data directory."""

from collections.abc import Container
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macropanel.operators.cells import deduplicate_series
from macropanel.operators.cleaning import clean_records, to_wide_records
from macropanel.operators.revisions import clean_revisions
from macropanel.operators.series import clean_series
from macropanel.operators.totals import wide_country_totals, wide_totals
from macropanel.sources import tables
from macropanel.sources.deliveries import accepted_records, parse_files

# The stores load data received before this date in a first batch, and the rest in a second.
BACKLOG_CUTOFF = date(2026, 4, 1)


def read_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw wide table."""
    return tables.read_table(spark, data_dir, tables.WIDE_TABLE)


def records(
    spark: SparkSession,
    data_dir: str,
    years: Container[int] | None = None,
    continent: str | None = None,
) -> DataFrame:
    """Read the wide table's records, pruned to the given years and prefiltered by continent.

    A predicate on the trimmed continent cannot be pushed down to the Parquet scan, but this
    looser substring filter can.
    """
    wide_df = read_wide_table(spark, data_dir)
    if continent is not None:
        wide_df = wide_df.filter(col("continent").contains(continent))
    return to_wide_records(wide_df, years)


def panel(
    spark: SparkSession,
    data_dir: str,
    years: Container[int] | None = None,
    continent: str | None = None,
) -> DataFrame:
    """Return the cleaned panel built from ``records``."""
    return clean_records(records(spark, data_dir, years, continent))


def read_country_totals(
    spark: SparkSession, data_dir: str, years: Container[int] | None = None
) -> DataFrame:
    """Return one total per country and year, partitioned by country."""
    return wide_country_totals(read_wide_table(spark, data_dir), years)


def read_continent_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one total per continent, country and year, including blocs and null keys."""
    return wide_totals(read_wide_table(spark, data_dir), ["continent", "country_name"])


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned panel with one row per source series."""
    return clean_series(records(spark, data_dir))


def base(
    spark: SparkSession, data_dir: str, years: Container[int] | None = None
) -> DataFrame:
    """Deduplicate the wide table to one value per cell as the delivery and revision baseline."""
    return deduplicate_series(records(spark, data_dir, years))


def read_delivered_files(
    spark: SparkSession, data_dir: str, source_format: str
) -> DataFrame:
    """Read the delivered files of one format."""
    path = tables.table_path(data_dir, tables.DELIVERY_TABLES[source_format])
    return tables.read_deliveries(spark, path)


def read_all_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the delivered files of all formats."""
    return tables.union_deliveries(
        {
            name: read_delivered_files(spark, data_dir, name)
            for name in tables.DELIVERY_TABLES
        }
    )


def read_delivered_records(
    spark: SparkSession, data_dir: str, source_format: str
) -> DataFrame:
    """Parse the delivered files of one format and return the records of the accepted files."""
    parsed = parse_files(
        read_delivered_files(spark, data_dir, source_format), source_format
    )
    return accepted_records(parsed).drop("source_format")


def read_revision_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw revisions."""
    return tables.read_table(spark, data_dir, tables.REVISIONS_TABLE)


def read_clean_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the revisions."""
    return clean_revisions(read_revision_feed(spark, data_dir))


def received_before(cutoff: date) -> Column:
    """Build a predicate for deliveries and revisions received before the start of ``cutoff``."""
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")

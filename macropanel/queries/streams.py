"""Streaming jobs. Each processes the data received since its last run and returns its result."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.queries import inputs
from macropanel.settings import DEFAULTS, Settings
from macropanel.sources.tables import (
    DELIVERY_TABLES,
    REVISIONS_TABLE,
    WIDE_TABLE,
    union_deliveries,
    stream_table,
)
from macropanel.streaming import file_ingest, revision_feed, wide_rows
from macropanel.workspace import new_scratch_path


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and load incoming CSV and JSON files into a panel, and return the ingestion ledger."""
    job = file_ingest.FileIngestStream(
        spark, output_dir or new_scratch_path(spark, "stream_file_ingest")
    )
    streams = {
        name: stream_table(spark, data_dir, table)
        for name, table in DELIVERY_TABLES.items()
    }
    return job.catch_up(union_deliveries(streams))


def stream_global_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the yearly totals as wide rows arrive."""
    output_dir = output_dir or new_scratch_path(spark, "stream_global_trend")
    job = wide_rows.GlobalTrendStream(spark, output_dir, settings)
    return job.catch_up(stream_table(spark, data_dir, WIDE_TABLE))


def stream_top_countries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each continent's top ten for the ranking year as wide rows arrive."""
    output_dir = output_dir or new_scratch_path(spark, "stream_top_countries")
    job = wide_rows.TopCountriesStream(spark, output_dir, settings)
    return job.catch_up(stream_table(spark, data_dir, WIDE_TABLE))


def stream_decline_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the countries in consistent decline as wide rows arrive, in any order."""
    output_dir = output_dir or new_scratch_path(spark, "stream_decline_watch")
    job = wide_rows.DeclineWatchStream(spark, output_dir, settings)
    return job.catch_up(stream_table(spark, data_dir, WIDE_TABLE))


def stream_revised_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update continent totals of the latest published values as revisions arrive."""
    output_dir = output_dir or new_scratch_path(spark, "stream_revised_totals")
    job = revision_feed.RevisedTotalsStream(spark, output_dir)
    return job.catch_up(stream_table(spark, data_dir, REVISIONS_TABLE))


def stream_revision_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the revision feed's volume, withdrawals and lateness per day and continent."""
    output_dir = output_dir or new_scratch_path(spark, "stream_revision_activity")
    job = revision_feed.RevisionActivityStream(spark, output_dir)
    return job.catch_up(stream_table(spark, data_dir, REVISIONS_TABLE))


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each revision that changes a wide table value by at least 10%."""
    output_dir = output_dir or new_scratch_path(spark, "stream_revision_alerts")
    job = revision_feed.RevisionAlertStream(
        spark, output_dir, inputs.read_wide_table(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, REVISIONS_TABLE))

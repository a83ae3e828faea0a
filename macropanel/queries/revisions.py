"""Queries that apply revisions to the wide table's values and measure their impact."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators import revisions
from macropanel.plans.revision_impact import revision_impact
from macropanel.plans.revision_store import RevisionStore
from macropanel.queries import inputs
from macropanel.settings import DEFAULTS, Settings
from macropanel.sinks.tables import stored_copy
from macropanel.workspace import new_scratch_path

VINTAGES = tuple(date(2026, month, 1) for month in range(1, 8))


def merge_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = inputs.BACKLOG_CUTOFF,
) -> DataFrame:
    """Merge revisions received before the cutoff, then the rest, and return the stored cells."""
    store = RevisionStore(
        spark, output_dir or new_scratch_path(spark, "merge_revisions")
    )
    feed = inputs.read_revision_feed(spark, data_dir)
    store.start(inputs.base(spark, data_dir))
    store.merge(feed.filter(inputs.received_before(cutoff)))
    store.merge(feed.filter(~inputs.received_before(cutoff)))
    return store.cells()


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every published version of each value with its validity period."""
    output_dir = output_dir or new_scratch_path(spark, "revision_history")
    history = revisions.revision_history(inputs.read_clean_revisions(spark, data_dir))
    return stored_copy(history, output_dir, "revision_history")


def trend_by_vintage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    vintages: Sequence[date] = VINTAGES,
) -> DataFrame:
    """Compute the yearly trend as of each vintage date to show the effect of revisions."""
    base_df = inputs.base(spark, data_dir, settings.years)
    revisions_df = inputs.read_clean_revisions(spark, data_dir)
    return revisions.trend_by_vintage(
        base_df, revisions_df, vintages, *settings.end_years
    )


def revision_impact_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the eight analyses item by item before and after applying all revisions."""
    base_df = inputs.base(spark, data_dir)
    revisions_df = inputs.read_clean_revisions(spark, data_dir)
    return revision_impact(base_df, revisions_df, settings)


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency and size of upward and downward revisions per continent."""
    return revisions.revision_bias(
        inputs.read_clean_revisions(spark, data_dir), inputs.base(spark, data_dir)
    )

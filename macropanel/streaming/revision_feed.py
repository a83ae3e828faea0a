"""Streaming totals, monitoring and alerts for the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from macropanel.columns import CELL_KEY, SERIES_KEY
from macropanel.operators import revisions
from macropanel.operators.buckets import sort_by_bucket, touched_by
from macropanel.operators.cells import deduplicate_series
from macropanel.operators.cleaning import trim_keys, to_wide_records
from macropanel.plans.revision_store import RevisionStore
from macropanel.sinks.batches import AtomicBatchStore
from macropanel.streaming.job import StreamJob, SummaryJob
from macropanel.workspace import cache_scope


class RevisedTotalsStream(SummaryJob):
    """Maintain continent totals of the latest published values.

    A revision can move, replace or withdraw a cell. Subtracting old values would accumulate
    floating-point error, so cells are upserted into a ``RevisionStore``. Totals are stored per
    bucket, and each batch recomputes only the affected buckets.
    """

    output_mode = "append"
    schema = "continent string, year int, cells bigint, total_gdp_usd double"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.figures = RevisionStore(spark, f"{folder}/cells")

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cache_scope() as cache:
            self.figures.merge(cache(batch_df))
            is_affected = self.figures.table.touched_by(trim_keys(batch_df))
            updated_totals = revisions.sum_active_cells(
                self.figures.table.in_buckets(is_affected), by=["bucket"]
            )
            previous_totals = self.output.read_last(
                "bucket_totals", f"bucket int, {self.schema}"
            )
            bucket_totals = cache(
                previous_totals.filter(~is_affected).unionByName(updated_totals)
            )
            totals = bucket_totals.groupBy("continent", "year").agg(
                *(F.sum(name).alias(name) for name in ("cells", "total_gdp_usd"))
            )
            self.output.commit(
                batch_id, {"bucket_totals": bucket_totals, "result": totals}
            )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires ``update`` mode.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an
    aggregation combines them map-side. ``current_timestamp`` is fixed per batch, even on replay.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return grouped.agg(is_new).filter("is_new").drop("is_new")


class RevisionActivityStream(SummaryJob):
    """Maintain daily counts of revisions, withdrawals and late arrivals per continent.

    Duplicates can arrive arbitrarily far apart, so the state store retains every revision. Each
    batch adds only the new revisions to the stored counts.
    """

    output_mode = "update"
    schema = (
        "published_day date, continent string, revisions bigint, withdrawals bigint, "
        "late_revisions bigint, max_delay_seconds double"
    )

    def plan(self, stream: DataFrame) -> DataFrame:
        activity = revisions.to_activity_rows(revisions.clean_revisions(stream))
        return deduplicate_stream(activity).drop("revision_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(
            revisions.aggregate_daily_activity(self.result().unionByName(batch_df)),
            batch_id,
        )


class RevisionAlertStream(StreamJob):
    """Emit one alert per revision whose change from a static wide table meets the threshold.

    The cleaned baseline is materialized with the first batch so that later batches can reuse it.
    Each batch reads only the baseline buckets it needs. The state store deduplicates revisions.
    """

    output_mode = "update"
    base_schema = "country_code string, indicator_code string, years array<int>, values array<double>"
    schema = (
        "revision_id bigint, country_code string, indicator_code string, year int, "
        "base_value double, new_value double, change_pct double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wide: DataFrame,
        threshold_pct: float = revisions.ALERT_THRESHOLD_PCT,
    ) -> None:
        super().__init__(spark, folder)
        self.wide = wide
        self.threshold_pct = threshold_pct
        self.base = AtomicBatchStore(spark, f"{folder}/base")

    def plan(self, stream: DataFrame) -> DataFrame:
        revised_values = revisions.clean_revisions(stream).select(
            "revision_id", *CELL_KEY, "value"
        )
        return deduplicate_stream(revised_values.filter(col("value").isNotNull()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.base.next_batch():
            series = deduplicate_series(to_wide_records(self.wide)).select(
                *SERIES_KEY, "years", "values"
            )
            self.base.commit(0, {"series": sort_by_bucket(series, "country_code")})
        with cache_scope() as cache:
            batch_df = cache(batch_df)
            baseline = self.base.read_last("series", f"{self.base_schema}, bucket int")
            baseline = baseline.filter(touched_by(batch_df, "country_code"))
            alerts = revisions.revision_alerts(batch_df, baseline, self.threshold_pct)
            self.output.commit(batch_id, {"alerts": alerts})

    def result(self) -> DataFrame:
        return self.output.read("alerts", self.schema).drop("batch")

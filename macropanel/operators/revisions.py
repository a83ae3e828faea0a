"""Revisions that update, insert or withdraw individual cells.

A cell is keyed by country code, indicator code and year. Revisions are applied in publication
order rather than arrival order, so duplicate and out-of-order deliveries do not affect the result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expm1,
    isnan,
    isnull,
    lead,
    lit,
    ln,
    map_from_entries,
    struct,
    try_element_at,
)

from macropanel.columns import CELL_KEY, SERIES_KEY
from macropanel.functions.numbers import positive_or_null, round2, step_pct_change
from macropanel.operators.cells import with_stored_value
from macropanel.operators.cleaning import coerce_numeric, trim_keys
from macropanel.operators.filters import (
    exclude_aggregates,
    filter_years,
    drop_null_keys,
)
from macropanel.operators.ordering import distinct_with_neighbours, last_row_per_group
from macropanel.operators.series import explode_series
from macropanel.workspace import checkpoint

PUBLICATION_ORDER = ("published_at", "revision_id")
LATE_AFTER_SECONDS = 24 * 60 * 60
ALERT_THRESHOLD_PCT = 10.0


def clean_revisions(feed: DataFrame) -> DataFrame:
    """Trim keys, rename ``obs_year`` to ``year`` and parse ``value`` (null for a withdrawal)."""
    typed = coerce_numeric(trim_keys(feed.withColumnRenamed("obs_year", "year")))
    return typed.withColumn("value", positive_or_null(col("value"))).drop("raw_value")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the most recently published cleaned revision of each cell, including withdrawals."""
    return last_row_per_group(
        drop_null_keys(revisions, *CELL_KEY), CELL_KEY, PUBLICATION_ORDER
    )


def revision_history(revisions: DataFrame) -> DataFrame:
    """Return every published version of each cell with its validity interval (SCD Type 2)."""
    versions = drop_null_keys(revisions, *CELL_KEY).select(
        *CELL_KEY, *PUBLICATION_ORDER, "value"
    )
    history = distinct_with_neighbours(
        versions, CELL_KEY, PUBLICATION_ORDER, ["published_at", "value"]
    )
    return history.select(
        "revision_id",
        *CELL_KEY,
        col("position").cast("int").alias("version_no"),
        col("published_at").alias("valid_from"),
        col("next.published_at").alias("valid_to"),
        "value",
        step_pct_change(col("previous.value"), col("value")).alias("change_pct"),
    )


def _validity_intervals(
    base: DataFrame, revisions: DataFrame, num_vintages: int
) -> DataFrame:
    """Return each value with the range of vintage indexes it is valid for, ``[since, until)``."""
    next_since = lead("since", default=num_vintages).over(
        Window.partitionBy(*CELL_KEY).orderBy("since")
    )
    revised = last_row_per_group(
        revisions, [*CELL_KEY, "since"], PUBLICATION_ORDER
    ).select("year", "continent", "value", "since", next_since.alias("until"))
    first_changes = (
        revisions.groupBy(*CELL_KEY)
        .agg(F.min("since").alias("since"))
        .groupBy(*SERIES_KEY)
        .agg(map_from_entries(collect_list(struct("year", "since"))).alias("changed"))
    )
    until = coalesce(try_element_at("changed", "year"), lit(num_vintages))
    original = explode_series(
        base.join(first_changes, list(SERIES_KEY), "left")
    ).select("year", "continent", "value", lit(0).alias("since"), until.alias("until"))
    return original.unionByName(revised)


def trend_by_vintage(
    base: DataFrame,
    revisions: DataFrame,
    dates: Sequence[date],
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Compute point-in-time yearly totals, applying the revisions published before each date.

    ``base`` is the output of ``deduplicate_series``. Values are aggregated per validity interval
    before being exploded per date, so additional dates need no extra passes over the cells.
    """
    dates, published_day = sorted(set(dates)), col("published_at").cast("date")
    first_vintage = sum((published_day >= day).cast("int") for day in dates)
    indexed_revisions = (
        filter_years(drop_null_keys(revisions, *CELL_KEY), start_year, end_year)
        .select(
            *CELL_KEY,
            *PUBLICATION_ORDER,
            "continent",
            "value",
            first_vintage.alias("since"),
        )
        .filter(col("since") < len(dates))
    )
    intervals = filter_years(
        _validity_intervals(base, indexed_revisions, len(dates)), start_year, end_year
    )
    as_of_dates = F.slice(lit(dates), col("since") + 1, col("until") - col("since"))
    return (
        drop_null_keys(exclude_aggregates(intervals), "value")
        .groupBy("year", "since", "until")
        .agg(count("*").alias("cells"), F.sum("value").alias("value"))
        .withColumn("as_of", explode(as_of_dates))
        .groupBy("as_of", "year")
        .agg(F.sum("cells").alias("cells"), F.sum("value").alias("total_gdp_usd"))
    )


def apply_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply the latest revision of each cell to the output of ``deduplicate_series``.

    A revised cell is removed from its series. Unless withdrawn, it is added back as a single-cell
    series with the revision's country name and continent.
    """
    id_columns = [*SERIES_KEY, "country_name", "continent"]
    updates = revisions.select(*id_columns, "year", "value", *PUBLICATION_ORDER)
    latest = checkpoint(get_latest_revisions(updates))
    revised_years = latest.groupBy(*SERIES_KEY).agg(
        collect_list("year").alias("revised")
    )
    is_unrevised = "array_contains(revised, years[at]) IS NOT TRUE"
    unrevised = base.join(revised_years, list(SERIES_KEY), "left").selectExpr(
        *id_columns,
        *(
            f"filter({name}, (cell, at) -> {is_unrevised}) AS {name}"
            for name in ("years", "values")
        ),
    )
    revised = drop_null_keys(latest, "value").selectExpr(
        *id_columns, "array(year)", "array(value)"
    )
    return unrevised.union(revised)


def sum_active_cells(cells: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Count and sum cells per continent and year, excluding withdrawals and aggregate regions."""
    return (
        drop_null_keys(exclude_aggregates(cells), "value")
        .groupBy(*by, "continent", "year")
        .agg(count("*").alias("cells"), F.sum("value").alias("total_gdp_usd"))
    )


def to_activity_rows(revisions: DataFrame) -> DataFrame:
    """Map each delivered revision to activity metrics for its publication day and continent."""
    delay = (col("received_at") - col("published_at")).cast("decimal(18,6)")
    return revisions.select(
        "revision_id",
        col("published_at").cast("date").alias("published_day"),
        "continent",
        lit(1).alias("revisions"),
        isnull("value").cast("int").alias("withdrawals"),
        (delay > LATE_AFTER_SECONDS).cast("int").alias("late_revisions"),
        delay.cast("double").alias("max_delay_seconds"),
    )


def aggregate_daily_activity(activity: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``to_activity_rows`` output per day and continent.

    The input may also include earlier results of this function, for incremental aggregation.
    """
    sums = (
        F.sum(name).alias(name)
        for name in ("revisions", "withdrawals", "late_revisions")
    )
    max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
    return activity.groupBy("published_day", "continent").agg(*sums, max_delay)


def revision_bias(revisions: DataFrame, base: DataFrame) -> DataFrame:
    """Summarize the direction and size of revisions per continent.

    Each cell's latest revision is compared with its value in ``base``, the output of
    ``deduplicate_series``. Mean changes are geometric, so a misplaced decimal point has the same
    weight in either direction.
    """
    latest = get_latest_revisions(
        revisions.select(*CELL_KEY, *PUBLICATION_ORDER, "continent", "value")
    )
    new_value = col("value")
    base_value = col("base_value")
    log_ratio = ln(new_value) - ln(base_value)
    return (
        drop_null_keys(with_stored_value(latest, base, "base_value"), "base_value")
        .groupBy("continent")
        .agg(
            count("*").alias("revised_cells"),
            count_if(new_value > base_value).alias("raised"),
            count_if(new_value < base_value).alias("lowered"),
            count_if(new_value.isNull()).alias("withdrawn"),
            (expm1(avg(log_ratio)) * 100).alias("mean_change_pct"),
            (expm1(avg(F.abs(log_ratio))) * 100).alias("mean_abs_change_pct"),
        )
    )


def revision_alerts(
    revisions: DataFrame, base: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return one row per revision that differs from its base value by at least ``threshold_pct``.

    ``base`` is the output of ``deduplicate_series``.
    """
    updates = drop_null_keys(revisions, *CELL_KEY, "value").select(
        "revision_id", *CELL_KEY, col("value").alias("new_value")
    )
    change_pct = round2(step_pct_change(col("base_value"), col("new_value")))
    return (
        with_stored_value(updates.distinct(), base, "base_value", may_repeat=True)
        .select(
            "revision_id",
            *CELL_KEY,
            "base_value",
            "new_value",
            change_pct.alias("change_pct"),
        )
        .filter((F.abs("change_pct") >= threshold_pct) & ~isnan("change_pct"))
    )

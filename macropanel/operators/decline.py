"""Detect countries with consecutive declines in value.

A decline streak is measured over each country's latest observations, ordered by year and then
source order. Gaps are allowed, a series that ended long ago can qualify, and an unchanged value
breaks the streak. Aggregate rows and null country names are excluded; the configured continent and
year range are ignored.

These functions also accept the output of ``series.trim_series_to_tails`` instead of the full panel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from macropanel.columns import get_source_order_columns
from macropanel.functions.numbers import round2
from macropanel.operators.cleaning import clean_records, trim_keys
from macropanel.operators.filters import is_country, filter_by_countries
from macropanel.operators.growth import latest_per_country
from macropanel.operators.ordering import (
    top_n_per_group,
    get_window_group_limit,
    with_source_block,
)
from macropanel.operators.series import clean_series, trim_series_to_tails


def _select_country_observations(panel: DataFrame, by: Sequence[str]) -> DataFrame:
    columns = [
        *by,
        *get_source_order_columns(panel),
        "country_name",
        "continent",
        "year",
        "value",
    ]
    return panel.filter(is_country()).select(*columns)


def compute_decline_flags(
    panel: DataFrame,
    decline_years: int,
    *,
    by: Sequence[str] = (),
    count_column: str | None = None,
) -> DataFrame:
    """Count the consecutive declines ending at each country's latest observation.

    Each (year, source block) segment is first aggregated to a summary row, so only a country's
    summaries are shuffled to a single task. For a pre-aggregated panel, ``count_column`` names the
    column with the number of observations in each row.
    """
    keys = [*by, "country_name"]
    value = col("value")
    steps_back = col("steps_back")
    segment_window = Window.partitionBy(*keys, "year", "block").orderBy(
        *map(desc, get_source_order_columns(panel))
    )
    is_decline = coalesce(value < lead(value).over(segment_window), lit(False))
    segments_df = (
        with_source_block(panel.filter(is_country()))
        .withColumns(
            {"steps_back": row_number().over(segment_window) - 1, "fell": is_decline}
        )
        .groupBy(*keys, "year", "block")
        .agg(
            count("*").alias("length"),
            F.sum(count_column or lit(1)).alias("observations"),
            F.min(when(~col("fell"), steps_back)).alias("falls"),
            max_by(value, steps_back).alias("first_value"),
            min_by(value, steps_back).alias("last_value"),
        )
    )

    length, declines = col("length"), col("falls")
    country_window = Window.partitionBy(*keys).orderBy(desc("year"), desc("block"))
    streak_continues = (declines == length - 1) & (
        col("first_value") < lead("last_value").over(country_window)
    )
    later_row_count = (
        F.sum(length).over(country_window.rowsBetween(Window.unboundedPreceding, 0))
        - length
    )
    return (
        segments_df.withColumn(
            "falls_to_here",
            when(streak_continues, None).otherwise(later_row_count + declines),
        )
        .groupBy(*keys)
        .agg(
            F.sum("observations").alias("observations"),
            F.min("falls_to_here").alias("trailing_declines"),
        )
        .withColumn("is_declining", col("trailing_declines") >= decline_years)
    )


def collect_country_tails(
    panel: DataFrame, num_steps: int, *, by: Sequence[str] = ()
) -> DataFrame:
    """Collect each country's latest observations into a ``tail`` array, newest first.

    The array holds the last ``num_steps + 1`` observations with a continent and as many with a null
    continent. That is enough to detect ``num_steps`` consecutive declines and to find the last
    non-null continent, however old it is.
    """
    keys = [*by, "country_name"]
    order_cols = ["year", *get_source_order_columns(panel)]
    observations_df = _select_country_observations(panel, by).withColumn(
        "is_placed", col("continent").isNotNull()
    )
    latest_df = top_n_per_group(
        observations_df,
        [*keys, "is_placed"],
        [desc(name) for name in order_cols],
        num_steps + 1,
    )
    tail = sort_array(
        collect_list(struct(*order_cols, "value", "continent")), asc=False
    )
    return latest_df.groupBy(*keys).agg(tail.alias("tail"))


def summarise_tails(tails_df: DataFrame) -> DataFrame:
    """Add the latest continent, year and value of each ``tail`` and its trailing decline count."""
    tail = col("tail")
    decline_flags = transform(
        tail, lambda row, index: row["value"] < get(tail, index + 1)["value"]
    )
    first_non_decline = array_position(
        transform(decline_flags, lambda flag: flag.eqNullSafe(True)), False
    )
    summary_columns = {
        "continent": get(array_compact(tail["continent"]), 0),
        "year": tail[0]["year"],
        "value": tail[0]["value"],
        "trailing_declines": first_non_decline - 1,
    }
    return tails_df.withColumns(summary_columns)


def summarise_country_declines(
    panel: DataFrame, num_steps: int, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return each country's latest continent, year and value and its trailing decline count.

    The count is exact up to ``num_steps``.
    """
    if num_steps < get_window_group_limit(panel):
        return summarise_tails(collect_country_tails(panel, num_steps, by=by))
    latest_df = latest_per_country(_select_country_observations(panel, by), by=by)
    return latest_df.join(
        compute_decline_flags(panel, num_steps, by=by), [*by, "country_name"]
    )


def filter_declining_countries(
    summary_df: DataFrame, decline_years: int | Column, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return report rows for the countries with at least ``decline_years`` trailing declines.

    ``summary_df`` is a result of ``summarise_country_declines``.
    """
    return (
        summary_df.filter(col("trailing_declines") >= decline_years)
        .select(
            *by,
            "country_name",
            "continent",
            col("year").alias("last_year"),
            round2(col("value")).alias("last_gdp_usd"),
            lit(decline_years).alias("years_of_decline"),
        )
        .orderBy(*by, "country_name")
    )


def consistent_decline(
    panel: DataFrame, decline_years: int, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return the countries whose last ``decline_years`` changes were all declines.

    Zero selects every country. ``years_of_decline`` echoes the parameter; use
    ``compute_decline_flags`` for the actual streak length.
    """
    if decline_years < 0:
        raise ValueError(f"decline_years must not be negative, got {decline_years}")
    return filter_declining_countries(
        summarise_country_declines(panel, decline_years, by=by), decline_years, by=by
    )


def declining_country_history(records: DataFrame, decline_years: int) -> DataFrame:
    """Return the full observation history of the countries in consistent decline."""
    declining_df = consistent_decline(
        trim_series_to_tails(clean_series(records)), decline_years
    )
    return _select_country_observations(
        clean_records(filter_by_countries(trim_keys(records), declining_df)), ()
    )

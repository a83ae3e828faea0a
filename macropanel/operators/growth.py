"""Growth rates between a country's consecutive observations.

Observations are ordered by year and then source order. Duplicates and rows for other indicators
count as ordinary observations, and growth across gaps is not annualised. For growth between
calendar years, see ``time_series.annual_growth``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, max_by, struct, when

from macropanel.columns import get_source_order_columns
from macropanel.functions.labels import growth_direction
from macropanel.functions.numbers import round2, step_pct_change
from macropanel.operators.filters import (
    filter_continent_year,
    filter_years,
    drop_null_keys,
)
from macropanel.operators.ordering import top_n_per_group, with_previous_value

GROWTH_CHART_LENGTH = 15


def _filter_observations(
    panel: DataFrame,
    continent: str | Column,
    start_year: int | Column,
    end_year: int | Column,
) -> DataFrame:
    in_range_df = filter_years(
        filter_continent_year(panel, continent), start_year, end_year
    )
    return drop_null_keys(in_range_df, "country_name")


def _with_growth_rate(df: DataFrame) -> DataFrame:
    rate = round2(step_pct_change(col("previous_value"), col("value")))
    return df.withColumn("growth_rate_pct", rate).dropna(subset="growth_rate_pct")


def growth_rate(
    panel: DataFrame,
    continent: str | Column,
    start_year: int | Column,
    end_year: int | Column,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the rounded percent change between each country's consecutive observations.

    Only the given continent and year range are used. A country's first observation in the range
    produces no row, even if an earlier year exists.
    """
    order_cols = get_source_order_columns(panel)
    observations_df = _filter_observations(panel, continent, start_year, end_year)
    return (
        _with_growth_rate(with_previous_value(observations_df, [*by, "country_name"]))
        .select(*by, *order_cols, "country_name", "year", "value", "growth_rate_pct")
        .orderBy(*by, "country_name", "year", *order_cols)
    )


def latest_growth(
    panel: DataFrame,
    continent: str | Column,
    start_year: int | Column,
    end_year: int | Column,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each country's latest ``growth_rate`` row with its direction, highest rate first.

    Each task shuffles only the last two observations per country.
    """
    keys = [*by, "country_name"]
    newest_first = [desc(name) for name in ("year", *get_source_order_columns(panel))]
    observations_df = _filter_observations(panel, continent, start_year, end_year)
    previous_value = lead("value").over(
        Window.partitionBy(*keys).orderBy(*newest_first)
    )
    last_two_df = top_n_per_group(observations_df, keys, newest_first, 2)
    rate = col("growth_rate_pct")
    return (
        _with_growth_rate(last_two_df.withColumn("previous_value", previous_value))
        .select(
            *keys,
            "year",
            "value",
            rate,
            growth_direction(rate).alias("direction"),
            F.abs(rate).alias("abs_growth_pct"),
        )
        .orderBy(*by, rate.desc(), "country_name")
    )


def top_latest_growth(latest_df: DataFrame, n: int = GROWTH_CHART_LENGTH) -> DataFrame:
    """Return the top ``n`` rows of ``latest_growth`` by signed rate, so steep declines rank last."""
    ranked_df = top_n_per_group(
        latest_df, [], [desc("growth_rate_pct"), "country_name"], n
    )
    return ranked_df.select("rank", "country_name", "year", "value", "growth_rate_pct")


def latest_per_country(panel: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-null country name with the last non-null value of every other column.

    Columns are aggregated independently, so their values may come from different observations.
    """
    keys = [*by, "country_name"]
    order_cols = get_source_order_columns(panel)
    sort_key = struct("year", *order_cols)
    last_non_null_exprs = (
        max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
        for name in panel.columns
        if name not in (*keys, *order_cols)
    )
    return (
        drop_null_keys(panel, "country_name").groupBy(*keys).agg(*last_non_null_exprs)
    )

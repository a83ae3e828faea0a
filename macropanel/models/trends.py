"""Per-country GDP trend forecasts and trend-cycle decomposition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    exp,
    inline,
    log,
    posexplode,
    regr_intercept,
    regr_slope,
    size,
    try_divide,
    when,
)

from macropanel.models.vectors import collect_country_series, flatten_lists
from macropanel.operators.filters import filter_years

# Standard Hodrick-Prescott smoothing parameter for annual data.
ANNUAL_HP_LAMBDA = 100.0
FORECAST_YEARS = 5


def trend_forecast(
    totals_df: DataFrame,
    start_year: int,
    end_year: int,
    horizon: int = FORECAST_YEARS,
    min_observations: int = 5,
) -> DataFrame:
    """Forecast each country's constant-growth trend past ``end_year``, alongside the actual totals.

    The trend is a least-squares linear fit to the log totals within the year range.
    """
    year_offset = col("year") - end_year
    training_log_gdp = when(year_offset <= 0, log("gdp_usd"))
    actuals = [
        F.max(when(year_offset == step + 1, col("gdp_usd"))) for step in range(horizon)
    ]
    steps_ahead = col("index") + 1
    return (
        filter_years(totals_df, start_year, end_year + horizon)
        .groupBy("country_name")
        .agg(
            count(training_log_gdp).alias("fitted"),
            regr_slope(training_log_gdp, year_offset).alias("slope"),
            regr_intercept(training_log_gdp, year_offset).alias("level"),
            array(*actuals).alias("actuals"),
        )
        .filter(col("fitted") >= min_observations)
        .select("*", posexplode("actuals").alias("index", "actual_usd"))
        .select(
            "country_name",
            (steps_ahead + end_year).alias("year"),
            exp(col("level") + col("slope") * steps_ahead).alias("forecast_usd"),
            exp("slope").alias("growth_factor"),
            "actual_usd",
        )
    )


def _apply_hp_filter(
    logs: np.ndarray, offsets: np.ndarray, smoothing: float
) -> np.ndarray:
    """Apply the HP filter to concatenated series, solving one linear system per series length."""
    lengths = np.diff(offsets)
    trend = np.empty_like(logs)
    for length in np.unique(lengths):
        positions = offsets[:-1][lengths == length] + np.arange(length)[:, None]
        second_diff = np.diff(np.eye(length), 2, axis=0)
        system = np.eye(length) + smoothing * second_diff.T @ second_diff
        means = logs[positions].mean(axis=0)
        trend[positions] = means + np.linalg.solve(system, logs[positions] - means)
    return trend


def decompose_trend_cycle(
    filled_df: DataFrame, smoothing: float = ANNUAL_HP_LAMBDA
) -> DataFrame:
    """Decompose each series from ``fill_gaps`` into trend and cycle components.

    The trend is the Hodrick-Prescott filter of the log totals, which requires at least three years.
    """

    def add_trends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.asarray(batch["totals"].offsets)
            offsets = offsets - offsets[0]
            trend = np.exp(
                _apply_hp_filter(
                    np.log(flatten_lists(batch["totals"])), offsets, smoothing
                )
            )
            yield batch.append_column(
                "trends", pa.ListArray.from_arrays(offsets, trend)
            )

    schema = "country_name string, years array<int>, totals array<double>, trends array<double>"
    yearly_rows = inline(arrays_zip("years", "totals", "trends"))
    return (
        collect_country_series(filled_df)
        .filter(size("years") >= 3)
        .mapInArrow(add_trends, schema)
        .select("country_name", yearly_rows.alias("year", "gdp_usd", "trend_usd"))
        .withColumn("cycle_ratio", try_divide("gdp_usd", "trend_usd"))
    )

"""Imputation of missing values in each series, validated on a holdout set.

The model learns two things from all series: the common growth in each year, and the persistence of
a series' excess growth. Interior gaps are filled by interpolating the deviation from the common
trend between the nearest observations. Beyond either end, the edge slope is extrapolated and damped
at the learned rate. Each series occupies a single row, so only the yearly statistics are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    posexplode_outer,
    regr_sxx,
    regr_sxy,
    signum,
    size,
    struct,
    try_divide,
    when,
)

from macropanel.functions.numbers import clip, is_finite
from macropanel.operators.filters import exclude_aggregates
from macropanel.operators.staging import with_columns_evaluated_once

HOLDOUT_MODULUS = 10
# Larger year-over-year log differences are mostly misplaced decimal points, and are clipped.
STEP_LIMIT = 0.25
MAX_PERSISTENCE = 0.95

_LOG_LIMIT = 700.0
# Fitted parameters are rounded so that summation order does not affect the estimates.
_DECIMALS = 6


@dataclass(frozen=True)
class GrowthModel:
    """Growth parameters fitted to the observed values.

    Attributes:
        common_growth: The mean log difference from the previous year, keyed by year.
        persistence: The fraction of a series' excess growth that carries over to the next year.
    """

    common_growth: dict[int, float]
    persistence: float

    def common_level(self, year: Column) -> Column:
        """Return cumulative common growth up to ``year``, using zero growth for unfitted years."""
        min_year = min(self.common_growth, default=0)
        max_year = max(self.common_growth, default=0)
        log_diffs = (
            self.common_growth.get(y, 0.0) for y in range(min_year - 1, max_year + 1)
        )
        levels = expr(
            f"array({', '.join(f'{level:.{_DECIMALS}f}D' for level in accumulate(log_diffs))})"
        )
        return get(
            levels, greatest(least(year, lit(max_year)) - (min_year - 1), lit(0))
        )


def mask_holdout_cells(
    series_df: DataFrame, holdout_modulus: int | None = HOLDOUT_MODULUS
) -> DataFrame:
    """Exclude aggregates from the cleaned series and add the inputs ``known_years`` and ``logs``.

    Cells whose ``row_id`` plus year is divisible by ``holdout_modulus`` are held out to measure the
    error. Pass ``None`` to use every cell.
    """
    is_known = "values[at] < double('inf')"
    if holdout_modulus:
        is_known += f" AND (row_id % {holdout_modulus} + year) % {holdout_modulus} != 0"
    known_indices = expr(
        f"array_remove(transform(years, (year, at) -> if({is_known}, at, -1)), -1)"
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(exclude_aggregates(series_df), known=known_indices),
        known_years=expr("transform(known, at -> years[at])"),
        logs=expr("transform(known, at -> ln(values[at]))"),
    ).drop("known")


def _get_known_cell(index: Column) -> Column:
    """Return the ``year`` and ``log`` of the known cell at ``index``; both null if out of bounds."""
    return struct(
        get("known_years", index).alias("year"), get("logs", index).alias("log")
    )


def fit_growth_model(series_df: DataFrame) -> GrowthModel:
    """Fit the model in one pass to year-over-year log differences from ``mask_holdout_cells``."""
    current, lag_1, lag_2 = (_get_known_cell(col("index") - lag) for lag in range(3))

    def log_diff(start: Column, end: Column) -> Column:
        return when(
            end["year"] - start["year"] == 1,
            clip(end["log"] - start["log"], STEP_LIMIT),
        )

    diffs_df = series_df.select(
        "*", posexplode_outer("known_years").alias("index", "year")
    ).select(
        "year",
        log_diff(lag_1, current).alias("step"),
        log_diff(lag_2, lag_1).alias("last"),
    )
    yearly_stats = (
        diffs_df.filter(isnotnull("step"))
        .groupBy("year")
        .agg(
            avg("step").alias("mean"),
            regr_sxy("step", "last").alias("carried"),
            regr_sxx("step", "last").alias("available"),
        )
        .collect()
    )
    sxy = math.fsum(row.carried or 0.0 for row in yearly_stats)
    sxx = math.fsum(row.available or 0.0 for row in yearly_stats)
    persistence = min(max(sxy / sxx, 0.0), MAX_PERSISTENCE) if sxx else 0.0
    return GrowthModel(
        {row.year: round(row.mean, _DECIMALS) for row in yearly_stats},
        round(persistence, _DECIMALS),
    )


def impute_missing(
    series_df: DataFrame, model: GrowthModel, years: Sequence[int]
) -> DataFrame:
    """Return one row for each of ``years`` that a ``mask_holdout_cells`` series is missing.

    Each row has the ``estimate``, the held-out ``actual_value`` if there is one, and the naive
    baseline ``carried_value``: a forward fill, falling back to a backward fill.
    """
    year = col("year")
    before = col("before")
    after = col("after")

    def deviation(cell: Column) -> Column:
        return cell["log"] - model.common_level(cell["year"])

    def slope(start: Column, end: Column) -> Column:
        return try_divide(
            deviation(end) - deviation(start), end["year"] - start["year"]
        )

    nearest, inner = col("nearest"), col("inner")
    distance = year - nearest["year"]
    damping = model.persistence
    damped_distance = (
        signum(distance)
        * damping
        * (1 - F.pow(damping, F.abs(distance)))
        / (1 - damping)
    )
    extrapolated_shift = (
        clip(coalesce(slope(inner, nearest), lit(0.0)), STEP_LIMIT) * damped_distance
    )
    shift = coalesce(slope(before, after) * distance, extrapolated_shift)
    estimate = exp(
        clip(model.common_level(year) + deviation(nearest) + shift, _LOG_LIMIT)
    )

    target_years = expr(f"CAST(array({', '.join(map(str, years))}) AS array<int>)")
    missing_years = when(
        size("known_years") > 0, array_except(target_years, "known_years")
    )
    num_known_before = expr("size(filter(known_years, known -> known < year))")
    gaps_df = with_columns_evaluated_once(
        series_df.withColumn("year", explode(missing_years)), at=num_known_before
    )
    next_index = col("at")
    neighbours = {
        "before": _get_known_cell(next_index - 1),
        "after": _get_known_cell(next_index),
        "nearest": _get_known_cell(when(next_index == 0, 0).otherwise(next_index - 1)),
        "inner": _get_known_cell(when(next_index == 0, 1).otherwise(next_index - 2)),
    }
    return gaps_df.withColumns(neighbours).select(
        "row_id",
        year,
        expr("get(values, int(array_position(years, year)) - 1)").alias("actual_value"),
        estimate.alias("estimate"),
        exp(nearest["log"]).alias("carried_value"),
    )


def compute_imputation_error(estimates_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error on the holdout set for the model and the baseline."""

    def mean_abs_log_error(column: str) -> Column:
        return avg(F.abs(ln(column) - ln("actual_value")))

    return estimates_df.filter(is_finite(col("actual_value"))).agg(
        count("*").alias("hidden_cells"),
        mean_abs_log_error("estimate").alias("model_error"),
        mean_abs_log_error("carried_value").alias("carry_error"),
    )

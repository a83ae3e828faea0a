"""Time series analyses of yearly country totals.

The input has one row per country and year, so every window and collected list is bounded by the
number of years. All are keyed by country alone and reuse the same partitioning.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    inline,
    last,
    lead,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from macropanel.functions.numbers import sorted_array_median, step_pct_change
from macropanel.operators.filters import filter_years
from macropanel.operators.ordering import yearly_medians
from macropanel.operators.staging import with_columns_evaluated_once
from macropanel.workspace import checkpoint

# Scale factor and outlier threshold of the modified z-score (Iglewicz and Hoaglin, 1993).
ROBUST_SCORE_FACTOR = 0.6745
ROBUST_SCORE_LIMIT = 3.5


def country_year_window() -> WindowSpec:
    """Return a window partitioned by country and ordered by year."""
    return Window.partitionBy("country_name").orderBy("year")


def adjacent_year_value(column: str, offset: int) -> Column:
    """Return the country's value for the previous (-1) or next (1) year, or null if missing."""
    is_adjacent = (
        lead("year", offset).over(country_year_window()) == col("year") + offset
    )
    return when(is_adjacent, lead(column, offset).over(country_year_window()))


def annual_growth(totals: DataFrame) -> DataFrame:
    """Compute unrounded year-over-year percent growth, for consecutive calendar years only."""
    growth = step_pct_change(adjacent_year_value("gdp_usd", -1), col("gdp_usd"))
    rates = totals.select("country_name", "year", "gdp_usd", growth.alias("growth_pct"))
    return rates.filter(col("growth_pct").isNotNull())


def compound_growth(totals: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Compute the CAGR between each country's first and last total within a year range."""
    elapsed_years = col("last_year") - col("first_year")
    growth_factor = F.pow(col("gdp_last") / col("gdp_first"), 1 / elapsed_years)
    return (
        filter_years(totals, start_year, end_year)
        .groupBy("country_name")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            min_by("gdp_usd", "year").alias("gdp_first"),
            max_by("gdp_usd", "year").alias("gdp_last"),
        )
        .filter(elapsed_years > 0)
        .withColumn("cagr_pct", (growth_factor - 1) * 100)
    )


def rolling_growth(totals: DataFrame, period_years: int = 5) -> DataFrame:
    """Compute the rolling mean and sample standard deviation of growth over calendar years."""
    rolling_window = country_year_window().rangeBetween(1 - period_years, 0)
    return annual_growth(totals).select(
        "country_name",
        "year",
        count("*").over(rolling_window).cast("int").alias("rates"),
        avg("growth_pct").over(rolling_window).alias("mean_growth_pct"),
        stddev_samp("growth_pct").over(rolling_window).alias("volatility_pct"),
    )


def decline_streaks(totals: DataFrame) -> DataFrame:
    """Find maximal streaks of yearly declines. A flat, rising or missing year ends a streak."""
    year = col("year")
    gdp = col("gdp_usd")
    baseline = col("before_run")
    flagged = totals.withColumns(
        {
            "fell": (gdp < adjacent_year_value("gdp_usd", -1)).eqNullSafe(True),
            "falls_next": (adjacent_year_value("gdp_usd", 1) < gdp).eqNullSafe(True),
            "is_ongoing": lead(year).over(country_year_window()).isNull(),
        }
    )
    last_non_decline = last(when(~col("fell"), struct(year, gdp)), ignorenulls=True)
    return (
        flagged.withColumn("before_run", last_non_decline.over(country_year_window()))
        .filter(col("fell") & ~col("falls_next"))
        .select(
            "country_name",
            (baseline["year"] + 1).alias("start_year"),
            year.alias("end_year"),
            (year - baseline["year"]).alias("streak_years"),
            step_pct_change(baseline["gdp_usd"], gdp).alias("change_pct"),
            "is_ongoing",
        )
    )


def drawdown_recovery(totals: DataFrame) -> DataFrame:
    """Find each country's maximum drawdown and the year it recovered to the preceding peak."""
    year = col("year")
    gdp = col("gdp_usd")
    trough = col("trough")
    drawdown = struct((gdp / col("peak")).alias("ratio"), "year", "peak")
    full_window = country_year_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_peak = gdp >= trough["peak"]
    return (
        totals.withColumn("peak", F.max(gdp).over(country_year_window()))
        .withColumn("trough", F.min(drawdown).over(full_window))
        .filter((trough["ratio"] < 1) & reaches_peak)
        .groupBy("country_name")
        .agg(
            F.min(year).alias("peak_year"),
            F.min(trough["year"]).alias("trough_year"),
            ((F.min(trough["ratio"]) - 1) * 100).alias("drawdown_pct"),
            F.min(when(year > trough["year"], year)).alias("recovery_year"),
        )
    )


def fill_gaps(totals: DataFrame) -> DataFrame:
    """Linearly interpolate missing years within each series, without extrapolating."""
    segments = totals.select(
        "country_name",
        col("year").alias("from_year"),
        col("gdp_usd").alias("from_usd"),
        coalesce(lead("year").over(country_year_window()), col("year") + 1).alias(
            "to_year"
        ),
        lead("gdp_usd").over(country_year_window()).alias("to_usd"),
    )
    from_year = col("from_year")
    from_usd = col("from_usd")
    is_filled = col("year") > from_year
    fraction = (col("year") - from_year) / (col("to_year") - from_year)
    interpolated = from_usd + (col("to_usd") - from_usd) * fraction
    return segments.withColumn(
        "year", explode(sequence(from_year, col("to_year") - 1))
    ).select(
        "country_name",
        "year",
        when(is_filled, interpolated).otherwise(from_usd).alias("gdp_usd"),
        is_filled.alias("is_filled"),
    )


def _collect_growth_histories(totals: DataFrame) -> DataFrame:
    history = collect_list(struct("year", "growth_pct")).alias("history")
    return annual_growth(totals).groupBy("country_name").agg(history)


def growth_outliers(
    totals: DataFrame, min_rates: int = 8, min_spread: float = 1e-9
) -> DataFrame:
    """Detect outliers in each country's annual growth, such as those from misplaced decimal points.

    Uses the modified z-score, which is based on the median absolute deviation (MAD) and is
    therefore robust to the outliers themselves.
    """
    rates = col("history.growth_pct")
    median = col("median_pct")
    countries = _collect_growth_histories(totals).filter(size("history") >= min_rates)
    countries = with_columns_evaluated_once(countries, ascending=sort_array(rates))
    countries = with_columns_evaluated_once(
        countries, median_pct=sorted_array_median(col("ascending"))
    )
    abs_deviations = sort_array(transform(rates, lambda rate: F.abs(rate - median)))
    countries = with_columns_evaluated_once(countries, distances=abs_deviations)
    score = try_divide(
        ROBUST_SCORE_FACTOR * (col("growth_pct") - median), col("spread")
    )
    return (
        countries.withColumn("spread", sorted_array_median(col("distances")))
        .filter(col("spread") >= min_spread)
        .select("country_name", inline("history"), median, "spread")
        .select("country_name", "year", "growth_pct", median, score.alias("score"))
        .filter(F.abs("score") > ROBUST_SCORE_LIMIT)
    )


def growth_comovement(totals: DataFrame, min_rates: int = 10) -> DataFrame:
    """Compute the correlation and beta of each country's growth against global median growth.

    The benchmark for each year is the exact median of all countries' growth rates. Both metrics are
    null if it is constant over the country's years. Otherwise, a country with constant growth has a
    null correlation and a beta of 0.
    """
    histories = checkpoint(_collect_growth_histories(totals))
    growth = histories.select("country_name", inline("history"))
    growth_col, median_col = "growth_pct", "median"
    growth_varies, median_varies = (
        F.min(name) < F.max(name) for name in (growth_col, median_col)
    )
    covariance = covar_pop(growth_col, median_col)
    correlation = try_divide(
        covariance, stddev_pop(growth_col) * stddev_pop(median_col)
    )
    beta = when(growth_varies, try_divide(covariance, var_pop(median_col))).otherwise(
        0.0
    )
    medians_by_year = broadcast(yearly_medians(growth, growth_col))
    return (
        growth.join(medians_by_year, "year")
        .groupBy("country_name")
        .agg(
            count("*").cast("int").alias("rates"),
            when(growth_varies & median_varies, correlation).alias("correlation"),
            when(median_varies, beta).alias("beta"),
        )
        .filter(col("rates") >= min_rates)
    )

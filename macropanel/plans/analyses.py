"""Build the eight analyses of a panel from shared intermediate aggregations."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import SimpleNamespace
from typing import TypeVar

from pyspark.sql import DataFrame

from macropanel.columns import get_source_order_columns
from macropanel.operators import continents, rankings
from macropanel.operators.cleaning import (
    clean_records,
    to_wide_records,
    get_year_columns,
)
from macropanel.operators.decline import (
    filter_declining_countries,
    summarise_country_declines,
)
from macropanel.operators.filters import drop_null_keys
from macropanel.operators.growth import growth_rate, latest_growth
from macropanel.operators.ordering import with_hot_key_blocks
from macropanel.operators.series import (
    clean_series,
    explode_series,
    trim_series_to_tails,
)
from macropanel.operators.totals import yearly_totals
from macropanel.results import ANALYSES, Results, union_tables
from macropanel.settings import DEFAULTS, Settings
from macropanel.sources.settings_files import parse_settings
from macropanel.workspace import Materializer, cache_scope, checkpoint, run_concurrently

Outcome = TypeVar("Outcome")

# Parsed-file columns that are not needed by any analysis or by the rejected files table.
UNUSED_COLUMNS = (
    "country_code",
    "indicator_name",
    "indicator_code",
    "record_count",
    "year_columns",
)


def sum_by_continent_year(panel: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Sum the panel by continent and year, producing a small aggregate used by four analyses."""
    return yearly_totals(panel, [*by, "continent"]).withColumnRenamed(
        "gdp_usd", "value"
    )


def summary_tables(
    panel: DataFrame,
    sums: DataFrame,
    endings: DataFrame,
    settings: Settings | SimpleNamespace,
    *,
    by: Sequence[str] = (),
    share: Materializer | None = None,
) -> dict[str, DataFrame]:
    """Build all analysis tables except ``growth_rate``.

    ``sums`` is the output of ``sum_by_continent_year`` and ``endings`` is the output of
    ``summarise_country_declines``. When ``by`` is set, ``settings`` may hold column expressions
    instead of scalar values. ``share`` materializes the country totals used by both rankings.
    """
    years = settings.start_year, settings.end_year
    country_gdp = rankings.sum_gdp_for_ranking(
        panel, settings.continent, settings.top_n_year, by=by
    )
    country_gdp = share(country_gdp) if share else country_gdp
    return {
        "top_10": rankings.rank_countries(country_gdp, largest_first=True, by=by),
        "bottom_10": rankings.rank_countries(country_gdp, largest_first=False, by=by),
        "avg_continent": continents.avg_by_continent(
            sums, *years, by=by, count_column="observations"
        ),
        "global_trend": continents.global_trend(sums, *years, by=by),
        "fastest": continents.fastest_continent(sums, *years, by=by),
        "decline": filter_declining_countries(endings, settings.decline_years, by=by),
        "contribution": continents.continent_contribution(sums, *years, by=by),
    }


def build_analysis_tables(
    panel: DataFrame,
    sums: DataFrame,
    endings: DataFrame,
    settings: Settings | SimpleNamespace,
    *,
    by: Sequence[str] = (),
    share: Materializer | None = None,
) -> dict[str, DataFrame]:
    """Return the ``summary_tables`` and the growth rate table, in report order."""
    growth_args = settings.continent, settings.start_year, settings.end_year
    # Run the check for skewed country keys while the other tables are being planned.
    growth, tables = run_concurrently(
        panel.sparkSession,
        [
            partial(growth_rate, panel, *growth_args, by=by),
            partial(summary_tables, panel, sums, endings, settings, by=by, share=share),
        ],
    )
    tables["growth_rate"] = growth.drop(*get_source_order_columns(panel))
    return {name: tables[name] for name in ANALYSES}


def run_analyses(
    panel: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    history: DataFrame | None = None,
    share: Materializer | None = None,
) -> Results:
    """Build all eight analyses of a cleaned panel. Only the country skew check runs eagerly.

    Args:
        panel: The cleaned panel. Only the years referenced by the settings are required.
        settings: The continent, years and decline length.
        history: The panel with all years, or the output of ``trim_series_to_tails``, used for the
            decline analysis.
        share: Persists DataFrames reused by several analyses; see ``workspace.cache_scope``.
    """
    sums = sum_by_continent_year(panel)
    declines = summarise_country_declines(
        panel if history is None else history, settings.decline_years
    )
    return Results(
        settings,
        build_analysis_tables(
            panel, share(sums) if share else sums, declines, settings, share=share
        ),
        latest_growth(panel, settings.continent, *settings.end_years),
    )


def analyse_series(
    series: DataFrame, settings: Settings, share: Materializer | None = None
) -> Results:
    """Call ``run_analyses`` on a panel in the array format produced by ``clean_series``."""
    return run_analyses(
        explode_series(series),
        settings,
        history=trim_series_to_tails(series),
        share=share,
    )


def _panel_and_history(
    wide: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the panel pruned to the configured years, and the tails of the full series."""
    years_in_range = {
        year for year in get_year_columns(wide).values() if year in settings.years
    }
    records = to_wide_records(
        wide, {*years_in_range, *settings.end_years, settings.top_n_year}
    )
    return clean_records(with_hot_key_blocks(records)), trim_series_to_tails(
        clean_series(to_wide_records(wide))
    )


def analyse_by_indicator(wide: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the eight analyses separately for each indicator of a wide table and union the results.

    The standard run combines all indicators, so its rankings sum incomparable values and its growth
    rates are computed across indicators. Rows with a null indicator code are dropped.
    """
    by = ["indicator_code"]
    panel, history = (
        drop_null_keys(df, *by) for df in _panel_and_history(wide, settings)
    )
    sums = checkpoint(sum_by_continent_year(panel, by=by))
    declines = summarise_country_declines(history, settings.decline_years, by=by)
    tables = build_analysis_tables(
        panel, sums, declines, settings, by=by, share=checkpoint
    )
    return union_tables(tables, by=by)


def analyse_table(
    wide: DataFrame,
    sink: Callable[[Results], Outcome],
    settings: Settings | Mapping = DEFAULTS,
) -> Outcome:
    """Clean a wide table, pass all analyses to the sink, and return the sink's result.

    The table is not cached: each analysis reads only the year columns it needs, which is cheaper
    than caching every cell. Persist the table first if it is expensive to compute.

    Args:
        wide: A table with the five ID columns and any number of year columns.
        sink: A callable that takes ``Results``, such as ``sinks.result_tables.write_results``.
        settings: ``Settings``, or a dictionary with the keys of a settings file.

    Raises:
        ValueError: If an ID column is missing or the settings are invalid.
    """
    if not isinstance(settings, Settings):
        settings = parse_settings(wide.sparkSession, settings)
    panel, history = _panel_and_history(wide, settings)
    with cache_scope() as persist:
        return sink(run_analyses(panel, settings, history=history, share=persist))

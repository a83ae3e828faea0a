"""Diff the eight analyses before and after revisions to find changed, added and removed items."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, some, when

from macropanel.operators.decline import summarise_country_declines
from macropanel.operators.growth import latest_growth
from macropanel.operators.revisions import apply_revisions
from macropanel.operators.series import explode_series, trim_series_to_tails
from macropanel.plans.analyses import sum_by_continent_year, summary_tables
from macropanel.settings import DEFAULTS, Settings
from macropanel.workspace import checkpoint

# The item key column and the primary metric column of each analysis.
IMPACT_COLUMNS = {
    "top_10": ("country_name", "gdp_usd"),
    "bottom_10": ("country_name", "gdp_usd"),
    "growth_rate": ("country_name", "growth_rate_pct"),
    "avg_continent": ("continent", "avg_gdp_usd"),
    "global_trend": ("year", "total_gdp_usd"),
    "fastest": ("continent", "growth_rate_pct"),
    "decline": ("country_name", "last_gdp_usd"),
    "contribution": ("continent", "contribution_pct"),
}


def revision_impact(
    base: DataFrame, revisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each analysis item with its metric before and after applying the cleaned revisions.

    ``base`` is the output of ``deduplicate_series``. Both snapshots are computed in one plan, using
    each country's latest growth rate. ``presence`` is ``both``, ``entered`` (only present after the
    revisions) or ``left`` (only present before).
    """
    base, by = checkpoint(base), ["is_after"]
    revised = checkpoint(apply_revisions(base, revisions))
    snapshots = revised.withColumn("is_after", lit(True)).union(
        base.select(*revised.columns, lit(False))
    )
    panel = explode_series(snapshots)
    sums = checkpoint(sum_by_continent_year(panel, by=by))
    declines = summarise_country_declines(
        trim_series_to_tails(snapshots), settings.decline_years, by=by
    )
    tables = summary_tables(panel, sums, declines, settings, by=by, share=checkpoint)
    tables["growth_rate"] = latest_growth(
        panel, settings.continent, *settings.end_years, by=by
    )

    metric_dfs = (
        tables[name].selectExpr(
            f"'{name}' AS analysis",
            f"string({item}) AS item",
            "is_after",
            f"{metric} AS figure",
        )
        for name, (item, metric) in IMPACT_COLUMNS.items()
    )
    is_after = col("is_after")
    metric = col("figure")
    presence = (
        when(every(is_after), "entered").when(some(is_after), "both").otherwise("left")
    )
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("analysis", "item")
        .agg(
            presence.alias("presence"),
            F.max(when(~is_after, metric)).alias("figure_before"),
            F.max(when(is_after, metric)).alias("figure_after"),
        )
    )

"""Country rankings by GDP. Ties are broken by name, so ranks are unique and consecutive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from macropanel.operators.filters import filter_continent_year, drop_null_keys
from macropanel.operators.ordering import top_n_per_group, with_position

RANKING_LENGTH = 10
MAX_BROADCAST_THRESHOLDS = 10_000


def sum_gdp_for_ranking(
    panel: DataFrame,
    continent: str | Column,
    year: int | Column,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum GDP per non-null country for one continent and year, as input to both rankings."""
    filtered = drop_null_keys(
        filter_continent_year(panel, continent, year), "country_name"
    )
    return filtered.groupBy(*by, "country_name").agg(F.sum("value").alias("gdp_usd"))


def rank_countries(
    totals: DataFrame,
    *,
    largest_first: bool,
    count: int = RANKING_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top or bottom ``count`` countries from the output of ``sum_gdp_for_ranking``."""
    gdp_order = desc("gdp_usd") if largest_first else asc("gdp_usd")
    ranked = top_n_per_group(totals, by, [gdp_order, "country_name"], count)
    return ranked.select(*by, "rank", "country_name", "gdp_usd").orderBy(*by, "rank")


def top_countries(
    panel: DataFrame,
    continent: str | Column,
    year: int | Column,
    count: int = RANKING_LENGTH,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the largest economies of a continent in one year. Rank 1 is the largest."""
    totals = sum_gdp_for_ranking(panel, continent, year, by=by)
    return rank_countries(totals, largest_first=True, count=count, by=by)


def bottom_countries(
    panel: DataFrame,
    continent: str | Column,
    year: int | Column,
    count: int = RANKING_LENGTH,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the smallest economies of a continent in one year. Rank 1 is the smallest."""
    totals = sum_gdp_for_ranking(panel, continent, year, by=by)
    return rank_countries(totals, largest_first=False, count=count, by=by)


def _prune_ranking_candidates(totals: DataFrame, count: int) -> DataFrame:
    """Drop totals that cannot be in their group's top or bottom ``count``, to reduce sorting.

    Each group's countries are hashed into buckets. A total is in neither ranking if ``count``
    buckets contain a larger total and ``count`` buckets contain a smaller one. Groups without
    thresholds keep all their rows.
    """
    group_keys = ["continent", "year"]
    gdp = col("gdp_usd")
    buckets = totals.groupBy(
        *group_keys, pmod(xxhash64("country_name"), lit(3 * count))
    ).agg(F.min(gdp).alias("low"), F.max(gdp).alias("high"), F.count("*").alias("size"))
    thresholds = buckets.groupBy(*group_keys).agg(
        get(sort_array(collect_list("low")), count - 1).alias("low"),
        get(sort_array(collect_list("high"), asc=False), count - 1).alias("high"),
        F.sum("size").alias("size"),
    )
    largest_groups = broadcast(
        thresholds.orderBy(desc("size")).limit(MAX_BROADCAST_THRESHOLDS)
    )
    is_prunable = (gdp > col("low")) & (gdp < col("high"))
    return totals.join(largest_groups, group_keys, "left").filter(
        ~is_prunable.eqNullSafe(True)
    )


def rankings_every_year(totals: DataFrame, count: int = RANKING_LENGTH) -> DataFrame:
    """Compute top and bottom rankings per continent and year from continent-country totals."""
    candidates = _prune_ranking_candidates(
        drop_null_keys(totals, "continent", "country_name"), count
    )
    stacked = candidates.selectExpr(
        "*", "stack(2, 'top', -gdp_usd, 'bottom', gdp_usd) AS (side, key)"
    )
    ranked = top_n_per_group(
        stacked, ["year", "continent", "side"], ["key", "country_name"], count
    )
    return ranked.select("continent", "year", "side", "rank", "country_name", "gdp_usd")


def rank_movers(totals: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Return each country's global rank in the start and end years, and the change between them."""
    year = col("year")
    endpoints = totals.filter(year.isin(start_year, end_year)).select(
        "country_name", "year", "gdp_usd"
    )
    ranked = with_position(endpoints, ["year"], [desc("gdp_usd"), "country_name"])

    def value_in_year(target_year: int, column: str) -> Column:
        return F.max(when(year == target_year, col(column)))

    ranks = ranked.groupBy("country_name").agg(
        value_in_year(start_year, "gdp_usd").alias("gdp_start"),
        value_in_year(end_year, "gdp_usd").alias("gdp_end"),
        value_in_year(start_year, "position").alias("rank_start"),
        value_in_year(end_year, "position").alias("rank_end"),
    )
    return ranks.withColumn("places_gained", col("rank_start") - col("rank_end"))

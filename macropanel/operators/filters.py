"""Row filters shared across analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from macropanel.columns import AGGREGATE_LABEL
from macropanel.operators.joins import lookup_join


def filter_continent_year(
    df: DataFrame,
    continent: str | Column | None = None,
    year: int | Column | None = None,
) -> DataFrame:
    """Filter by continent (exact match), year, or both."""
    if continent is not None:
        df = df.filter(col("continent") == continent)
    if year is not None:
        df = df.filter(col("year") == year)
    return df


def filter_years(
    df: DataFrame, start_year: int | Column, end_year: int | Column
) -> DataFrame:
    """Filter to an inclusive year range. A reversed range returns no rows."""
    return df.filter(col("year").between(start_year, end_year))


def is_not_aggregate(aggregate_label: str = AGGREGATE_LABEL) -> Column:
    """Return a predicate that excludes aggregate rows, which would double-count their members.

    The predicate is true for a null continent.
    """
    return ~col("continent").eqNullSafe(aggregate_label)


def is_country() -> Column:
    """Return a predicate that matches non-aggregate rows with a non-null country name."""
    return is_not_aggregate() & isnotnull("country_name")


def exclude_aggregates(
    df: DataFrame, aggregate_label: str = AGGREGATE_LABEL
) -> DataFrame:
    """Drop aggregate (country bloc) rows. Rows with a null continent are kept."""
    return df.filter(is_not_aggregate(aggregate_label))


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key column. Empty strings are valid keys."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def filter_by_countries(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Keep rows whose country name appears in ``countries_df``. Null names never match."""
    names_df = countries_df.select("country_name").distinct()
    return lookup_join(df, names_df, ["country_name"], "left_semi").select(*df.columns)

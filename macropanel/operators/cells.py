"""Deduplication and lookup of cells, keyed by country code, indicator code and year.

When a source contains duplicates of a cell, the last row in source order is kept. Rows with a null
in the cell key are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from macropanel.columns import CELL_KEY, SERIES_KEY, get_source_order_columns
from macropanel.functions.text import strip
from macropanel.operators.cleaning import clean_records, trim_keys
from macropanel.operators.filters import drop_null_keys
from macropanel.operators.joins import lookup_join, salt_hot_keys
from macropanel.operators.ordering import last_row_per_group
from macropanel.operators.series import clean_series, to_series


def deduplicate_cells(panel: DataFrame) -> DataFrame:
    """Keep the last row in source order for each cell key."""
    return last_row_per_group(
        drop_null_keys(panel, *CELL_KEY), CELL_KEY, get_source_order_columns(panel)
    )


def deduplicate_series(records: DataFrame) -> DataFrame:
    """Convert wide-table records to cleaned series with no duplicate cells.

    Most records have a unique series key and need no deduplication. Only those with duplicate keys
    are unpivoted and shuffled, and each keeps the cells that no later record overrides.
    """
    keyed_df = records.withColumn("country_code", strip(col("country_code")))
    keyed_df = drop_null_keys(keyed_df, *SERIES_KEY)
    key_flags_df = keyed_df.groupBy(*SERIES_KEY).agg(
        (count("*") > 1).alias("is_shared")
    )
    flagged_df = lookup_join(
        keyed_df, key_flags_df.filter("is_shared"), SERIES_KEY, "left"
    )
    unique_df = flagged_df.filter("is_shared IS NULL")
    duplicates_df = flagged_df.filter("is_shared")

    latest_cells_df = (
        clean_records(duplicates_df)
        .groupBy(*CELL_KEY)
        .agg(F.max("row_id").alias("row_id"), max_by("value", "row_id").alias("value"))
    )
    latest_series_df = to_series(latest_cells_df.select("row_id", "year", "value"))
    deduplicated_df = trim_keys(duplicates_df.drop("years", "cells")).join(
        latest_series_df, "row_id"
    )
    return clean_series(unique_df).unionByName(deduplicated_df).drop("is_shared")


def with_stored_value(
    cells: DataFrame,
    stored_df: DataFrame,
    column_name: str,
    *,
    may_repeat: bool = False,
) -> DataFrame:
    """Add a column with each cell's value in ``stored_df``, or null if there is no match.

    ``stored_df`` is a result of ``deduplicate_series``. Set ``may_repeat`` if ``cells`` can contain
    duplicates: a series can then match any number of rows, so the join is salted to handle skew.
    """
    cells_df, join_keys = cells, SERIES_KEY
    if may_repeat:
        cells_df, stored_df, join_keys = salt_hot_keys(cells_df, stored_df, join_keys)
    lookup_df = stored_df.select(struct(*join_keys, "years", "values").alias("stored"))
    key_conditions = [col(key) == col(f"stored.{key}") for key in join_keys]
    stored_value = expr(
        "get(stored.values, int(array_position(stored.years, year)) - 1)"
    )
    joined_df = cells_df.join(
        lookup_df, [*key_conditions, expr("array_contains(stored.years, year)")], "left"
    )
    return joined_df.select(*cells.columns, stored_value.alias(column_name))

"""Compact panel representation: one row per source record, with its valid cells in arrays.

``years`` and ``values`` are parallel arrays in ascending year order. Jobs cache and join this
representation, and analyses use it to prune irrelevant cells before any sort or shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from macropanel.functions.numbers import to_number
from macropanel.operators.cleaning import trim_keys
from macropanel.operators.staging import with_columns_evaluated_once


def clean_series(records: DataFrame) -> DataFrame:
    """Clean records without unpivoting them. Records with no valid cells get empty arrays."""
    parsed = with_columns_evaluated_once(
        trim_keys(records), numbers=transform("cells", to_number)
    )
    valid_arrays = {
        "years": expr("filter(years, (year, at) -> numbers[at] > 0)"),
        "values": expr("filter(numbers, number -> number > 0)"),
    }
    return parsed.withColumns(valid_arrays).drop("cells", "numbers")


def explode_series(series: DataFrame) -> DataFrame:
    """Explode series into a long-format panel with one row per cell."""
    return (
        series.select("*", posexplode_outer("values").alias("position", "value"))
        .filter("value IS NOT NULL")
        .selectExpr(
            "* EXCEPT (years, values, position, value)",
            "years[position] AS year",
            "value",
        )
    )


def to_series(panel: DataFrame) -> DataFrame:
    """Collect a long-format panel into series, keyed by all columns but ``year`` and ``value``."""
    key_columns = [name for name in panel.columns if name not in ("year", "value")]
    cells = sort_array(collect_list(struct("year", "value"))).alias("cells")
    grouped = panel.groupBy(*key_columns).agg(cells)
    return grouped.selectExpr(
        *key_columns, "cells.year AS years", "cells.value AS values"
    )


def trim_series_to_tails(series: DataFrame) -> DataFrame:
    """Return only the panel rows needed to compute each country's final decline and last value.

    Each record is kept from its last non-decreasing pair of values onward. A country's final
    decline streak cannot extend back past such a pair, regardless of its other records, so the
    results match those on the full panel while using a small fraction of its rows.
    ``observations`` is the number of panel rows that each output row represents.
    """
    non_decreasing_indexes = (
        "transform(values, (value, at) -> if(value <= get(values, at + 1), at, 0))"
    )
    with_offset = series.withColumn(
        "skipped", expr(f"array_max({non_decreasing_indexes})")
    )
    tail_values = posexplode_outer(expr("slice(values, skipped + 1, size(values))"))
    return (
        with_offset.select("*", tail_values.alias("position", "value"))
        .filter("value IS NOT NULL")
        .selectExpr(
            "* EXCEPT (years, values, skipped, position, value)",
            "years[skipped + position] AS year",
            "value",
            "if(position = 0, skipped + 1, 1) AS observations",
        )
    )

"""Yearly totals used as input to the time series, distribution and model jobs.

Totals contain the key columns, ``year``, ``gdp_usd`` and ``observations``. Each country has at most
one total per year regardless of its input row count, so per-country window partitions stay small.
"""

from collections.abc import Container, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, transform

from macropanel.columns import ID_COLUMNS
from macropanel.functions.numbers import to_number
from macropanel.operators.cleaning import trim_keys, to_wide_records, get_year_columns
from macropanel.operators.filters import is_country
from macropanel.operators.staging import with_columns_evaluated_once


def yearly_totals(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum a panel by key and year, including duplicate rows, all indicators and null keys."""
    return panel.groupBy(*keys, "year").agg(
        F.sum("value").alias("gdp_usd"), count("*").alias("observations")
    )


def country_totals(panel: DataFrame) -> DataFrame:
    """Return one total per country and year, excluding bloc rows and unnamed countries."""
    return yearly_totals(panel.filter(is_country()), ["country_name"])


def _aggregate_year_arrays(
    wide: DataFrame,
    keys: Sequence[str | Column],
    aggregates: dict[str, str],
    years: Container[int] | None,
    where: Column | None,
) -> DataFrame:
    """Return one row per key, with an array of per-year values for each aggregate."""
    records = trim_keys(to_wide_records(wide, years))
    if where is not None:
        records = records.filter(where)
    # Use one null cell when there are no year columns, so the array types can still be inferred.
    positions = range(max(1, len(get_year_columns(wide, years))))
    cell_exprs = [
        f"if(get(numbers, {i}) > 0, get(numbers, {i}), NULL)" for i in positions
    ]
    agg_exprs = (
        expr(
            f"array({', '.join(template.format(value=cell) for cell in cell_exprs)}) AS {name}"
        )
        for name, template in aggregates.items()
    )
    parsed = with_columns_evaluated_once(records, numbers=transform("cells", to_number))
    return parsed.groupBy(*keys).agg(*agg_exprs)


def aggregate_wide(
    wide: DataFrame,
    keys: Sequence[str | Column],
    aggregates: dict[str, str],
    years: Container[int] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Aggregate a wide table's valid cells by key and year, then unpivot the result.

    Aggregating first shuffles one row per key instead of one per key and year. The result stays
    partitioned by ``keys``, so windows and aggregations over those keys need no further shuffle.

    Args:
        wide: The raw wide-format table.
        keys: The grouping keys. ID columns are trimmed as in the panel.
        aggregates: SQL aggregate templates by output column name. The ``{value}`` placeholder is
            the cell value, or null if the cell is invalid.
        years: The years to read. Defaults to all years.
        where: A filter condition on the trimmed ID columns.

    Returns:
        One row per key and year with at least one valid cell, containing the sum ``gdp_usd`` and
        the requested aggregates.
    """
    aggregates = {"gdp_usd": "sum({value})", **aggregates}
    years_sql = ", ".join(map(str, get_year_columns(wide, years).values()))
    return (
        _aggregate_year_arrays(wide, keys, aggregates, years, where)
        .selectExpr(
            "*",
            f"posexplode(CAST(array({years_sql}) AS array<int>)) AS (position, year)",
        )
        .selectExpr(
            f"* EXCEPT (position, {', '.join(aggregates)})",
            *(f"{name}[position] AS {name}" for name in aggregates),
        )
        .filter("gdp_usd IS NOT NULL")
    )


def wide_totals(
    wide: DataFrame,
    keys: Sequence[str],
    years: Container[int] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Compute ``yearly_totals`` directly from a wide table; see ``aggregate_wide``."""
    return aggregate_wide(wide, keys, {"observations": "count({value})"}, years, where)


def wide_country_totals(
    wide: DataFrame, years: Container[int] | None = None
) -> DataFrame:
    """Compute ``country_totals`` directly from a wide table, partitioned by country."""
    return wide_totals(wide, ["country_name"], years, is_country())


def clean_wide(wide: DataFrame, years: Sequence[int]) -> DataFrame:
    """Sum the valid cells grouped by the ID columns, with one ``yYYYY`` column per year."""
    index_by_year = {
        year: i for i, year in enumerate(get_year_columns(wide, years).values())
    }
    sums = _aggregate_year_arrays(
        wide, ID_COLUMNS, {"sums": "sum({value})"}, years, None
    )
    year_exprs = (
        f"get(sums, {index_by_year.get(year, -1)}) AS y{year}" for year in years
    )
    return sums.filter("array_max(sums) IS NOT NULL").selectExpr(
        *ID_COLUMNS, *year_exprs
    )

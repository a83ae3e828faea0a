"""Unpivot and clean a wide table into a long-format panel without a shuffle."""

import re
from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnan, posexplode_outer

from macropanel.columns import ID_COLUMNS, ID_HEADER_TO_COLUMN, STRIPPED_COLUMNS
from macropanel.functions.numbers import to_number
from macropanel.functions.text import strip
from macropanel.operators.staging import with_columns_evaluated_once


def strip_headers(wide_df: DataFrame) -> DataFrame:
    """Trim whitespace from column names, keeping the first of any resulting duplicates."""
    first_positions: dict[str, int] = {}
    for position, name in enumerate(wide_df.columns):
        first_positions.setdefault(name.strip(), position)
    if list(first_positions) == wide_df.columns:
        return wide_df
    positional_df = wide_df.toDF(
        *(f"c{position}" for position in range(len(wide_df.columns)))
    )
    selected_df = positional_df.select(
        *(f"c{position}" for position in first_positions.values())
    )
    return selected_df.toDF(*first_positions)


def _has_canonical_id_columns(wide_df: DataFrame) -> bool:
    return set(ID_COLUMNS) <= {name.strip() for name in wide_df.columns}


def get_year_columns(
    wide_df: DataFrame, years: Container[int] | None = None
) -> dict[str, int]:
    """Map the trimmed year headers of a wide table to their years, in ascending order.

    Supports both file headers (``Country Name``, ``1960``) and those of stored tables, which must
    be valid identifiers (``country_name``, ``y1960``). If a year has multiple headers, the first is
    used. Pass ``years`` to filter the result.
    """
    pattern = re.compile(
        "y?([0-9]{1,9})" if _has_canonical_id_columns(wide_df) else "([0-9]{1,9})"
    )
    matches = filter(
        None, (pattern.fullmatch(name.strip()) for name in wide_df.columns)
    )
    header_by_year = {int(match[1]): match[0] for match in reversed(list(matches))}
    return {
        header_by_year[year]: year
        for year in sorted(header_by_year)
        if years is None or year in years
    }


def _rename_case_conflicts(wide_df: DataFrame, required: set[str]) -> DataFrame:
    """Rename columns that differ from a required one only in case, to avoid ambiguous references."""
    required_lower = {name.lower() for name in required}
    names = [
        name if name in required or name.lower() not in required_lower else "ignored"
        for name in wide_df.columns
    ]
    return wide_df if names == wide_df.columns else wide_df.toDF(*names)


def to_wide_records(
    wide_df: DataFrame, years: Container[int] | None = None
) -> DataFrame:
    """Return one row per series: ``row_id``, five ID columns and parallel ``years``/``cells`` arrays.

    All other columns are dropped, as are year columns outside ``years``, so a columnar source can
    prune them. If the table has no ``row_id``, one is generated in row order.

    Raises:
        ValueError: If one of the five ID columns is missing, or ``row_id`` has a non-integer type.
    """
    wide_df = strip_headers(wide_df)
    id_headers = (
        ID_COLUMNS if _has_canonical_id_columns(wide_df) else tuple(ID_HEADER_TO_COLUMN)
    )
    if not set(id_headers) <= set(wide_df.columns):
        missing = min(
            (
                {*names} - {*wide_df.columns}
                for names in (ID_HEADER_TO_COLUMN, ID_COLUMNS)
            ),
            key=len,
        )
        raise ValueError(f"The table lacks the id columns {sorted(missing)}")
    year_columns = get_year_columns(wide_df, years)
    id_type = dict(wide_df.dtypes).get("row_id")
    if id_type and not re.fullmatch(r"(tiny|small|big)?int|decimal\(\d+,0\)", id_type):
        raise ValueError(f"row_id must be a whole number, but its type is {id_type}")
    wide_df = _rename_case_conflicts(wide_df, {"row_id", *id_headers, *year_columns})
    cells_sql = ", ".join(f"string(`{name}`)" for name in year_columns)
    return wide_df.selectExpr(
        (
            "bigint(row_id) AS row_id"
            if id_type
            else "monotonically_increasing_id() AS row_id"
        ),
        *(
            f"string(`{header}`) AS {name}"
            for header, name in zip(id_headers, ID_COLUMNS)
        ),
        f"CAST(array({', '.join(map(str, year_columns.values()))}) AS array<int>) AS years",
        f"CAST(array({cells_sql}) AS array<string>) AS cells",
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode records into one row per record and year, with the cell text in ``raw_value``."""
    # With an inner explode, Spark would evaluate the array a second time to filter out empty ones.
    return (
        records.select("*", posexplode_outer("years").alias("position", "year"))
        .filter(col("year").isNotNull())
        .withColumn("raw_value", get("cells", "position"))
        .drop("years", "cells", "position")
    )


def trim_keys(df: DataFrame) -> DataFrame:
    """Trim country name, country code and continent. Whitespace-only keys become empty strings."""
    return df.withColumns({name: strip(col(name)) for name in STRIPPED_COLUMNS})


def coerce_numeric(cells: DataFrame) -> DataFrame:
    """Parse ``raw_value`` into a numeric ``value`` column, which is null if parsing fails."""
    return with_columns_evaluated_once(cells, value=to_number(col("raw_value")))


def drop_invalid(cells: DataFrame) -> DataFrame:
    """Keep rows whose ``value`` is positive and not NaN."""
    return cells.filter((col("value") > 0) & ~isnan("value"))


def unpivot_years(wide_df: DataFrame, years: Container[int] | None = None) -> DataFrame:
    """Unpivot to one row per cell with its raw and parsed values, without filtering or trimming."""
    return coerce_numeric(explode_cells(to_wide_records(wide_df, years)))


def clean_records(records: DataFrame) -> DataFrame:
    """Convert records to a cleaned panel. Keys are trimmed once per record, before the explode."""
    cells = coerce_numeric(explode_cells(trim_keys(records)))
    return drop_invalid(cells).drop("raw_value")


def clean(wide_df: DataFrame, years: Container[int] | None = None) -> DataFrame:
    """Convert a batch or streaming wide table to a panel with one row per positive numeric cell.

    Duplicates, null keys, all indicators and aggregate rows are kept, since each analysis handles
    them differently. Pass ``years`` to read only those year columns.
    """
    return clean_records(to_wide_records(wide_df, years))

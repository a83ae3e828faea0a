"""Data quality checks for dropped cells, duplicate observations and gaps in series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    size,
    when,
)

from macropanel.columns import CELL_KEY, FILE_ORDER, get_source_order_columns
from macropanel.operators.cells import deduplicate_cells, with_stored_value
from macropanel.operators.cleaning import (
    coerce_numeric,
    explode_cells,
    trim_keys,
    to_wide_records,
)
from macropanel.operators.filters import filter_by_countries, drop_null_keys

CELL_OUTCOMES = ("missing", "unparsed", "zero", "negative", "kept")


def classify_cells(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table and label each cell with a cleaning ``outcome`` in ``CELL_OUTCOMES``."""
    value = col("value")
    outcome = (
        when(value > 0, "kept")
        .when(value < 0, "negative")
        .when(value == 0, "zero")
        .when(col("raw_value").isNull(), "missing")
        .otherwise("unparsed")
    )
    cells = coerce_numeric(explode_cells(trim_keys(to_wide_records(wide_df))))
    return cells.withColumn("outcome", outcome)


def cell_quality_audit(cells: DataFrame) -> DataFrame:
    """Count the outcomes of ``classify_cells`` per continent and year."""
    counts = (
        count_if(col("outcome") == name).alias(f"{name}_cells")
        for name in CELL_OUTCOMES
    )
    return cells.groupBy("continent", "year").agg(count("*").alias("cells"), *counts)


def dropped_cells(cells: DataFrame) -> DataFrame:
    """Return the ``classify_cells`` rows with a non-null but invalid value, for manual review."""
    return cells.filter(~col("outcome").isin("kept", "missing")).select(
        "row_id", "year", "raw_value", col("outcome").alias("reason")
    )


def duplicate_observations(panel: DataFrame) -> DataFrame:
    """Find country-years with multiple observations, which inflate rankings and distort growth.

    The distinct counts include the counted values in the shuffle key, which spreads a skewed
    country across partitions.
    """
    return (
        drop_null_keys(panel, "country_name")
        .groupBy("country_name", "year")
        .agg(
            count("*").alias("observations"),
            count_distinct("value").alias("distinct_values"),
            count_distinct("country_code").alias("distinct_codes"),
            count_distinct("indicator_code").alias("distinct_indicators"),
            F.min("row_id").alias("first_row_id"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("observations") > 1)
    )


def find_duplicate_name_records(wide_df: DataFrame) -> DataFrame:
    """Find records that share a trimmed country name; only these can hold duplicate observations."""
    records = trim_keys(to_wide_records(wide_df))
    duplicate_names = records.groupBy("country_name").count().filter(col("count") > 1)
    return filter_by_countries(records, duplicate_names)


def series_coverage(series: DataFrame) -> DataFrame:
    """Summarize the year range and gaps of each cleaned series, without a shuffle."""
    gap_lengths = "transform(years, (year, at) -> get(years, at + 1) - year - 1)"
    return series.withColumn(
        "gaps", expr(f"filter({gap_lengths}, gap -> gap > 0)")
    ).select(
        *get_source_order_columns(series),
        "country_name",
        size("years").alias("valid_years"),
        array_min("years").alias("first_year"),
        array_max("years").alias("last_year"),
        size("gaps").alias("gap_count"),
        coalesce(array_max("gaps"), lit(0)).alias("longest_gap"),
    )


def reconcile_deliveries(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the cells of a delivered panel that are new or differ from the stored series.

    ``stored`` is the output of ``deduplicate_series``.
    """
    delivered_cells = delivered.select(
        *CELL_KEY, *FILE_ORDER, col("value").alias("delivered_value")
    )
    status = when(isnull("stored_value"), "new").otherwise("changed")
    return (
        with_stored_value(deduplicate_cells(delivered_cells), stored, "stored_value")
        .filter("delivered_value IS DISTINCT FROM stored_value")
        .select(
            *CELL_KEY,
            status.alias("status"),
            "file_id",
            "delivered_value",
            "stored_value",
        )
    )

"""Column names and constants for the data model.

A *wide table* has one row per series and one column per year. *Records* are the same rows with the
year columns packed into the parallel arrays ``years`` and ``cells``, oldest first, so that sources
covering different years share one schema. *Series* are cleaned records. The *panel* has one row per
valid cell. *Totals* have one value per country and year.
"""

from pyspark.sql import DataFrame

# The five required source headers, mapped to their column names.
ID_HEADER_TO_COLUMN = {
    "Country Name": "country_name",
    "Country Code": "country_code",
    "Indicator Name": "indicator_name",
    "Indicator Code": "indicator_code",
    "Continent": "continent",
}
ID_COLUMNS = tuple(ID_HEADER_TO_COLUMN.values())

# ID columns stripped of whitespace during cleaning. Indicator columns pass through unchanged.
STRIPPED_COLUMNS = ("country_name", "country_code", "continent")

# Continent value that marks aggregate (bloc) rows, which are already totals of other rows.
AGGREGATE_LABEL = "Global"

# Natural keys of a series and of a single cell, stable across deliveries and revisions.
SERIES_KEY = ("country_code", "indicator_code")
CELL_KEY = (*SERIES_KEY, "year")

TABLE_ORDER = ("row_id",)
FILE_ORDER = ("file_id", "record_no")
# CSV and JSON files are numbered independently, so the format is needed as a tiebreaker.
MIXED_FILE_ORDER = (*FILE_ORDER, "source_format")


def get_source_order_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that define each row's position in its source.

    They are used to order observations within a country and year. A store with one row per cell
    no longer has a source order, so it falls back to the series key.
    """
    for order_columns in (TABLE_ORDER, MIXED_FILE_ORDER, FILE_ORDER, SERIES_KEY):
        if set(order_columns) <= set(df.columns):
            return order_columns
    raise ValueError(
        f"Expected the columns {TABLE_ORDER} or {FILE_ORDER}, got {df.columns}"
    )

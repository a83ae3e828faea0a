"""The results of a run, as passed to a sink, and their schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from macropanel.settings import SETTINGS_SCHEMA, Settings
from macropanel.sources.tables import create_small_df

COLUMN_TYPES = {
    "rank": "int",
    "country_name": "string",
    "continent": "string",
    "year": "int",
    "gdp_usd": "double",
    "value": "double",
    "growth_rate_pct": "double",
    "avg_gdp_usd": "double",
    "total_gdp_usd": "double",
    "gdp_start": "double",
    "gdp_end": "double",
    "winner": "string",
    "last_year": "int",
    "last_gdp_usd": "double",
    "years_of_decline": "int",
    "contribution_pct": "double",
}
STACKED_SCHEMA = ", ".join(["analysis string", *map(" ".join, COLUMN_TYPES.items())])

# The eight analyses in report order, mapped to their output columns.
ANALYSES = {
    "top_10": ("rank", "country_name", "gdp_usd"),
    "bottom_10": ("rank", "country_name", "gdp_usd"),
    "growth_rate": ("country_name", "year", "value", "growth_rate_pct"),
    "avg_continent": ("continent", "avg_gdp_usd"),
    "global_trend": ("year", "total_gdp_usd"),
    "fastest": ("continent", "gdp_start", "gdp_end", "growth_rate_pct", "winner"),
    "decline": (
        "country_name",
        "continent",
        "last_year",
        "last_gdp_usd",
        "years_of_decline",
    ),
    "contribution": ("continent", "total_gdp_usd", "contribution_pct"),
}


@dataclass(frozen=True)
class Results:
    """The result DataFrames of a run. They are lazy, so a sink computes only those it uses.

    Attributes:
        settings: The resolved settings of the run.
        tables: The eight tables of ``ANALYSES``, each sorted in report order.
        latest_growth: Each country's latest growth rate, which reports and charts show instead of
            the full ``growth_rate`` table.
    """

    settings: Settings
    tables: Mapping[str, DataFrame]
    latest_growth: DataFrame

    @property
    def config(self) -> DataFrame:
        """The settings as a single-row DataFrame."""
        return create_small_df(
            self.latest_growth.sparkSession, [vars(self.settings)], SETTINGS_SCHEMA
        )


def get_table_schema(analysis: str) -> str:
    """Return the DDL schema of an analysis table, which applies even if the table is empty."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in ANALYSES[analysis])


def union_tables(
    tables: Mapping[str, DataFrame], *, by: Sequence[str] = ()
) -> DataFrame:
    """Union the tables, labelling rows by ``analysis`` and filling missing columns with nulls."""

    def align_schema(analysis: str) -> DataFrame:
        columns = (
            (
                name
                if name in ANALYSES[analysis]
                else f"CAST(NULL AS {data_type}) AS {name}"
            )
            for name, data_type in COLUMN_TYPES.items()
        )
        return tables[analysis].selectExpr(*by, f"'{analysis}' AS analysis", *columns)

    return reduce(DataFrame.union, map(align_schema, tables))

"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from macropanel.queries.sql import build_equivalent_sql
from macropanel.sinks import batches
from macropanel.sources.tables import create_small_df

PANEL_SCHEMA = (
    "row_id bigint, country_name string, continent string, year int, value double"
)
TOTALS_SCHEMA = "country_name string, year int, gdp_usd double"


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    column_names = create_small_df(spark, [], schema).columns
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def create_panel_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a panel from (name, continent, year, value) tuples, with row IDs in input order."""
    return create_df(
        spark, ((row_id, *row) for row_id, row in enumerate(rows)), PANEL_SCHEMA
    )


def create_totals_df(
    spark: SparkSession, series: dict[str, Sequence], first_year: int = 2000
) -> DataFrame:
    """Create country totals from a list of yearly values per country; ``None`` skips a year."""
    rows = (
        (name, year, float(total))
        for name, totals in series.items()
        for year, total in enumerate(totals, first_year)
        if total is not None
    )
    return create_df(spark, rows, TOTALS_SCHEMA)


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to tuples, preserving row order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*rows.to_pydict().values())
    return [tuple(row) for row in rows]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("gdp_wide", "gdp_revisions"):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL equivalent of the named query in DuckDB."""
    return run_sql(build_equivalent_sql(name), data_dir)


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_options = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_before_commit() -> Iterator[None]:
    """Make the enclosed job fail after writing a batch but before writing its commit marker."""

    def inject_failure(*_):
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="for the test"
    ):
        patch.setattr(batches, "write_text", inject_failure)
        yield


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected, *, ordered: bool = False) -> None:
    """Assert that two tables match, tolerating floating-point error from summation order."""
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

"""Test corpus queries that have a SQL equivalent against its results in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from macropanel.llm import queries, sql
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.url_verdicts: sql.URL_VERDICTS,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES,
    queries.without_repeated_substrings: sql.WITHOUT_REPEATED_SUBSTRINGS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "pages"):
            connection.read_parquet(
                str(Path(sample_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, sample_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)

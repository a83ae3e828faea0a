"""Test that every query runs on empty tables and on extreme double values."""

import random

import pytest

from macropanel.queries import catalog
from tests import odd_tables

EXTREME_CELLS = ["inf", "Infinity", "-inf", "1e308", "1.7e308", "5e-324", "1e-300", "1"]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    for name in odd_tables.SCHEMAS:
        odd_tables.write_part_files(table_dir, name, [])
    return str(table_dir)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("extreme")
    rng = random.Random(0)
    wide_rows = odd_tables.generate_wide_rows(rng, 60)
    for row in wide_rows:
        years = rng.sample(odd_tables.YEARS, rng.choice([0, 5, 65]))
        row |= {f"y{year}": rng.choice(EXTREME_CELLS) for year in years}
    wide_rows[0]["row_id"], wide_rows[1]["row_id"] = 2**63 - 1, -(2**63)
    tables = odd_tables.generate_edge_case_rows() | {
        "gdp_wide": wide_rows,
        "csv_files": odd_tables.generate_file_rows(rng, wide_rows, "csv"),
        "json_files": odd_tables.generate_file_rows(rng, wide_rows, "json"),
        "gdp_revisions": odd_tables.generate_revision_rows(rng, wide_rows, 300),
    }
    for name, rows in tables.items():
        odd_tables.write_part_files(table_dir, name, rows)
    return str(table_dir)


@pytest.mark.parametrize("name", catalog())
def test_query_runs_on_extreme_and_empty_tables(spark, extreme_dir, empty_dir, name):
    extreme, empty = (
        catalog()[name](spark, table_dir).toArrow()
        for table_dir in (extreme_dir, empty_dir)
    )
    assert len(empty) == 0
    assert (empty.schema.names, empty.schema.types) == (
        extreme.schema.names,
        extreme.schema.types,
    )

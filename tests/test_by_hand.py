"""Query tests with hand-computed results on synthetic rows: ties, gaps, null keys, withdrawals."""

import math
from datetime import date, datetime, timedelta

import pytest

from macropanel.queries import catalog
from tests.odd_tables import write_part_files
from tests.support import assert_same_rows

JANUARY = datetime(2026, 1, 15)
FEBRUARY = datetime(2026, 2, 1)


def make_wide_row(name, cells, continent="Asia", code="ALB"):
    """Build a wide-format row. ``cells`` is a dict keyed by year or a list starting at 2000."""
    year_values = cells.items() if isinstance(cells, dict) else enumerate(cells, 2000)
    id_fields = {"country_name": name, "country_code": code, "indicator_code": "NY"}
    return (
        id_fields
        | {"continent": continent}
        | {f"y{year}": str(cell) for year, cell in year_values}
    )


def make_revision_row(revision_id, year, text, published_at, late_days=0, **overrides):
    timestamps = {
        "published_at": published_at,
        "received_at": published_at + timedelta(days=late_days),
    }
    revision_fields = {"revision_id": revision_id, "obs_year": year, "raw_value": text}
    return make_wide_row("Alba", []) | revision_fields | timestamps | overrides


INPUT_TABLES = {
    # Alba's yearly totals: 100, 200, 100, 50, 50, missing, 200, 150.
    "history": [
        make_wide_row("Alba", [60, 200, 100, 50, 50, "..", 200, 150]),
        make_wide_row(" Alba", [40], None),
        make_wide_row("Lone", [5]),
        make_wide_row("World", [9, 8], "Global"),
        make_wide_row(None, [9, 8]),
    ],
    "swings": [
        make_wide_row("Middle", [1, 2] * 5 + [1]),
        make_wide_row("Wild", [1, 4] * 5 + [1]),
        make_wide_row("Flat", [3] * 11),
        make_wide_row("Slip", dict(enumerate([1, 2] * 4 + [1, 10], 1970))),
    ],
    "doubling": [
        make_wide_row("Alba", {2015: 1, 2017: 4, 2018: 8, 2019: 16, 2020: 32, 2021: 7})
    ],
    "continents": [
        make_wide_row("Alba", {2000: 100, 2020: 300}),
        make_wide_row("Brel", {2000: 100}),
        make_wide_row("Cor", {2020: 100}),
        make_wide_row("Esk", {2000: 200, 2001: 50, 2020: 250}, "Europe"),
        make_wide_row(None, {2000: 100, 2020: 350}, "Europe"),
        make_wide_row("Hox", {2000: 7}, None),
        make_wide_row("World", {2000: 1000}, "Global"),
    ],
    "classes": [
        make_wide_row("Alba", {2000: "1e6", 2010: "1e9"}),
        make_wide_row("Brel", {2000: 999_999, 2010: "1e12"}),
        make_wide_row("Cor", {2000: 5}),
    ],
    "repeats": [
        make_wide_row("Alba", {1999: 1, 2015: 5, 2021: 1}, " Asia "),
        make_wide_row("Alba", {2015: "5.0"}, "ASIA", None),
        make_wide_row("Alba", {2015: 7, 2021: 2}, None, " ALB"),
        make_wide_row("Abe", {2015: 2}),
        make_wide_row("Abe", {2015: 3}, code=""),
    ],
    "falls": [
        make_wide_row("Alba", [1, 9, 8, 0, 7, 6, 5, 4]),
        make_wide_row("Flat", [9, 8, 7, 7, 6, 5, 4]),
    ],
    "revised": [make_wide_row("Alba", [100, 100, 100])],
}
# 2000 is revised three times, twice with the same timestamp. 2001 is withdrawn and 2003 is added.
REVISIONS = [
    make_revision_row(3, 2000, "220", FEBRUARY, continent="Europe"),
    make_revision_row(2, 2000, "55", FEBRUARY),
    make_revision_row(1, 2000, "110", JANUARY, late_days=100),
    *[make_revision_row(4, 2001, "..", JANUARY, late_days=2)] * 2,
    make_revision_row(5, 2003, "30", JANUARY, late_days=1),
    make_revision_row(6, 2002, "999", JANUARY, country_code=None),
]

# Query name -> (input table, filter applied to the result, expected rows).
EXPECTED_RESULTS = {
    "annual_growth": (
        "history",
        "true",
        [
            ("Alba", 2001, 200, 100),
            ("Alba", 2002, 100, -50),
            ("Alba", 2003, 50, -50),
            ("Alba", 2004, 50, 0),
            ("Alba", 2007, 150, -25),
        ],
    ),
    "compound_growth": (
        "history",
        "true",
        [
            ("Alba", 2000, 2007, 100, 150, 100 * 1.5 ** (1 / 7) - 100),
        ],
    ),
    "rolling_growth": (
        "history",
        "year IN (2001, 2004, 2007)",
        [
            ("Alba", 2001, 1, 100, None),
            ("Alba", 2004, 4, 0, math.sqrt(5000)),
            ("Alba", 2007, 3, -25, 25),
        ],
    ),
    "decline_streaks": (
        "history",
        "true",
        [
            ("Alba", 2002, 2003, 2, -75, False),
            ("Alba", 2007, 2007, 1, -25, True),
        ],
    ),
    "drawdown_recovery": ("history", "true", [("Alba", 2001, 2003, -75, 2006)]),
    "fill_gaps": (
        "history",
        "is_filled OR country_name <> 'Alba'",
        [
            ("Alba", 2005, 125, True),
            ("Lone", 2000, 5, False),
        ],
    ),
    "series_coverage": (
        "history",
        "row_id < 3",
        [
            (1, "Alba", 7, 2000, 2007, 1, 1),
            (2, "Alba", 1, 2000, 2000, 0, 0),
        ],
    ),
    "growth_outliers": (
        "swings",
        "true",
        [("Slip", 1979, 900, 100, 0.6745 * 800 / 150)],
    ),
    "growth_comovement": (
        "swings",
        "true",
        [
            ("Flat", 10, None, 0),
            ("Middle", 10, 1, 1),
            ("Wild", 10, 1, 2.5),
        ],
    ),
    "trend_forecast": (
        "doubling",
        "year IN (2021, 2025)",
        [
            ("Alba", 2021, 64, 2, 7),
            ("Alba", 2025, 1024, 2, None),
        ],
    ),
    "trend_reconciliation": (
        "continents",
        "true",
        [
            (2000, 1000, 7, 100, 400, 1507),
            (2001, 0, 0, 0, 50, 50),
            (2020, 0, 0, 350, 650, 1000),
        ],
    ),
    "rankings_every_year": (
        "continents",
        "continent = 'Asia' AND rank = 1",
        [
            ("Asia", 2000, "bottom", 1, "Alba", 100),
            ("Asia", 2000, "top", 1, "Alba", 100),
            ("Asia", 2020, "bottom", 1, "Cor", 100),
            ("Asia", 2020, "top", 1, "Alba", 300),
        ],
    ),
    "rank_movers": (
        "continents",
        "true",
        [
            ("Alba", 100, 300, 2, 1, 1),
            ("Brel", 100, None, 3, None, None),
            ("Cor", None, 100, None, 3, None),
            ("Esk", 200, 250, 1, 2, -1),
            ("Hox", 7, None, 4, None, None),
        ],
    ),
    "continent_share_by_year": (
        "continents",
        "continent = 'Europe'",
        [
            ("Europe", 2000, 300, 60, None),
            ("Europe", 2001, 50, 100, 40),
            ("Europe", 2020, 600, 60, None),
        ],
    ),
    "country_growth_contribution": (
        "continents",
        "true",
        [
            ("Asia", "Alba", 100, 300, 100),
            ("Asia", "Brel", 100, 0, -50),
            ("Asia", "Cor", 0, 100, 50),
            ("Europe", None, 100, 350, 250 / 3),
            ("Europe", "Esk", 200, 250, 50 / 3),
        ],
    ),
    "gdp_rollup": (
        "continents",
        "decade IS NULL",
        [
            ("all", None, None, 10, 5, 1557, 155.7),
            ("continent", None, None, 1, 1, 7, 7),
            ("continent", "Asia", None, 4, 3, 600, 150),
            ("continent", "Europe", None, 5, 1, 950, 190),
        ],
    ),
    "fastest_continent_all_ranges": (
        "continents",
        "true",
        [
            (2000, 2001, "Europe", -83.33, True),
            (2000, 2020, "Asia", 100, True),
            (2000, 2020, "Europe", 100, False),
            (2001, 2020, "Europe", 1100, True),
        ],
    ),
    "like_for_like_growth": (
        "continents",
        "true",
        [
            ("Asia", 1, 1, 1, 100, 300, 200),
            ("Europe", 1, 0, 0, 200, 250, 25),
        ],
    ),
    "gdp_concentration": (
        "continents",
        "continent = 'Asia'",
        [
            ("Asia", 2000, 2, 100, 100, 0.5, 0),
            ("Asia", 2020, 2, 200, 100, 0.625, 0.25),
        ],
    ),
    "stream_global_trend": (
        "continents",
        "true",
        [(2000, 5, 507), (2001, 1, 50), (2020, 4, 1000)],
    ),
    "size_class_transitions": (
        "classes",
        "start_year = 2000",
        [
            (2000, "M", "B", 1, 100),
            (2000, "small", "T", 1, 50),
            (2000, "small", "none", 1, 50),
        ],
    ),
    "duplicate_observations": (
        "repeats",
        "year = 2015",
        [
            ("Abe", 2015, 2, 2, 2, 1, 4, 2, 3),
            ("Alba", 2015, 3, 2, 1, 1, 1, 5, 7),
        ],
    ),
    "panel_slice": (
        "repeats",
        "row_id < 4",
        [(1, "Alba", "ALB", None, "NY", "Asia", 2015, 5)],
    ),
    "latest_per_country": (
        "repeats",
        "true",
        [
            ("Abe", "", None, "NY", "Asia", 2015, 3),
            ("Alba", "ALB", None, "NY", "Asia", 2021, 2),
        ],
    ),
    "stream_top_countries": (
        "repeats",
        "true",
        [
            ("ASIA", 1, "Alba", 5),
            ("Asia", 1, "Abe", 5),
            ("Asia", 2, "Alba", 5),
        ],
    ),
    "linked_country_totals": (
        "repeats",
        "true",
        [
            ("Abe", 1999, "Alba", 1, 1, 0),
            ("Abe", 2015, "Abe", 5, 2, 17),
            ("Abe", 2021, "Alba", 3, 1, 0),
        ],
    ),
    "declining_country_history": (
        "falls",
        "year IN (2000, 2003, 2007)",
        [
            (1, "Alba", "Asia", 2000, 1),
            (1, "Alba", "Asia", 2007, 4),
        ],
    ),
    "merge_revisions": (
        "revised",
        "true",
        [
            ("ALB", "NY", 2000, "Alba", "Europe", 220, 3),
            ("ALB", "NY", 2002, "Alba", "Asia", 100, None),
            ("ALB", "NY", 2003, "Alba", "Asia", 30, 5),
        ],
    ),
    "revision_history": (
        "revised",
        "revision_id <> 5",
        [
            (1, "ALB", "NY", 2000, 1, JANUARY, FEBRUARY, 110, None),
            (2, "ALB", "NY", 2000, 2, FEBRUARY, FEBRUARY, 55, -50),
            (3, "ALB", "NY", 2000, 3, FEBRUARY, None, 220, 300),
            (4, "ALB", "NY", 2001, 1, JANUARY, None, None, None),
        ],
    ),
    "trend_by_vintage": (
        "revised",
        "year < 2002 AND month(as_of) < 4",
        [
            (date(2026, 1, 1), 2000, 1, 100),
            (date(2026, 1, 1), 2001, 1, 100),
            (date(2026, 2, 1), 2000, 1, 110),
            (date(2026, 3, 1), 2000, 1, 220),
        ],
    ),
    "revision_bias": (
        "revised",
        "true",
        [
            ("Asia", 1, 0, 0, 1, None, None),
            ("Europe", 1, 1, 0, 0, 120, 120),
        ],
    ),
    "revision_impact_job": (
        "revised",
        "true",
        [
            ("avg_continent", "Asia", "both", 100, 65),
            ("avg_continent", "Europe", "entered", None, 220),
            ("contribution", "Asia", "both", 100, 37.14),
            ("contribution", "Europe", "entered", None, 62.86),
            ("global_trend", "2000", "both", 100, 220),
            ("global_trend", "2001", "left", 100, None),
            ("global_trend", "2002", "both", 100, 100),
            ("global_trend", "2003", "entered", None, 30),
            ("growth_rate", "Alba", "both", 0, -70),
        ],
    ),
    "stream_revised_totals": (
        "revised",
        "true",
        [("Asia", 2003, 1, 30), ("Europe", 2000, 1, 220)],
    ),
    "stream_revision_activity": (
        "revised",
        "true",
        [
            (JANUARY.date(), "Asia", 4, 1, 2, 8_640_000),
            (FEBRUARY.date(), "Asia", 1, 0, 0, 0),
            (FEBRUARY.date(), "Europe", 1, 0, 0, 0),
        ],
    ),
    "stream_revision_alerts": (
        "revised",
        "true",
        [
            (1, "ALB", "NY", 2000, 100, 110, 10),
            (2, "ALB", "NY", 2000, 100, 55, -45),
            (3, "ALB", "NY", 2000, 100, 220, 120),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    table_name, condition, expected = EXPECTED_RESULTS[name]
    input_rows = [
        row | {"row_id": row_id}
        for row_id, row in enumerate(INPUT_TABLES[table_name], 1)
    ]
    write_part_files(tmp_path, "gdp_wide", input_rows)
    write_part_files(tmp_path, "gdp_revisions", REVISIONS)
    result_df = catalog()[name](spark, str(tmp_path)).filter(condition)
    assert_same_rows(result_df.orderBy(*result_df.columns), expected, ordered=True)

"""A yearly GDP index that is robust to changes in country coverage.

The two-way fixed effects model is log(total) = country effect + year effect. Demeaning by country
removes the country effect, leaving normal equations with one unknown per year. These are aggregated
over all countries in a single pass and solved exactly, without iterating over the data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.models.vectors import collect_country_series, flatten_lists
from macropanel.sources.tables import create_small_df

_TERMS_SCHEMA = (
    "year int, other_year int, weight double, deviation double, countries bigint"
)


def _compute_equation_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's normal equation terms, one row per pair of years that share a country."""
    for batch in batches:
        years, year_idx = np.unique(flatten_lists(batch["years"]), return_inverse=True)
        country_idx = np.asarray(pc.list_parent_indices(batch["years"]))
        log_totals = np.log(flatten_lists(batch["totals"]))
        series_lengths = np.bincount(country_idx)
        deviations = (
            log_totals
            - (np.bincount(country_idx, log_totals) / series_lengths)[country_idx]
        )
        incidence = np.zeros((len(batch), len(years)))
        incidence[country_idx, year_idx] = 1
        weights = incidence.T @ (incidence / series_lengths[:, None])
        row_idx, col_idx = np.nonzero(weights)
        on_diagonal = row_idx == col_idx
        yield pa.record_batch(
            {
                "year": years[row_idx],
                "other_year": years[col_idx],
                "weight": weights[row_idx, col_idx],
                "deviation": np.bincount(year_idx, deviations)[row_idx] * on_diagonal,
                "countries": np.bincount(year_idx)[row_idx] * on_diagonal,
            }
        )


def _label_connected_years(adjacency: np.ndarray) -> np.ndarray:
    """Label each year with the index of the earliest year in its connected component."""
    while not np.array_equal(reachable := adjacency @ adjacency, adjacency):
        adjacency = reachable
    return np.array([row.argmax() for row in adjacency], dtype=int)


def country_year_effects(totals: DataFrame) -> DataFrame:
    """Return the country count and GDP index per year.

    The index is 100 in the first year of each connected component of years.
    """
    sum_exprs = (
        F.sum(name).alias(name) for name in ("weight", "deviation", "countries")
    )
    terms = (
        collect_country_series(totals)
        .select("years", "totals")
        .mapInArrow(_compute_equation_terms, _TERMS_SCHEMA)
        .groupBy("year", "other_year")
        .agg(*sum_exprs)
        .toArrow()
    )
    years, year_idx = np.unique(terms["year"], return_inverse=True)
    weights = np.zeros((len(years), len(years)))
    weights[year_idx, np.searchsorted(years, terms["other_year"])] = terms["weight"]
    deviations = np.bincount(year_idx, terms["deviation"])
    country_counts = np.bincount(year_idx, terms["countries"]).astype(int)

    is_free = _label_connected_years(weights > 0) != np.arange(len(years))
    normal_matrix = np.diag(weights.sum(axis=1)) - weights
    effects = np.zeros(len(years))
    effects[is_free] = np.linalg.solve(
        normal_matrix[np.ix_(is_free, is_free)], deviations[is_free]
    )

    rows = (
        {"year": year, "countries": count, "gdp_index": gdp_index}
        for year, count, gdp_index in zip(years, country_counts, 100 * np.exp(effects))
    )
    return create_small_df(
        totals.sparkSession, rows, "year int, countries bigint, gdp_index double"
    )

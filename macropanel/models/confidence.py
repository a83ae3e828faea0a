"""Sensitivity of the fastest-growing continent to the sample of reporting countries.

Uses a Poisson bootstrap: in each resample, every country gets an independent weight with mean 1.
Weights are derived from hashes of the country and the resample, so they do not depend on
partitioning or retries. Each task emits only one row of partial sums per continent and resample.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, row_number, when, xxhash64

from macropanel.operators.continents import country_endpoint_totals

# The standard error of a probability is at most 0.5 / sqrt(num_resamples), here 0.011.
NUM_RESAMPLES = 2000

_ROW_BATCH_SIZE = 32
_DRAW_BITS = 16
_DRAWS_PER_HASH = 64 // _DRAW_BITS


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table from uniform draw to weight, using the inverse CDF of Poisson(1)."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
    uniform = (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    return np.searchsorted(cdf, uniform).astype(float)


def _generate_uniform_draws(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform 16-bit draws per seed using SplitMix64."""
    steps = np.arange(1, math.ceil(count / _DRAWS_PER_HASH) + 1, dtype=np.uint64)
    state = seeds.astype(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> 31)).view(np.uint16)[:, :count]


def _compute_weighted_sums(countries_df: DataFrame, num_resamples: int) -> DataFrame:
    """Count countries and sum weighted start and end GDP per partition, continent and resample."""

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        poisson_table = _build_poisson_table()
        sums = {}
        counts = {}
        for batch in batches:
            for continent, rows in batch.to_pandas().groupby("continent"):
                endpoints = rows[["gdp_start", "gdp_end"]].to_numpy()
                seeds = rows["seed"].to_numpy()
                counts[continent] = counts.get(continent, 0) + len(rows)
                total = sums.setdefault(continent, np.zeros((2, num_resamples)))
                for offset in range(0, len(rows), _ROW_BATCH_SIZE):
                    chunk = slice(offset, offset + _ROW_BATCH_SIZE)
                    total += endpoints[chunk].T @ poisson_table.take(
                        _generate_uniform_draws(seeds[chunk], num_resamples)
                    )
        for continent, (start, end) in sums.items():
            yield pa.record_batch(
                {
                    "continent": pa.repeat(continent, num_resamples),
                    "resample": np.arange(num_resamples),
                    "countries": np.full(num_resamples, counts[continent]),
                    "start": start,
                    "end": end,
                }
            )

    schema = (
        "continent string, resample bigint, countries bigint, start double, end double"
    )
    return countries_df.mapInArrow(resample_partition, schema)


def fastest_continent_confidence(
    panel_df: DataFrame,
    start_year: int,
    end_year: int,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the fraction of resamples in which each continent leads ``fastest_continent``."""
    country_name = col("country_name")
    row_seed = xxhash64(
        lit(seed), "continent", country_name.isNull(), country_name
    ).alias("seed")
    countries_df = country_endpoint_totals(panel_df, start_year, end_year).select(
        "continent", "gdp_start", "gdp_end", row_seed
    )
    start = col("start")
    end = col("end")
    growth = col("growth")
    rank_window = Window.partitionBy("resample").orderBy(
        growth.desc_nulls_last(), "continent"
    )
    return (
        _compute_weighted_sums(countries_df, num_resamples)
        .groupBy("continent", "resample")
        .agg(*(F.sum(column).alias(column) for column in ("countries", "start", "end")))
        .withColumn("growth", when((start > 0) & (end > 0), end / start))
        .withColumn("wins", growth.isNotNull() & (row_number().over(rank_window) == 1))
        .groupBy("continent", "countries")
        .agg(
            (count_if("wins") / num_resamples).alias("win_probability"),
            F.count(growth).alias("runs"),
        )
        .where(col("runs") > 0)
        .drop("runs")
    )

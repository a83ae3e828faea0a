"""Per-country time series vectors and the NumPy helpers that operate on them."""

import pickle
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    log,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)

from macropanel.functions.numbers import clip, is_finite
from macropanel.operators.filters import filter_years

# Clip outliers so that one misplaced decimal point cannot dominate a country's distances.
LOG_GROWTH_LIMIT = 0.5


def collect_country_series(totals: DataFrame) -> DataFrame:
    """Collect each country's finite ``totals`` and their ``years`` into arrays sorted by year."""
    return (
        totals.filter(is_finite(col("gdp_usd")))
        .groupBy("country_name")
        .agg(sort_array(collect_list(struct("year", "gdp_usd"))).alias("series"))
        .selectExpr("country_name", "series.year AS years", "series.gdp_usd AS totals")
    )


def build_growth_paths(totals: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Build a ``path`` of clipped log growth rates for each country with a total in every year."""
    num_steps = end_year - start_year
    if num_steps < 1:
        raise ValueError(
            f"A growth path needs at least two years, got {start_year} to {end_year}"
        )
    path = zip_with(
        F.slice("totals", 1, num_steps),
        F.slice("totals", 2, num_steps),
        lambda previous, current: clip(log(current / previous), LOG_GROWTH_LIMIT),
    )
    series_df = collect_country_series(filter_years(totals, start_year, end_year))
    return series_df.filter(size("totals") > num_steps).select(
        "country_name", path.alias("path")
    )


def flatten_lists(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a 1-D NumPy array."""
    return np.asarray(pc.list_flatten(list_array))


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return flatten_lists(list_array).reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute the pairwise squared Euclidean distances between two sets of points."""
    origin = other_points.mean(axis=0)
    points = points - origin
    other_points = other_points - origin
    distances = points @ (-2 * other_points.T)
    distances += np.square(other_points).sum(axis=1)
    distances += np.square(points).sum(axis=1)[:, None]
    return distances


def sum_by_label(points: np.ndarray, labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the points for each label from 0 to ``num_labels - 1``."""
    return np.column_stack(
        [np.bincount(labels, coords, num_labels) for coords in points.T]
    )


def sum_over_paths(
    paths: DataFrame, terms_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``terms_fn`` to each batch of paths in a single pass and return the flattened sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.ravel(
            sum((terms_fn(to_matrix(batch["path"])) for batch in batches), 0.0)
        )
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals})

    partial_sums_df = paths.select("path").mapInArrow(
        sum_partition, "slot bigint, total double"
    )
    return (
        partial_sums_df.groupBy("slot")
        .sum("total")
        .toArrow()
        .sort_by("slot")[1]
        .to_numpy()
    )


def summarise_partitions(
    df: DataFrame, summarise_fn: Callable[[Iterator[pa.RecordBatch]], object]
) -> dict[int, object]:
    """Collect a fixed-size summary of each non-empty partition, in ascending partition ID order."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            summary = pickle.dumps(summarise_fn(chain([first_batch], batches)))
            yield pa.record_batch({"summary": [summary]})

    summaries_df = df.mapInArrow(summarise_partition, "summary binary").select(
        spark_partition_id(), "summary"
    )
    return {
        partition_id: pickle.loads(summary)
        for partition_id, summary in sorted(summaries_df.collect())
    }

"""K-means clustering of country growth paths.

Each pass scans all paths once and advances all restarts together: first k-means++ initialisation,
then Lloyd's algorithm until every restart has converged. Sampling is based on hashes of the country
names, so the result does not depend on partitioning.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, struct, transform

from macropanel.functions.numbers import hash_to_fraction
from macropanel.models.vectors import sum_over_paths, sum_by_label, to_matrix
from macropanel.sources.tables import create_small_df
from macropanel.workspace import checkpoint

NUM_CLUSTERS = 6
NUM_RESTARTS = 12
MAX_PASSES = 300
# A restart has converged once at most this fraction of countries would change cluster.
CONVERGENCE_THRESHOLD = 0.02

_ASSIGNMENTS_SCHEMA = "country_name string, cluster_id int, distance double"
_PROFILES_SCHEMA = "cluster_id int, countries bigint, mean_path array<double>"


class Clustering(NamedTuple):
    """Each country's cluster and distance to its mean, and each cluster's size and mean path."""

    assignments: DataFrame
    profiles: DataFrame


class _KMeansFit(NamedTuple):
    """Cluster statistics for one iteration, including the number of reassigned paths."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float
    changed: int


def _squared_distances_to_centres(
    points: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return squared distances by centre and point, computed row-wise so equal paths tie exactly."""
    return np.array([np.square(points - centre).sum(axis=1) for centre in centres])


def _sample_next_centres(
    paths_df: DataFrame, centres: list[np.ndarray], seed: int
) -> np.ndarray | None:
    """Sample one path per restart, weighted by squared distance to its nearest existing centre."""

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, weights = to_matrix(batch["path"]), 1.0
            if centres:
                weights = np.array(
                    [
                        _squared_distances_to_centres(points, restart_centres).min(
                            axis=0
                        )
                        for restart_centres in np.stack(centres, 1)
                    ]
                ).T
            priority = weights / -np.log(to_matrix(batch["lots"]) * (1 - 2**-53))
            yield pa.record_batch(
                {
                    "restart": np.arange(priority.shape[1]),
                    "priority": priority.max(axis=0),
                    "path": batch["path"].take(priority.argmax(axis=0)),
                }
            )

    uniform_draws = transform(
        sequence(lit(1), lit(NUM_RESTARTS)),
        lambda restart: hash_to_fraction(
            lit(seed), lit(len(centres)), restart, "country_name"
        ),
    )
    samples = (
        paths_df.select("path", uniform_draws.alias("lots"))
        .mapInArrow(
            sample_candidates, "restart bigint, priority double, path array<double>"
        )
        .filter("priority > 0")
        .groupBy("restart")
        .agg(F.max(struct("priority", "path"))["path"])
        .collect()
    )
    return (
        np.array([path for _, path in sorted(samples)])
        if len(samples) == NUM_RESTARTS
        else None
    )


def _run_lloyd_iteration(
    paths_df: DataFrame, starts: Sequence[np.ndarray], earlier: Sequence[np.ndarray]
) -> list[_KMeansFit]:
    """Run one iteration per restart, given current (``starts``) and prior (``earlier``) centres."""

    def compute_partial_sums(points: np.ndarray) -> np.ndarray:
        totals = []
        for centres, previous_centres in zip(starts, earlier):
            distances = _squared_distances_to_centres(points, centres)
            labels = distances.argmin(axis=0)
            is_reassigned = labels != _squared_distances_to_centres(
                points, previous_centres
            ).argmin(axis=0)
            columns = np.column_stack(
                [points, np.ones(len(points)), distances.min(axis=0), is_reassigned]
            )
            totals.append(sum_by_label(columns, labels, len(centres)))
        return np.array(totals)

    fits = []
    shape = (len(starts), len(starts[0]), -1)
    for centres, totals in zip(
        starts, sum_over_paths(paths_df, compute_partial_sums).reshape(shape)
    ):
        sizes, costs, changed = totals[:, -3:].T
        means = totals[:, :-3] / np.maximum(sizes, 1)[:, None]
        cost = costs.sum() - sizes @ np.square(means - centres).sum(axis=1)
        fits.append(
            _KMeansFit(centres, sizes.astype(int), means, cost, int(changed.sum()))
        )
    return fits


def _find_best_fit(paths_df: DataFrame, starts: list[np.ndarray]) -> _KMeansFit:
    """Run each restart until it converges or would empty a cluster; return the lowest-cost fit."""
    active, converged, stalled = _run_lloyd_iteration(paths_df, starts, starts), [], []
    for _ in range(MAX_PASSES):
        next_fits = _run_lloyd_iteration(
            paths_df, *zip(*((fit.means, fit.centres) for fit in active))
        )
        pairs, active = zip(active, next_fits), []
        for fit, next_fit in pairs:
            if next_fit.changed <= CONVERGENCE_THRESHOLD * fit.sizes.sum():
                converged.append(fit)
            elif next_fit.sizes.all():
                active.append(next_fit)
            else:
                stalled.append(fit)
        if not active:
            # Compare as float32 so that rounding error from summation order does not break ties.
            return min(converged or stalled, key=lambda fit: np.float32(fit.cost))
    raise RuntimeError(f"The clusters did not settle within {MAX_PASSES} passes")


def growth_clusters(
    paths_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> Clustering:
    """Cluster the output of ``build_growth_paths``. Too few distinct paths yield fewer clusters.

    Raises:
        RuntimeError: If k-means does not converge within ``MAX_PASSES``.
    """
    spark = paths_df.sparkSession
    paths_df = checkpoint(paths_df)
    initial_centres = []
    while (
        len(initial_centres) < num_clusters
        and (sampled := _sample_next_centres(paths_df, initial_centres, seed))
        is not None
    ):
        initial_centres.append(sampled)
    if not initial_centres:
        schemas = (_ASSIGNMENTS_SCHEMA, _PROFILES_SCHEMA)
        return Clustering(*(create_small_df(spark, [], schema) for schema in schemas))
    centres, sizes, means, *_ = _find_best_fit(
        paths_df, list(np.stack(initial_centres, axis=1))
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["path"])
            labels = _squared_distances_to_centres(points, centres).argmin(axis=0)
            yield pa.record_batch(
                {
                    "country_name": batch["country_name"],
                    "cluster_id": labels.astype(np.int32),
                    "distance": np.linalg.norm(points - means[labels], axis=1),
                }
            )

    profiles = (
        {"cluster_id": cluster_id, "countries": size, "mean_path": mean}
        for cluster_id, (size, mean) in enumerate(zip(sizes, means))
    )
    assignments_df = paths_df.mapInArrow(assign_clusters, _ASSIGNMENTS_SCHEMA)
    return Clustering(
        assignments_df, create_small_df(spark, profiles, _PROFILES_SCHEMA)
    )

"""A residual quantisation index that partitions growth paths into cells of similar paths.

A cell is a combination of one centroid from each of a few small codebooks, each fitted to the
residuals of the previous ones. The number of cells grows with the data while the codebooks stay
small enough to serialise with every task.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from macropanel.models.vectors import squared_distances, sum_over_paths, sum_by_label

MAX_CODEBOOK_SIZE = 512
TRAINING_ITERATIONS = 5
ASSIGNMENT_BEAM_WIDTH = 4
_DISTANCE_BATCH_SIZE = 2**22


def codebook_shape(cells: int) -> tuple[int, int]:
    """Return the number and size of the codebooks needed for at least ``cells`` cells."""
    num_codebooks = max(1, math.ceil(math.log(cells, MAX_CODEBOOK_SIZE)))
    return num_codebooks, math.ceil(cells ** (1 / num_codebooks))


def _compute_residuals(points: np.ndarray, codebooks: list[np.ndarray]) -> np.ndarray:
    for centroids in codebooks:
        points = points - centroids[squared_distances(points, centroids).argmin(axis=1)]
    return points


def _run_lloyd_iteration(
    paths: DataFrame, codebooks: list[np.ndarray], centroids: np.ndarray
) -> np.ndarray:
    """Update each centroid to the mean of its assigned residuals. Empty clusters are unchanged."""

    def compute_partial_sums(points: np.ndarray) -> np.ndarray:
        residuals = _compute_residuals(points, codebooks)
        labels = squared_distances(residuals, centroids).argmin(axis=1)
        return sum_by_label(
            np.column_stack([residuals, np.ones(len(residuals))]),
            labels,
            len(centroids),
        )

    totals = sum_over_paths(paths, compute_partial_sums).reshape(len(centroids), -1)
    return np.divide(
        totals[:, :-1], totals[:, -1:], out=centroids.copy(), where=totals[:, -1:] > 0
    )


@dataclass(frozen=True)
class CellIndex:
    """Assigns paths to cells and finds their nearest cells."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, paths: DataFrame, seeds: np.ndarray) -> "CellIndex":
        """Fit the codebooks to all paths. ``seeds`` holds the paths that initialise each one."""
        codebooks = []
        for seed_paths in seeds:
            centroids = _compute_residuals(seed_paths, codebooks)
            for _ in range(TRAINING_ITERATIONS if len(centroids) > 1 else 0):
                centroids = _run_lloyd_iteration(paths, codebooks, centroids)
            codebooks.append(centroids)
        return cls(tuple(codebooks))

    @property
    def cell_count(self) -> int:
        """The total number of cells, including empty ones."""
        return math.prod(map(len, self.codebooks))

    def _beam_search(self, points: np.ndarray, beam_width: int) -> np.ndarray:
        rows = np.arange(len(points))[:, None]
        residuals = points[:, None, :]
        cells = np.zeros((len(points), 1), dtype=np.int64)
        for centroids in self.codebooks:
            distances = squared_distances(
                residuals.reshape(-1, points.shape[1]), centroids
            )
            distances = distances.reshape(len(points), -1)
            top_k = np.argpartition(distances, min(beam_width, distances.shape[1]) - 1)[
                :, :beam_width
            ]
            top_k = top_k[rows, np.argsort(distances[rows, top_k])]
            beam_idx, centroid_idx = np.divmod(top_k, len(centroids))
            residuals = residuals[rows, beam_idx] - centroids[centroid_idx]
            cells = cells[rows, beam_idx] * len(centroids) + centroid_idx
        return cells

    def nearest_cells(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return up to ``count`` cells for each point, nearest first."""
        chunk_size = max(1, _DISTANCE_BATCH_SIZE // (count * len(self.codebooks[0])))
        chunks = (
            points[start : start + chunk_size]
            for start in range(0, len(points), chunk_size)
        )
        return np.concatenate([self._beam_search(chunk, count) for chunk in chunks])

    def home_cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that each point is assigned to."""
        return self.nearest_cells(points, ASSIGNMENT_BEAM_WIDTH)[:, 0]

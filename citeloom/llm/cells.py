"""Inverted file (IVF) cells, which determine where a vector is indexed and which cells a query probes.

A cell contains all vectors nearest to one spherical k-means centroid. The centroids are fitted on a bounded
sample, so there are few enough to send to every task.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.llm.arrays import find_run_starts

# The cell for vectors whose dimensionality does not appear in the sample.
FALLBACK_CELL = 0

KMEANS_ITERATIONS = 8

_SCORES_PER_BATCH = 1 << 21


class Cells(NamedTuple):
    """Cell IDs (`numbers`) and their `centroids`, keyed by vector dimensionality."""

    numbers: dict[int, np.ndarray]
    centroids: dict[int, np.ndarray]

    def nearest(self, unit_vectors: np.ndarray, n: int | None = None) -> np.ndarray:
        """Return the IDs of up to `n` nearest cells for each unit vector, nearest first."""
        dims = unit_vectors.shape[1]
        if dims not in self.numbers:
            return np.full((len(unit_vectors), 1), FALLBACK_CELL)
        return self.numbers[dims][
            _nearest_centroids(unit_vectors, self.centroids[dims], n)
        ]

    def only(self, cell_ids: np.ndarray) -> "Cells":
        masks = {dims: np.isin(ids, cell_ids) for dims, ids in self.numbers.items()}
        return Cells(
            *(
                {dims: values[masks[dims]] for dims, values in field.items()}
                for field in self
            )
        )


def fit_cells(sample: pa.Table, rows_per_cell: float) -> Cells:
    """Fit one cell per `rows_per_cell` rows of a randomly ordered sample with `vector` and `dims` columns."""
    cells = Cells({}, {})
    next_cell_id = FALLBACK_CELL + 1
    for rows in by_length(sample):
        points = to_unit_vectors(rows)
        centroids = np.unique(points[: ceil(len(points) / rows_per_cell)], axis=0)
        for _ in range(KMEANS_ITERATIONS):
            assignments = _nearest_centroids(points, centroids, 1)[:, 0]
            order = np.argsort(assignments, kind="stable")
            sums = np.add.reduceat(points[order], find_run_starts(assignments[order]))
            centroids = sums / np.maximum(l2_norms(sums), 1e-9)[:, None]
        cells.numbers[points.shape[1]], cells.centroids[points.shape[1]] = (
            next_cell_id + np.arange(len(centroids)),
            centroids,
        )
        next_cell_id += len(centroids)
    return cells


def by_length[Rows: (pa.Table, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    """Yield the rows grouped by `dims`, in ascending order."""
    for dims in rows["dims"].unique().sort():
        yield rows.filter(pc.equal(rows["dims"], dims))


def to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def l2_normalize(scaled_vectors: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    return (scaled_vectors / l2_norms(scaled_vectors)[:, None]).astype(dtype)


def to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the L2-normalized `vector` of each row."""
    return l2_normalize(rescale_vectors(to_matrix(rows)))


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n: int | None
) -> np.ndarray:
    def top_n_indices(scores: np.ndarray) -> np.ndarray:
        return (
            scores.argmax(axis=1)[:, None]
            if n == 1
            else np.argsort(-scores, axis=1, kind="stable")[:, :n].copy()
        )

    batches = np.array_split(
        points, ceil(len(points) * len(centroids) / _SCORES_PER_BATCH)
    )
    return np.concatenate([top_n_indices(batch @ centroids.T) for batch in batches])

"""The coarse quantiser of a vector index: a rotation and centroids fitted on a bounded sample."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SAMPLE_ROWS_PER_LIST = 20
_KMEANS_ITERATIONS = 8
_CALIBRATION_QUERIES = 400
_CALIBRATION_NEIGHBOURS = 5


@dataclass(frozen=True, eq=False)
class Quantiser:
    """Assigns vectors to inverted lists by their nearest centroid.

    ``coverage[p]`` is the fraction of true neighbours found in the ``p + 1`` nearest lists.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    coverage: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return len(self.rotation)

    @property
    def lists(self) -> int:
        """The number of inverted lists."""
        return len(self.centroids)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalise and rotate the vectors, returning them as float32."""
        return (_l2_normalise(vectors) @ self.rotation).astype(np.float32)

    def nearest_list(self, rotated: np.ndarray) -> np.ndarray:
        """Return the list id of each vector's nearest centroid."""
        return (rotated @ self.centroids.T).argmax(axis=1)

    def rank_lists(self, rotated: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, nearest centroid first."""
        return np.argsort(-rotated @ self.centroids.T, axis=1, kind="stable")

    def probes_for(self, recall: float) -> int:
        """Return the number of lists a query must probe to reach this expected recall."""
        return (
            self.lists
            if recall >= 1
            else int(np.searchsorted(self.coverage, recall)) + 1
        )


def to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow.
    """
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def fit_quantiser(sample: np.ndarray, max_lists: int, seed: int = 0) -> Quantiser:
    """Run spherical k-means on the sample's distinct vectors and estimate recall by probe count."""
    rng = np.random.default_rng(seed)
    dimensions = sample.shape[1]
    rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
    quantiser = Quantiser(rotation, np.zeros((1, dimensions), np.float32), np.ones(1))
    points = quantiser.rotate(rng.permutation(np.unique(sample, axis=0)))
    num_lists = min(max_lists, len(points) // _SAMPLE_ROWS_PER_LIST)
    if num_lists < 2:
        return quantiser

    quantiser = replace(quantiser, centroids=points[-num_lists:])
    for _ in range(_KMEANS_ITERATIONS):
        # Start from a tiny multiple of the previous centroid so that empty clusters stay in place.
        sums = quantiser.centroids * 1e-6
        np.add.at(sums, quantiser.nearest_list(points), points)
        quantiser = replace(quantiser, centroids=_l2_normalise(sums))
    return replace(quantiser, coverage=_estimate_coverage(quantiser, points))


def _estimate_coverage(quantiser: Quantiser, points: np.ndarray) -> np.ndarray:
    queries = points[:_CALIBRATION_QUERIES]
    list_ids = quantiser.nearest_list(points)
    hits_by_rank = np.zeros(quantiser.lists)
    for row, ranked_lists in enumerate(quantiser.rank_lists(queries)):
        distances = -points @ queries[row]
        distances[row] = np.inf
        nearest = np.argpartition(distances, _CALIBRATION_NEIGHBOURS)[
            :_CALIBRATION_NEIGHBOURS
        ]
        np.add.at(hits_by_rank, np.argsort(ranked_lists)[list_ids[nearest]], 1)
    return np.cumsum(hits_by_rank) / hits_by_rank.sum()


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

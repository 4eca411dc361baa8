"""Product quantiser for unit vectors, using inverted lists and one byte per subspace to encode the residual.

See Jegou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011). Instead of probing a
fixed number of lists, a vector probes every list whose boundary with its assigned list is within a *margin*.
In any matching pair, one vector is within half the pair's distance of the boundary between their lists, so
that margin guarantees full recall. In high dimensions, a much smaller margin gives nearly full recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
SAMPLES_PER_CENTROID = 32
# Allows for float32 rounding error in distance calculations.
ROUNDING_TOLERANCE = 5e-3

_ITERATIONS = 6
_SCORES_PER_CHUNK = 1 << 21
_CALIBRATION_VECTORS = 2048


def cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between two unit vectors."""
    return math.sqrt(2 - 2 * threshold)


def half_angle_cosine(threshold: float) -> float:
    """Return the cosine of half the angle whose cosine is ``threshold``.

    Two vectors at least this similar to a third have a cosine similarity of at least ``threshold`` to each other.
    """
    return math.sqrt((1 + threshold) / 2)


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser with ``centroids`` (list, dimension), ``codebooks`` (subspace, codeword, width) and a probe ``margin``."""

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float

    @classmethod
    def untrained(cls, dimensions: int) -> Quantiser:
        """Create a quantiser with one list and one codeword, which prunes no candidates."""
        origin = np.zeros((1, dimensions), np.float32)
        return cls(origin, _split_into_subspaces(origin), 0.0)

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, threshold: float, recall: float
    ) -> Quantiser:
        """Fit on a shuffled ``sample`` and calibrate the margin to reach ``recall`` for pairs at ``threshold``."""
        train_vectors = sample[_get_holdout_size(sample) :]
        centroids = _fit_kmeans(
            train_vectors,
            train_vectors[: max(1, min(lists, len(sample) // SAMPLES_PER_CENTROID))],
        )
        centroids = _fit_kmeans(
            train_vectors,
            _deduplicate_centroids(centroids, half_angle_cosine(threshold)),
            iterations=2,
        )
        codebook_sample = train_vectors[: CODEWORDS * SAMPLES_PER_CENTROID]
        residuals = _split_into_subspaces(
            codebook_sample - centroids[_nearest(codebook_sample, centroids)]
        )
        codebooks = np.stack(
            [
                _fit_kmeans(subvectors, subvectors[:CODEWORDS])
                for subvectors in residuals
            ]
        )
        return cls(
            centroids,
            codebooks,
            _calibrate_probe_margin(sample, centroids, threshold, recall),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's assigned list id, PQ codes and reconstruction error (Euclidean distance)."""
        list_ids = _nearest(vectors, self.centroids)
        residuals = _split_into_subspaces(vectors - self.centroids[list_ids])
        codes = np.stack(
            [
                _nearest(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ],
            axis=1,
        )
        return (
            list_ids,
            codes.astype(np.uint8),
            np.sqrt(_squared_norms(residuals - self._decode(codes))),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's probe count, including its assigned list, and the probed list ids flattened in vector order."""
        probe_counts, probed_list_ids = [], []
        for chunk in _iter_chunk_slices(vectors, self.centroids):
            probe_mask = (
                _compute_boundary_distances(
                    vectors[chunk], list_ids[chunk], self.centroids
                )
                <= self.margin
            )
            probe_counts.append(probe_mask.sum(axis=1))
            probed_list_ids.append(probe_mask.nonzero()[1].astype(np.int32))
        return np.concatenate(probe_counts), np.concatenate(probed_list_ids)

    def distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from the encoded vectors of list ``list_id`` to ``queries``, shaped (vector, query)."""
        residuals = _split_into_subspaces(queries - self.centroids[list_id])
        dot_products = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, residuals, codes.T
        ):
            lookup_table = codebook @ subvectors.T
            dot_products += lookup_table[subspace_codes]
        squared_distances = (
            _squared_norms(self._decode(codes))[:, None]
            + _squared_norms(residuals)
            - 2 * dot_products
        )
        return np.sqrt(np.maximum(squared_distances, 0))

    def _decode(self, codes: np.ndarray) -> np.ndarray:
        return self.codebooks[np.arange(len(self.codebooks))[:, None], codes.T]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _split_into_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad the vectors and reshape them to (subspace, vector, width)."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)])
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
    )


def _squared_norms(subspaces: np.ndarray) -> np.ndarray:
    return np.einsum("svw,svw->v", subspaces, subspaces)


def _iter_chunk_slices(points: np.ndarray, centroids: np.ndarray) -> Iterator[slice]:
    chunk_size = max(1, _SCORES_PER_CHUNK // len(centroids))
    return (
        slice(start, start + chunk_size) for start in range(0, len(points), chunk_size)
    )


def _compute_distance_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return half the squared distance minus half the point's squared norm, shaped (point, centroid)."""
    return (centroids**2).sum(axis=1) / 2 - points @ centroids.T


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    assignments = [
        _compute_distance_scores(points[chunk], centroids).argmin(axis=1)
        for chunk in _iter_chunk_slices(points, centroids)
    ]
    return np.concatenate(assignments).astype(np.int32)


def _compute_boundary_distances(
    points: np.ndarray, list_ids: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return distances to the hyperplane midway between a point's assigned centroid and each centroid, shaped (point, list)."""
    scores = _compute_distance_scores(points, centroids)
    assigned_centroids = centroids[list_ids]
    squared_centroid_distances = 2 * _compute_distance_scores(
        assigned_centroids, centroids
    ) + (assigned_centroids**2).sum(axis=1, keepdims=True)
    return (scores - np.take_along_axis(scores, list_ids[:, None], axis=1)) / np.sqrt(
        np.maximum(squared_centroid_distances, 1e-12)
    )


def _fit_kmeans(
    points: np.ndarray, initial_centroids: np.ndarray, iterations: int = _ITERATIONS
) -> np.ndarray:
    centroids = initial_centroids.copy()
    for _ in range(iterations):
        assignments = _nearest(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        cluster_sums = np.stack(
            [
                np.bincount(assignments, coordinates, len(centroids))
                for coordinates in points.T
            ],
            axis=1,
        )
        centroids[cluster_sizes > 0] = (
            cluster_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, max_similarity: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier centroid exceeds ``max_similarity``.

    A large cluster of near-duplicates attracts many centroids, and its vectors would otherwise probe all of them.
    """
    normalized = l2_normalize(centroids)
    duplicate_masks = (
        np.tril(normalized[chunk] @ normalized.T > max_similarity, chunk.start - 1)
        for chunk in _iter_chunk_slices(normalized, normalized)
    )
    return centroids[~np.concatenate([mask.any(axis=1) for mask in duplicate_masks])]


def _calibrate_probe_margin(
    sample: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> float:
    """Return the smallest probe margin that reaches ``recall`` on both synthetic and observed pairs.

    Synthetic pairs are the worst case, exactly at the threshold. They are built by perturbing each holdout vector
    along a direction in which the data varies. Observed pairs are the true matches in a strided subset of the sample.
    """
    if recall >= 1 or len(centroids) == 1 or sample.shape[1] == 1:
        return cosine_to_distance(threshold) / 2 + ROUNDING_TOLERANCE
    holdout = sample[: _get_holdout_size(sample)]
    strided_sample = sample[:: len(sample) // _get_holdout_size(sample)]
    jitter = np.random.default_rng(0).normal(scale=1e-6, size=holdout.shape)
    directions = np.roll(holdout, 1, axis=0) - np.roll(holdout, 2, axis=0) + jitter
    directions = l2_normalize(
        directions - (directions * holdout).sum(axis=1, keepdims=True) * holdout
    )
    perturbed = (
        threshold * holdout + math.sqrt(1 - threshold**2) * directions
    ).astype(np.float32)

    def compute_required_margins(
        queries: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        query_list_ids = _nearest(queries, centroids)
        target_list_ids = _nearest(targets, centroids)
        chunks = _iter_chunk_slices(queries, centroids)
        return np.concatenate(
            [
                _compute_boundary_distances(
                    queries[chunk], query_list_ids[chunk], centroids
                )[:, target_list_ids]
                for chunk in chunks
            ]
        )

    synthetic_margins = np.minimum(
        compute_required_margins(holdout, perturbed),
        compute_required_margins(perturbed, holdout),
    ).diagonal()
    pairwise_margins = compute_required_margins(strided_sample, strided_sample)
    observed_margins = np.minimum(pairwise_margins, pairwise_margins.T)[
        np.tril(strided_sample @ strided_sample.T >= threshold, -1)
    ]
    return max(
        float(np.quantile(margins, recall, method="higher"))
        for margins in (synthetic_margins, observed_margins)
        if margins.size
    )


def _get_holdout_size(sample: np.ndarray) -> int:
    """Return the number of leading sample vectors to exclude from centroid training."""
    return min(len(sample) // 4, _CALIBRATION_VECTORS)

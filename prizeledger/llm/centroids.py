"""The in-memory part of the vector index: balanced centroids and a graph to search them.

All vectors are L2-normalised, and distances are cosine distances (one minus cosine similarity).
"""

import numpy as np

_SPLIT_STEPS = 6
_REFINE_STEPS = 6
_NEAREST_LINKS = 24


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length and cast to float32. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids for clusters of roughly equal size, ordered so that similar ones are adjacent.

    The sample is recursively bisected along the direction between two means. A few k-means
    iterations then refine the clusters, penalising those that grow too large.
    """
    clusters = _bisect_clusters(sample, num_clusters, np.random.default_rng(0))
    centroids = l2_normalize(np.array([cluster.mean(axis=0) for cluster in clusters]))
    penalties = np.zeros(num_clusters, np.float32)
    blocks = np.array_split(sample, len(sample) // 1_024 + 1)
    for _ in range(_REFINE_STEPS):
        labels = np.concatenate(
            [(block @ centroids.T - penalties).argmax(axis=1) for block in blocks]
        )
        mean_distance = 1 - np.einsum("ij,ij->i", sample, centroids[labels]).mean()
        relative_sizes = (
            np.bincount(labels, minlength=num_clusters) * num_clusters / len(sample)
        )
        penalties += 0.02 * mean_distance * np.clip(relative_sizes - 1, -1, 1)
        sums = centroids.copy()
        np.add.at(sums, labels, sample)
        centroids = l2_normalize(sums)
    return centroids


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, max_replicas: int, ratio: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign points to posting lists, returning ``(point index, list index, is nearest)`` arrays.

    A boundary point is replicated to up to ``max_replicas`` lists whose centroids are within
    ``ratio`` times its nearest distance. To spread replicas in different directions, a list is
    pruned if its centroid is closer to another replica's centroid than to both the point and the
    point's nearest centroid.
    """
    distances = np.maximum(1 - points @ centroids.T, 0)
    max_replicas = min(max_replicas, len(centroids))
    nearest = np.argpartition(distances, np.arange(max_replicas), axis=1)[
        :, :max_replicas
    ]
    distances = np.take_along_axis(distances, nearest, axis=1)
    centroid_distances = 1 - centroids[nearest] @ centroids[nearest].transpose(0, 2, 1)
    selected = distances <= ratio * distances[:, :1]
    for rank in range(2, max_replicas):
        prune_threshold = np.minimum(distances[:, rank], centroid_distances[:, rank, 0])
        occluded = selected[:, 1:rank] & (
            centroid_distances[:, rank, 1:rank] < prune_threshold[:, None]
        )
        selected[:, rank] &= ~occluded.any(axis=1)
    point_idx, rank = np.nonzero(selected)
    return point_idx, nearest[point_idx, rank], rank == 0


class CentroidGraph:
    """A nearest-neighbour graph of centroids, with skip links at power-of-two index offsets.

    The skip links keep the graph connected and its diameter small, even for distant clusters.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        num_centroids = len(centroids)
        strides = 2 ** np.arange(num_centroids.bit_length())
        skip_links = (
            np.arange(num_centroids)[:, None] + np.append(strides, -strides)
        ) % num_centroids
        degree = min(_NEAREST_LINKS, num_centroids - 1)
        neighbor_orders = (
            np.argpartition(centroids @ -centroid, degree) for centroid in centroids
        )
        nearest = [order[: degree + 1].copy() for order in neighbor_orders]
        self._links = np.hstack([nearest, skip_links]).astype(np.int32)
        self._entries = np.arange(0, num_centroids, max(int(num_centroids**0.5), 1))

    def search(
        self, points: np.ndarray, beam: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search and return ``(point index, centroid index)`` arrays.

        Each point selects its ``beam`` nearest centroids and all those within ``ratio`` times its
        nearest distance. Selected centroids are expanded until the selection converges.
        """
        beam = min(beam, len(self.centroids))
        distances = np.full((len(points), len(self.centroids)), np.inf, np.float32)
        expanded, visited = np.zeros((2, *distances.shape), bool)
        visited[:, self._entries] = True
        while True:
            for point_idx, unscored in enumerate(visited & np.isinf(distances)):
                distances[point_idx, unscored] = np.maximum(
                    1 - self.centroids[unscored] @ points[point_idx], 0
                )
            beam_cutoff = np.partition(distances, beam - 1, axis=1)[:, beam - 1]
            max_distance = np.maximum(ratio * distances.min(axis=1), beam_cutoff)
            selected = visited & (distances <= max_distance[:, None])
            point_idx, centroid_idx = np.nonzero(selected & ~expanded)
            if not len(point_idx):
                return np.nonzero(selected)
            expanded |= selected
            visited[point_idx[:, None], self._links[centroid_idx]] = True


def _bisect_clusters(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if num_clusters == 1:
        return [points]
    split_idx = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, num_clusters // 2, rng) + _bisect_clusters(
        right, num_clusters - num_clusters // 2, rng
    )

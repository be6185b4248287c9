"""The in-memory part of the vector index: balanced centroids and a nearest-neighbour graph."""

from dataclasses import dataclass

import numpy as np

_FAN_OUT = 32
_ITERATIONS = 15
_NEAR_EDGES = 24
_FAR_EDGES = 8
_CELLS_PER_BATCH = 2**21


def fit_balanced_centroids(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit about ``n_centroids`` centroids to distinct points by hierarchical balanced k-means."""
    if n_centroids <= 1 or len(points) <= 1:
        return points.mean(axis=0, keepdims=True)
    n_clusters = (
        n_centroids
        if n_centroids <= _FAN_OUT
        else min(_FAN_OUT, -(-n_centroids // _FAN_OUT))
    )
    labels = _balanced_kmeans(points, min(n_clusters, len(points)), rng)
    sizes = np.bincount(labels)
    if sizes.max() == len(points):
        return fit_balanced_centroids(points, 1, rng)
    # Allocate centroids in proportion to cluster size. A cluster too small to get one is absorbed
    # by its neighbours.
    quotas, remainders = np.divmod(n_centroids * sizes, len(points))
    quotas[np.argsort(-remainders)[: n_centroids - quotas.sum()]] += 1
    clusters = (
        (points[labels == label], quotas[label]) for label in np.flatnonzero(quotas)
    )
    return np.vstack([fit_balanced_centroids(*cluster, rng) for cluster in clusters])


def _balanced_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with a cumulative penalty on oversized clusters and return the labels."""
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    penalties = np.zeros(n_clusters, np.float32)
    for _ in range(_ITERATIONS):
        costs = (centroids**2).sum(axis=1) + penalties - 2 * points @ centroids.T
        labels = costs.argmin(axis=1)
        sizes = np.bincount(labels, minlength=n_clusters)
        sums = np.eye(n_clusters, dtype=np.float32)[labels].T @ points
        centroids[sizes > 0] = (sums / sizes.clip(1)[:, None])[sizes > 0]
        best_two = np.partition(costs[:: len(points) // 2048 + 1], 1, axis=1)
        median_margin = np.median(best_two[:, 1] - best_two[:, 0])
        penalties += median_margin * (sizes / sizes.mean() - 1).clip(-1, 1) / 4
    return labels


@dataclass(frozen=True)
class CentroidGraph:
    """A graph linking each centroid to its nearest ones, a few random ones and the next by ID."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, rng: np.random.Generator) -> "CentroidGraph":
        n_centroids = len(centroids)
        sq_norms = (centroids**2).sum(axis=1)
        links = []
        degree = min(n_centroids, _NEAR_EDGES + _FAR_EDGES)
        for nodes in np.array_split(
            np.arange(n_centroids), n_centroids**2 // _CELLS_PER_BATCH + 1
        ):
            distances = sq_norms - 2 * centroids[nodes] @ centroids.T
            long_range_links = rng.integers(n_centroids, size=(len(nodes), _FAR_EDGES))
            long_range_links[:, 0] = (nodes + 1) % n_centroids
            np.put_along_axis(distances, long_range_links, -np.inf, axis=1)
            links.append(
                np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy()
            )
        return cls(centroids, np.vstack(links))

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``beam_width`` nearest centroids found and distances, in order."""
        beam_width = min(beam_width, len(self.centroids))
        cells_per_point = (
            len(self.centroids) // 4
            + 8 * beam_width
            + self.links.shape[1] * points.shape[1]
        )
        batches = np.array_split(
            points, len(points) * cells_per_point // _CELLS_PER_BATCH + 1
        )
        centroid_ids, sq_distances = zip(
            *(self._walk(batch, beam_width) for batch in batches)
        )
        return np.vstack(centroid_ids), np.sqrt(np.vstack(sq_distances))

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search from the first centroid's neighbours, vectorized over all points.

        A wide beam expands several centroids before it is re-sorted.
        """
        visited = np.zeros((len(points), len(self.centroids)), bool)
        centroid_ids = np.zeros((len(points), beam_width), np.int64)
        sq_distances = np.full(centroid_ids.shape, np.inf, np.float32)
        unexpanded = np.zeros(centroid_ids.shape, bool)
        active, frontier = np.arange(len(points)), np.zeros((len(points), 1), np.int64)
        while len(active):
            candidates = zip(
                *(self._follow(points, active, nodes, visited) for nodes in frontier.T)
            )
            beam_state = (sq_distances, centroid_ids, unexpanded)
            merged_state = [
                np.hstack([current[active], *new])
                for current, new in zip(beam_state, candidates)
            ]
            top_k = np.argsort(merged_state[0], kind="stable")[:, :beam_width]
            for current, merged in zip(beam_state, merged_state):
                current[active] = np.take_along_axis(merged, top_k, axis=1)

            active = active[unexpanded[active].any(axis=1)]
            nearest = np.argsort(~unexpanded[active], kind="stable")[
                :, : -(-beam_width // 16)
            ]
            unexpanded[active[:, None], nearest] = False
            frontier = centroid_ids[active[:, None], nearest]
        return centroid_ids, sq_distances

    def _follow(
        self,
        points: np.ndarray,
        active: np.ndarray,
        nodes: np.ndarray,
        visited: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand one node per active point and mark its neighbours as visited.

        Return the neighbours' squared distances, their IDs and a mask of those newly visited.
        """
        neighbours = self.links[nodes]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        diffs = points[active[is_new.nonzero()[0]]] - self.centroids[neighbours[is_new]]
        sq_distances = np.full(neighbours.shape, np.inf, np.float32)
        sq_distances[is_new] = np.einsum("ij,ij->i", diffs, diffs)
        return sq_distances, neighbours, is_new

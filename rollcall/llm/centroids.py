"""Balanced clustering and a neighbourhood graph for approximate nearest-centroid search."""

import math
from typing import NamedTuple

import numpy as np

_SPLIT_ROUNDS = 6
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 16
_BATCH_ROWS = 512


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, seed: int = 0
) -> np.ndarray:
    """Return the centroids of ``num_clusters`` equal-sized clusters, using balanced bisecting k-means.

    Sibling clusters are adjacent in the result.
    """
    rng = np.random.default_rng(seed)
    centroids = []
    stack = [(points, min(num_clusters, len(points)))]
    while stack:
        cluster, num_leaves = stack.pop()
        if num_leaves == 1:
            centroids.append(cluster.mean(axis=0))
            continue
        split_index = len(cluster) * (num_leaves // 2) // num_leaves
        direction = rng.normal(size=cluster.shape[1]).astype(cluster.dtype)
        for _ in range(_SPLIT_ROUNDS):
            low, high = np.split(
                cluster[np.argsort(cluster @ direction, kind="stable")], [split_index]
            )
            direction = high.mean(axis=0) - low.mean(axis=0)
        stack += [(high, num_leaves - num_leaves // 2), (low, num_leaves // 2)]
    return np.array(centroids)


class CentroidGraph(NamedTuple):
    """A k-nearest-neighbour graph of centroids, with edges between consecutive centroids to keep it connected.

    All distances are squared Euclidean. Searches are vectorized across query points.
    """

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        num_nodes = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        degree, edges = min(_GRAPH_DEGREE, num_nodes), []
        for nodes in np.array_split(
            np.arange(num_nodes), math.ceil(num_nodes / _BATCH_ROWS)
        ):
            distances = squared_norms - 2 * centroids[nodes] @ centroids.T
            for offset, distance in ((0, np.inf), (-1, -np.inf), (1, -np.inf)):
                distances[np.arange(len(nodes)), (nodes + offset) % num_nodes] = (
                    distance
                )
            edges.append(
                np.argpartition(distances, degree - 1, axis=1)[:, :degree].astype(
                    np.int32
                )
            )
        return cls(centroids, np.concatenate(edges))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid indices and distances, nearest first, using best-first search."""
        num_nodes = len(self.centroids)
        rows = np.arange(len(points))
        entry_nodes = (
            np.linspace(
                0,
                num_nodes - 1,
                min(num_nodes, max(_BEAM_WIDTH, math.isqrt(num_nodes))),
            )
            .round()
            .astype(int)
        )
        nodes = np.tile(entry_nodes, (len(points), 1))
        distances = np.column_stack(
            [self._distances(points, entry_node) for entry_node in entry_nodes]
        )
        visited, expanded = np.zeros((2, len(points), num_nodes), bool)
        visited[:, entry_nodes] = True
        beam_width = min(_BEAM_WIDTH, num_nodes)
        nodes, distances = _top_k_nearest(nodes, distances, beam_width)
        while len(rows := rows[~expanded[rows[:, None], nodes[rows]].all(axis=1)]):
            current = nodes[rows, expanded[rows[:, None], nodes[rows]].argmin(axis=1)]
            expanded[rows, current] = True
            neighbours = self.edges[current]
            row, edge = np.nonzero(~visited[rows[:, None], neighbours])
            visited[rows[:, None], neighbours] = True
            neighbour_distances = np.full(neighbours.shape, np.inf, distances.dtype)
            neighbour_distances[row, edge] = self._distances(
                points[rows[row]], neighbours[row, edge]
            )
            candidates = np.hstack([nodes[rows], neighbours]), np.hstack(
                [distances[rows], neighbour_distances]
            )
            nodes[rows], distances[rows] = _top_k_nearest(*candidates, beam_width)
        return nodes, distances

    def closure(
        self, points: np.ndarray, ratio: float, max_replicas: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to its nearest centroid, and boundary points to at most ``max_replicas`` in total.

        Returns paired point and centroid indices. Additional centroids must be within ``ratio`` times the
        nearest distance. Those occluded by a selected centroid are pruned to spread replicas across directions.
        """
        nodes, distances = self.nearest(points)
        selected = distances <= ratio**2 * distances[:, :1]
        for rank in range(1, nodes.shape[1]):
            selected[:, rank] &= selected[:, :rank].sum(axis=1) < max_replicas
            row, earlier_rank = np.nonzero(selected[:, :rank] & selected[:, [rank]])
            centroid_distances = self._distances(
                self.centroids[nodes[row, earlier_rank]], nodes[row, rank]
            )
            selected[
                row[
                    distances[row, earlier_rank] + centroid_distances
                    <= distances[row, rank]
                ],
                rank,
            ] = False
        return np.nonzero(selected)[0], nodes[selected]

    def within(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Return a boolean mask of the centroids within ``ratio`` times each point's nearest distance.

        Searches breadth-first from the nearest centroids, expanding only nodes within that radius.
        """
        nodes, distances = self.nearest(points)
        squared_radii = ratio**2 * np.maximum(
            distances[:, 0], np.finfo(distances.dtype).eps
        )
        visited, selected = np.zeros((2, len(points), len(self.centroids)), bool)
        row, rank = np.nonzero(distances <= squared_radii[:, None])
        node = nodes[row, rank]
        while len(row):
            visited[row, node] = selected[row, node] = True
            frontier = np.zeros_like(visited)
            frontier[row[:, None], self.edges[node]] = True
            row, node = np.nonzero(frontier & ~visited)
            visited |= frontier
            batches = np.array_split(
                np.arange(len(row)), 1 + len(row) // (_BATCH_ROWS * _GRAPH_DEGREE)
            )
            in_radius = np.concatenate(
                [
                    self._distances(points[row[batch]], node[batch])
                    <= squared_radii[row[batch]]
                    for batch in batches
                ]
            )
            row, node = row[in_radius], node[in_radius]
        return selected

    def _distances(self, points: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        difference = points - self.centroids[nodes]
        return np.einsum("ij,ij->i", difference, difference)


def _top_k_nearest(
    nodes: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )

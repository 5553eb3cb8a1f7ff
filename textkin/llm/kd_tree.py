"""A balanced kd-tree over projected points, with incremental nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np

LEAF_POINTS = 64

_INITIAL_BATCH_SIZE = 32


def required_depth(n_points: int, leaf_size: int) -> int:
    """Return the tree depth needed for each leaf to hold at most ``leaf_size`` points."""
    return (max(n_points - 1, 0) // leaf_size).bit_length()


class KdTree:
    """A kd-tree of ``depth`` levels, splitting nodes at the median of their highest-variance axis.

    ``members`` holds each leaf's row indices, and ``low`` and ``high`` the corners of its bounding
    box. The boxes cover the whole space, so unseen points also map to a leaf.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.members = [np.arange(len(points))]
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = -self.low
        self.levels = []
        for _ in range(depth):
            axes, medians, children = zip(
                *(self._halve(points, rows) for rows in self.members)
            )
            self.members = [child for pair in children for child in pair]
            self.low, self.high = self.low.repeat(2, axis=0), self.high.repeat(
                2, axis=0
            )
            left_nodes = 2 * np.arange(len(axes))
            self.high[left_nodes, axes] = self.low[left_nodes + 1, axes] = medians
            self.levels.append((np.array(axes), np.array(medians)))

    @staticmethod
    def _halve(
        points: np.ndarray, rows: np.ndarray
    ) -> tuple[int, float, list[np.ndarray]]:
        axis = points[rows].var(axis=0).argmax()
        middle = len(rows) // 2
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        return axis, points[rows[middle], axis], np.split(rows, [middle])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        node = np.zeros(len(points), np.int64)
        for axes, medians in self.levels:
            node = 2 * node + (
                points[np.arange(len(points)), axes[node]] >= medians[node]
            )
        return node

    def box_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        deltas = np.clip(point, self.low, self.high) - point
        return np.einsum("ij,ij->i", deltas, deltas)


def iter_nearest_batches(
    tree: KdTree, points: np.ndarray, query: np.ndarray
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield row indices ordered by distance from ``query``, in batches of increasing size.

    Each batch is paired with a lower bound on the squared distance of all remaining points. Leaves
    are visited best-first, and only when those already visited cannot determine the next batch.
    """
    bounds = tree.box_distances(query)
    leaves = np.argsort(bounds)
    bounds = np.append(bounds[leaves], np.inf)
    rows, dists = np.empty(0, np.int64), np.empty(0)
    n_visited, batch_size = 0, _INITIAL_BATCH_SIZE
    while n_visited < len(leaves):
        next_leaves = leaves[n_visited : 4 * n_visited + 2]
        n_visited += len(next_leaves)
        new_rows = np.concatenate([tree.members[leaf] for leaf in next_leaves])
        deltas = points[new_rows] - query
        dists = np.append(dists, np.einsum("ij,ij->i", deltas, deltas))
        order = np.argsort(dists)
        rows = np.append(rows, new_rows)[order]
        dists = dists[order]

        n_ready = np.searchsorted(dists, bounds[n_visited], "right")
        while n_ready > batch_size:
            yield rows[:batch_size], dists[batch_size]
            rows = rows[batch_size:]
            dists = dists[batch_size:]
            n_ready = n_ready - batch_size
            batch_size += batch_size // 2
        yield rows[:n_ready], bounds[n_visited]
        rows, dists = rows[n_ready:], dists[n_ready:]

"""Bounds on the sum of distances from query points to a dataset, using a tree of cell summaries.

By Jensen's inequality, the mean distance to a cell's rows lies between the distance to their
centroid and their root mean squared distance. The bounds tighten as a cell gets smaller or more
distant, so fine cells are only needed near the query point (Barnes and Hut, 1986). This module
implements the per-task computation; :mod:`tallyforge.operators.silhouette` distributes it.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors need only NumPy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum batch size. Nearby points in a batch share one set of cells, selected using a few probes.
_POINTS_PER_BATCH = 512
_NUM_PROBES = 8

# Number of distances computed per block, sized to fit in the CPU cache.
_DISTANCE_BATCH_SIZE = 1 << 16


class CellTree:
    """A balanced binary tree over cells; node ``n`` aggregates nodes ``2n`` and ``2n + 1``."""

    def __init__(self, sizes: np.ndarray, means: np.ndarray, variances: np.ndarray):
        levels = (len(sizes) - 1).bit_length()
        self._first_leaf = 1 << levels
        self._sizes, self._variances = np.zeros((2, 2 << levels))
        self._means = np.zeros((2 << levels, means.shape[1]))

        # Round to float32 so that floating-point noise between runs does not change the tree.
        order = _kd_tree_order(means.astype(np.float32), levels)
        leaves = self._first_leaf + np.flatnonzero(
            np.diff(_partition_bounds(len(sizes), levels))
        )
        self._sizes[leaves], self._variances[leaves] = sizes[order], variances[order]
        self._means[leaves] = means[order]
        for level in reversed(range(levels)):
            self._sum_children(np.arange(1 << level, 2 << level))

    @property
    def size(self) -> float:
        """The total number of rows across all cells."""
        return self._sizes[1]

    def distance_sums(
        self, batch: np.ndarray, tolerance: float
    ) -> tuple[np.ndarray, int]:
        """Return bounds on each point's total distance to all rows, and the number of cells used.

        The relative gap between the bounds is about ``tolerance``, if the leaf cells are fine enough.
        """
        nodes = self._choose(batch[:: len(batch) // _NUM_PROBES + 1], tolerance)
        n_blocks = min(len(batch) * len(nodes) // _DISTANCE_BATCH_SIZE + 1, len(batch))
        point_factors, cell_factors = self._factors(batch, nodes)
        sizes = self._sizes[nodes]
        variances = self._variances[nodes]
        sums = [
            [
                distances @ sizes
                for distances in _mean_distance_bounds(block @ cell_factors, variances)
            ]
            for block in np.array_split(point_factors, n_blocks)
        ]
        return np.hstack(sums), len(nodes)

    def _choose(self, probes: np.ndarray, tolerance: float) -> np.ndarray:
        """Select nodes top-down, expanding those that exceed their share of the error budget."""
        nodes = np.array([1])
        while True:
            sq_distances = np.matmul(*self._factors(probes, nodes))
            lower, upper = _mean_distance_bounds(sq_distances, self._variances[nodes])
            sums = np.maximum(upper @ self._sizes[nodes], np.finfo(float).tiny)
            errors = ((upper - lower) / sums[:, None]).mean(axis=0) * self._sizes[nodes]
            non_leaf_errors = errors * (nodes < self._first_leaf)
            expand_mask = non_leaf_errors > max(
                tolerance / len(nodes), non_leaf_errors.max() / 4
            )
            if errors.sum() <= tolerance or not expand_mask.any():
                return nodes
            nodes = np.concatenate(
                [
                    nodes[~expand_mask],
                    2 * nodes[expand_mask],
                    2 * nodes[expand_mask] + 1,
                ]
            )
            nodes = nodes[self._sizes[nodes] > 0]

    def _factors(
        self, points: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two matrices whose product is the squared distances from points to node means."""
        origin = points[len(points) // 2]
        points = points - origin
        means = self._means[nodes] - origin
        return (
            np.column_stack(
                [points, np.square(points).sum(axis=1), np.ones(len(points))]
            ),
            np.vstack(
                [-2 * means.T, np.ones(len(means)), np.square(means).sum(axis=1)]
            ),
        )

    def _sum_children(self, nodes: np.ndarray) -> None:
        left, right = 2 * nodes, 2 * nodes + 1
        self._sizes[nodes] = self._sizes[left] + self._sizes[right]
        weight = self._sizes[right] / self._sizes[nodes]
        delta = self._means[right] - self._means[left]
        self._means[nodes] = self._means[left] + weight[:, None] * delta
        within_variance = (1 - weight) * self._variances[
            left
        ] + weight * self._variances[right]
        self._variances[nodes] = within_variance + weight * (1 - weight) * np.square(
            delta
        ).sum(axis=1)


def batch_nearby_points(points: np.ndarray) -> list[np.ndarray]:
    """Group nearby points into batches and return the point indices of each batch."""
    levels = ((len(points) - 1) // _POINTS_PER_BATCH).bit_length()
    return np.split(
        _kd_tree_order(points, levels), _partition_bounds(len(points), levels)[1:-1]
    )


def _mean_distance_bounds(
    sq_distances: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    np.abs(sq_distances, out=sq_distances)
    mean_sq_distances = sq_distances + variances
    return np.sqrt(sq_distances, out=sq_distances), np.sqrt(
        mean_sq_distances, out=mean_sq_distances
    )


def _partition_bounds(size: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * size >> level


def _kd_tree_order(points: np.ndarray, levels: int) -> np.ndarray:
    """Return point indices in k-d tree order, bisecting along the widest axis ``levels`` times."""
    order = np.lexsort(points.T)
    for level in range(levels):
        bounds = _partition_bounds(len(points), level)
        sorted_points = points[order]
        widths = np.maximum.reduceat(sorted_points, bounds[:-1]) - np.minimum.reduceat(
            sorted_points, bounds[:-1]
        )
        partition_ids = np.repeat(np.arange(1 << level), np.diff(bounds))
        order = order[
            np.lexsort(
                (points[order, widths.argmax(axis=1)[partition_ids]], partition_ids)
            )
        ]
    return order

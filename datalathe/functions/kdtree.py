"""A k-d tree with vectorised queries, used for spatial partitioning and for neighbour search within a task."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree storing each node's split axis, split value, left child index and bounding box.

    The right child immediately follows the left child. A child index of 0 marks a leaf.
    """

    axes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    boxes: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int, is_sample: bool = False
    ) -> "KdTree":
        """Split at the median of the widest axis until each leaf has at most ``leaf_size`` distinct points.

        If ``is_sample`` is set, the bounding boxes cover the entire space, since unsampled points may lie anywhere.
        """
        unbounded_region = np.full((2, points.shape[1]), np.inf) * [[-1], [1]]
        queue, nodes = [(points, unbounded_region)], []
        for node_points, region in queue:
            extent = np.array([node_points.min(axis=0), node_points.max(axis=0)])
            axis = np.argmax(extent[1] - extent[0])
            split_value = 0.0
            left_child = 0
            values = node_points[:, axis]
            if len(node_points) > leaf_size and extent[0, axis] < extent[1, axis]:
                # Split below the maximum so neither child is empty, even when many points equal the median.
                split_value = min(
                    np.median(values), values[values < extent[1, axis]].max()
                )
                left_child = len(queue)
                left_box, right_box = region.copy(), region.copy()
                left_box[1, axis] = right_box[0, axis] = split_value
                queue += [
                    (node_points[values <= split_value], left_box),
                    (node_points[values > split_value], right_box),
                ]
            nodes.append(
                (axis, split_value, left_child, region if is_sample else extent)
            )
        return cls(*map(np.array, zip(*nodes)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while (rows := np.flatnonzero(self.children[nodes])).size:
            parents = nodes[rows]
            nodes[rows] = self.children[parents] + (
                points[rows, self.axes[parents]] > self.cuts[parents]
            )
        return nodes

    def near(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for every leaf whose bounding box intersects a point's search radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        matches = []
        while not matches or rows.size:
            closest = np.clip(points[rows], self.boxes[nodes, 0], self.boxes[nodes, 1])
            in_radius = squared_distances(points[rows], closest) <= squared_radii[rows]
            rows, nodes = rows[in_radius], nodes[in_radius]
            is_internal = self.children[nodes] > 0
            matches.append((rows[~is_internal], nodes[~is_internal]))
            rows = np.repeat(rows[is_internal], 2)
            nodes = (self.children[nodes[is_internal], None] + [0, 1]).ravel()
        return tuple(map(np.concatenate, zip(*matches)))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances along the last axis, with a fixed summation order to preserve exact ties."""
    return sum(
        np.square(left[..., axis] - right[..., axis]) for axis in range(left.shape[-1])
    )

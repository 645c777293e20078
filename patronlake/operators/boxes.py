"""NumPy routines for nearest-neighbour search: k-d tree construction, traversal and per-tile search."""

from collections import deque
from collections.abc import Iterator

import numpy as np

# A k-d tree node. Points with a coordinate <= `at` on `axis` go to child `low`, and the rest to
# child `low + 1`. A node whose `low` is 0 is a leaf.
_NODE_DTYPE = np.dtype([("axis", np.int64), ("at", np.float64), ("low", np.int64)])

# Maximum number of (point, node) pairs per traversal batch.
_STEP = 100_000


def build_kd_tree(sample: np.ndarray, min_leaf_size: int) -> np.ndarray:
    """Build a k-d tree by splitting on the highest-variance axis while both children keep `min_leaf_size` points."""
    nodes, queue = [], deque([sample])
    while queue:
        next_node = len(nodes) + len(queue)
        points = queue.popleft()
        if split := _find_median_split(points, min_leaf_size):
            axis, threshold = split
            nodes.append((axis, threshold, next_node))
            queue += [
                points[points[:, axis] <= threshold],
                points[points[:, axis] > threshold],
            ]
        else:
            nodes.append((0, 0.0, 0))
    return np.array(nodes, _NODE_DTYPE)


def find_leaves_within_radius(
    tree: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of point and leaf indexes for each point's own leaf and all leaves closer than its radius."""
    stack = [
        (np.arange(len(points)), np.zeros(len(points), np.int64), np.zeros_like(points))
    ]
    while stack:
        indexes, node_ids, cell_offsets = batch = stack.pop()
        if len(indexes) > _STEP:
            stack += zip(*(np.array_split(values, 2) for values in batch))
            continue
        nodes = tree[node_ids]
        if (is_leaf := nodes["low"] == 0).any():
            yield indexes[is_leaf], node_ids[is_leaf]

        # At internal nodes, descend into the near child, and also the far child if it is within the radius.
        split_offsets = points[indexes, nodes["axis"]] - nodes["at"]
        far_offsets = cell_offsets.copy()
        far_offsets[np.arange(len(indexes)), nodes["axis"]] = split_offsets
        near_side = (indexes, nodes["low"] + (split_offsets > 0), cell_offsets)
        far_side = (indexes, nodes["low"] + (split_offsets <= 0), far_offsets)
        visit_far = ~is_leaf & (np.linalg.norm(far_offsets, axis=1) < radii[indexes])
        if not is_leaf.all():
            stack.append(
                [
                    np.concatenate([a[~is_leaf], b[visit_far]])
                    for a, b in zip(near_side, far_side)
                ]
            )


def find_nearest_in_tile(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indexes, candidate indexes and distances for each query's `k` nearest candidates."""
    k = min(k, len(candidates))
    centroid = candidates.mean(axis=0)
    centred = candidates - centroid
    scores = (centred**2).sum(axis=1) - 2 * (queries - centroid) @ centred.T
    candidate_idx = np.argpartition(scores, k - 1, axis=1)[:, :k].ravel()
    query_idx = np.repeat(np.arange(len(queries)), k)
    return (
        query_idx,
        candidate_idx,
        np.linalg.norm(queries[query_idx] - candidates[candidate_idx], axis=1),
    )


def _find_median_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Find a median split on the highest-variance axis that allows one. Ties go to the smaller side."""
    if len(points) < 2 * min_leaf_size:
        return None
    for axis in np.argsort(-points.var(axis=0)):
        values = points[:, axis]
        median = np.median(values)
        threshold = (
            median
            if (values < median).sum() < (values > median).sum()
            else np.nextafter(median, -np.inf)
        )
        if min_leaf_size <= (values <= threshold).sum() <= len(values) - min_leaf_size:
            return axis, threshold
    return None

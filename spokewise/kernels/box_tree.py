"""Nearest-neighbour search over a size-limited set of bounding boxes; a point is a zero-size box."""

from collections.abc import Callable

import numpy as np

# Maximum (point, node) pairs tested at once. Bounds memory even when pruning is ineffective.
MAX_OPEN_NODES = 16_384

# Query points per batch. Limits the ties held in memory when many segments are equidistant, as at a junction.
MAX_ACTIVE_POINTS = 1_024


def build_tree(
    ids: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray
) -> tuple:
    """Build a balanced binary tree of bounding boxes. ``anchor`` is a point on the item in each box."""
    depth = (len(ids) - 1).bit_length()
    order = np.resize(np.arange(len(ids)), 2**depth)
    for level in range(depth):
        nodes = order.reshape(2**level, -1)
        split_axis = np.ptp(anchor[nodes], axis=1).argmax(axis=1)
        split_order = np.argpartition(
            anchor[nodes, split_axis[:, None]], nodes.shape[1] // 2, axis=1
        )
        order = np.take_along_axis(nodes, split_order, axis=1).ravel()
    levels = [(low[order].T.copy(), high[order].T.copy(), anchor[order].T.copy())]
    for _ in range(depth):
        low, high, anchor = levels[0]
        parent_bounds = np.minimum(low[:, ::2], low[:, 1::2]), np.maximum(
            high[:, ::2], high[:, 1::2]
        )
        levels.insert(0, (*parent_bounds, anchor[:, ::2].copy()))
    return ids[order], levels


def find_candidate_boxes(
    tree: tuple,
    points: np.ndarray,
    tie: float,
    dist_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the boxes that may contain each point's nearest neighbour, grouped by point.

    Returns the start offset of each point's group, the box ids and the distances to the boxes. A node is
    pruned once its distance exceeds the distance to some anchor by more than the tolerance ``tie``.

    ``dist_fn`` computes exact distances from points to the items with the given ids. If provided, each leaf is
    evaluated as soon as it is reached, and only the nearest items are kept, however many boxes overlap.
    """
    ids, levels = tree
    coords = points.T.copy()
    best_dist = _initial_distance_bound(levels, coords)
    candidates = [(ids[:0], ids[:0], np.empty(0))]
    stack = [(0, np.arange(len(points)), np.zeros(len(points), dtype=np.int64))]
    while stack:
        depth, point_idx, node = stack.pop()
        low, high, anchor = levels[depth]
        dist = _distance_to_box(coords.take(point_idx, axis=1), low, high, node)
        in_range = np.flatnonzero(dist <= best_dist[point_idx] + tie)
        point_idx, node, dist = point_idx[in_range], node[in_range], dist[in_range]
        np.minimum.at(
            best_dist,
            point_idx,
            _euclidean_norm(coords.take(point_idx, axis=1) - anchor.take(node, axis=1)),
        )
        if depth + 1 == len(levels):
            if dist_fn:
                dist = dist_fn(points[point_idx], ids[node])
                np.minimum.at(best_dist, point_idx, dist)
            candidates.append(
                [
                    array[dist <= best_dist[point_idx] + tie]
                    for array in (point_idx, node, dist)
                ]
            )
            continue
        point_idx, node = point_idx.repeat(2), (node[:, None] * 2 + (0, 1)).ravel()
        for start in reversed(range(0, len(point_idx), MAX_OPEN_NODES)):
            stack.append(
                (
                    depth + 1,
                    point_idx[start : start + MAX_OPEN_NODES],
                    node[start : start + MAX_OPEN_NODES],
                )
            )

    point_idx, node, dist = map(np.concatenate, zip(*candidates))
    in_range = dist <= best_dist[point_idx] + tie
    return (
        np.searchsorted(point_idx[in_range], np.arange(len(points))),
        ids[node[in_range]],
        dist[in_range],
    )


def nearest(
    tree: tuple, points: np.ndarray, tie: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of and distance to each point's nearest neighbour in a point tree; ties go to the lowest id."""
    offsets, ids, dists = find_candidate_boxes(tree, points, tie)
    return np.minimum.reduceat(ids, offsets), np.minimum.reduceat(dists, offsets)


def build_segment_tree(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Build a spatial index of line segments from their bounding boxes."""
    boxes = build_tree(
        np.arange(len(ids)),
        np.minimum(starts, ends),
        np.maximum(starts, ends),
        (starts + ends) / 2,
    )
    return boxes, ids, starts, ends - starts


def nearest_segment(
    tree: tuple, points: np.ndarray, tie: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of and distance to each point's nearest line segment; ties go to the lowest id."""
    boxes, ids, starts, directions = tree

    def distance_to_segments(coords: np.ndarray, segments: np.ndarray) -> np.ndarray:
        delta = (coords - starts.take(segments, axis=0)).T
        direction = directions.take(segments, axis=0).T
        projection = sum(delta * direction) / np.maximum(
            sum(direction * direction), np.finfo(float).tiny
        )
        return _euclidean_norm(delta - projection.clip(0, 1) * direction)

    best_ids = np.empty(len(points), ids.dtype)
    best_dist = np.empty(len(points))
    for batch_start in range(0, len(points), MAX_ACTIVE_POINTS):
        batch = slice(batch_start, batch_start + MAX_ACTIVE_POINTS)
        offsets, idx, dists = find_candidate_boxes(
            boxes, points[batch], tie, distance_to_segments
        )
        best_ids[batch], best_dist[batch] = np.minimum.reduceat(
            ids[idx], offsets
        ), np.minimum.reduceat(dists, offsets)
    return best_ids, best_dist


def _initial_distance_bound(levels: list, coords: np.ndarray) -> np.ndarray:
    """Descend greedily to a leaf and return the distance to its anchor, an upper bound that prunes most nodes early."""
    node = np.zeros(coords.shape[1], dtype=np.int64)
    for low, high, _ in levels[1:]:
        node = 2 * node + (
            _distance_to_box(coords, low, high, 2 * node + 1)
            < _distance_to_box(coords, low, high, 2 * node)
        )
    _, _, anchor = levels[-1]
    return _euclidean_norm(coords - anchor.take(node, axis=1))


def _distance_to_box(
    coords: np.ndarray, low: np.ndarray, high: np.ndarray, node: np.ndarray
) -> np.ndarray:
    return _euclidean_norm(
        coords
        - np.minimum(
            np.maximum(coords, low.take(node, axis=1)), high.take(node, axis=1)
        )
    )


def _euclidean_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(component * component for component in vectors))

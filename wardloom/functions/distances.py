"""Euclidean distance helpers for nearest-neighbour join tasks. Each works on one bounded batch of vectors."""

from collections.abc import Iterator, Sequence

import numpy as np

_MATRIX_ENTRIES = 2**18
_FLOAT_TOLERANCE = 1e-12

# (parent IDs, cell IDs, centres) for one tree level, sorted by parent ID and cell ID.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre (its Voronoi cell)."""
    return find_k_nearest(points, centres, 1, np.full(len(points), np.inf))[1]


def k_means(points: np.ndarray, n_centres: int, n_iter: int = 5) -> np.ndarray:
    """Fit up to `n_centres` k-means centres, initialised from the first points. Empty clusters are dropped."""
    centres = points[:n_centres]
    for _ in range(n_iter):
        cluster_ids, assignments, sizes = np.unique(
            nearest_centre(points, centres), return_inverse=True, return_counts=True
        )
        centres = np.zeros((len(cluster_ids), points.shape[1]))
        np.add.at(centres, assignments, points / sizes[assignments, None])
    return centres[np.unique(nearest_centre(points, centres))]


def find_k_nearest(
    points: np.ndarray, references: np.ndarray, k: int, radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (point index, reference index, distance) arrays for each point's k nearest neighbours.

    Ties are broken by the lowest reference index. Fast lower bounds only select candidates, whose
    distances are then computed directly, so identical vectors have a distance of exactly 0.
    Neighbours beyond a point's radius may be omitted.
    """
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for chunk_slice, bounds in _squared_distance_lower_bounds(points, references):
        chunk = points[chunk_slice]
        row_idx = np.arange(len(bounds))
        candidates = np.empty((min(k, len(references)), len(chunk)), int)
        for candidate_idx in candidates:
            candidate_idx[:] = bounds.argmin(axis=1)
            bounds[row_idx, candidate_idx] = np.inf
        sq_distances = np.square(chunk - references[candidates]).sum(axis=2)
        bounds[row_idx, candidates] = sq_distances
        cutoff = np.minimum(sq_distances.max(axis=0), radius[chunk_slice] ** 2) * (
            1 + _FLOAT_TOLERANCE
        )

        point_idx, ref_idx = np.divmod(
            np.flatnonzero(bounds <= cutoff[:, None]), len(references)
        )
        distances = np.sqrt(
            np.square(chunk[point_idx] - references[ref_idx]).sum(axis=1)
        )
        neighbour_rank = np.arange(len(point_idx)) - np.searchsorted(
            point_idx, point_idx
        )
        top_k = np.lexsort((ref_idx, distances, point_idx))[neighbour_rank < k]
        results.append(
            (point_idx[top_k] + chunk_slice.start, ref_idx[top_k], distances[top_k])
        )
    return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))


def nearest_cells(
    points: np.ndarray,
    cell_ids: np.ndarray,
    radius: np.ndarray,
    levels: Sequence[Level],
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search from `cell_ids`, keeping each point's `beam_width` nearest children at each level.

    Return (point index, cell ID) arrays sorted by point. Ties are broken by the lowest cell ID.
    """
    point_idx = np.arange(len(points))
    for parents, children, centres in levels:
        results, cell_order = [
            (np.empty(0, int), np.empty(0, int), np.empty(0))
        ], np.argsort(cell_ids)
        active_cells, starts = np.unique(cell_ids[cell_order], return_index=True)
        for parent, query_idx in zip(
            active_cells, np.split(point_idx[cell_order], starts)[1:], strict=True
        ):
            start, end = np.searchsorted(parents, [parent, parent + 1])
            if start < end:
                local_idx, centre_idx, distances = find_k_nearest(
                    points[query_idx], centres[start:end], beam_width, radius[query_idx]
                )
                results.append(
                    (query_idx[local_idx], children[start + centre_idx], distances)
                )
        point_idx, cell_ids, distances = (
            np.concatenate(parts) for parts in zip(*results, strict=True)
        )
        sort_order = np.lexsort((cell_ids, distances, point_idx))
        beam_idx = sort_order[
            np.arange(len(point_idx))
            - np.searchsorted(point_idx[sort_order], point_idx[sort_order])
            < beam_width
        ]
        point_idx = point_idx[beam_idx]
        cell_ids = cell_ids[beam_idx]
    return point_idx, cell_ids


def cells_in_reach(
    points: np.ndarray, centres: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (point index, centre index, distance) arrays for Voronoi cells that may overlap a point's search radius.

    Pruning relies on each cell being bounded by the perpendicular bisector between its centre and
    any other centre, here the one nearest to the point.
    """
    centre_distances = np.array(
        [np.linalg.norm(centres - centre, axis=1) for centre in centres]
    )
    results = []
    for chunk_slice, bounds in _squared_distance_lower_bounds(points, centres):
        chunk = points[chunk_slice]
        nearest_idx = bounds.argmin(axis=1)
        nearest_sq_distances = np.square(chunk - centres[nearest_idx]).sum(
            axis=1, keepdims=True
        )
        with np.errstate(invalid="ignore"):
            point_idx, centre_idx = np.nonzero(
                ~(
                    bounds
                    > (
                        nearest_sq_distances
                        + 2 * radius[chunk_slice, None] * centre_distances[nearest_idx]
                    )
                    * (1 + _FLOAT_TOLERANCE)
                )
            )
        results.append(
            (
                point_idx + chunk_slice.start,
                centre_idx,
                np.sqrt(bounds[point_idx, centre_idx].clip(0)),
            )
        )
    return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))


def _squared_distance_lower_bounds(
    points: np.ndarray, references: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and squared-distance lower bounds for each chunk of points.

    Each chunk uses one matrix product, reduced by a margin larger than its floating-point error.
    """
    point_sq_norms, ref_sq_norms = (
        np.square(vectors).sum(axis=1) * (1 - _FLOAT_TOLERANCE)
        for vectors in (points, references)
    )
    left = np.column_stack([points, point_sq_norms, np.ones(len(points))])
    right = np.column_stack([-2 * references, np.ones(len(references)), ref_sq_norms]).T
    chunk_size = max(1, _MATRIX_ENTRIES // len(references))
    for start in range(0, len(points), chunk_size):
        chunk_slice = slice(start, start + chunk_size)
        yield chunk_slice, left[chunk_slice] @ right

"""Gini split search for decision tree training tasks, operating on one bounded batch of binned rows.

The root is node 1, and the children of node n are 2n and 2n + 1. Bin matrices have one row per feature.
"""

from collections.abc import Iterable, Iterator

import numpy as np

BINS, MAX_DEPTH = 256, 30
# Sentinel used as the split feature index of a leaf node.
LEAF = -1

Nodes = dict[str, np.ndarray]


def quantile_bin_edges(
    values: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return midpoints that split sorted distinct values into at most `n_bins` bins of roughly equal frequency."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    target_count = stride = cumulative_counts[-1] / n_bins
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target_count) < abs(
            cumulative_counts[i + 1] - target_count
        ):
            edge_indices.append(i)
            target_count += stride
    return midpoints[edge_indices[: n_bins - 1]]


def find_best_splits(
    node_ids: np.ndarray,
    totals: np.ndarray,
    histograms: Iterable[tuple[np.ndarray, np.ndarray]],
    min_leaf_rows: int,
) -> Nodes:
    """Find each node's highest-gain split (feature `input`, last left `bin`) and majority class (`target`).

    Ties are broken by the lowest feature index, then the lowest bin. `totals` holds row counts by
    class and node. Each feature's histogram holds its non-empty cells, encoded as
    `node index * BINS + bin`, and the row counts by class and cell.
    """
    sizes = totals.sum(axis=0)
    impurity = _gini(totals)
    offsets = totals.cumsum(axis=1) - totals
    best_features = np.full(len(node_ids), LEAF)
    best_gain = np.zeros(len(node_ids))
    best_bins = np.zeros_like(node_ids)
    left_sizes = np.zeros_like(node_ids)
    for feature_idx, (cells, counts) in enumerate(histograms):
        node_idx = cells // BINS
        left = counts.cumsum(axis=1) - offsets.take(node_idx, axis=1)
        right = totals.take(node_idx, axis=1) - left
        n = sizes[node_idx]
        n_left = left.sum(axis=0)
        gain = (
            impurity[node_idx]
            - n_left / n * _gini(left)
            - (n - n_left) / n * _gini(right)
        )
        gain[np.minimum(n_left, n - n_left) < min_leaf_rows] = 0

        starts = np.searchsorted(node_idx, np.arange(len(node_ids)))
        max_gain_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, starts)[node_idx]
        )
        split_idx = max_gain_idx[np.searchsorted(max_gain_idx, starts)]
        is_better = (gain[split_idx] > best_gain) & (node_ids < 2**MAX_DEPTH)
        best_features[is_better], best_bins[is_better] = (
            feature_idx,
            cells[split_idx[is_better]] % BINS,
        )
        best_gain[is_better], left_sizes[is_better] = (
            gain[split_idx[is_better]],
            n_left[split_idx[is_better]],
        )
    split = {
        "input": best_features,
        "bin": best_bins,
        "gain": best_gain,
        "n_left": left_sizes,
    }
    majority = {"target": totals.argmax(axis=0), "purity": totals.max(axis=0) / sizes}
    return {"node": node_ids, "n_rows": sizes, **majority, **split}


def grow_subtree(
    root: int, bins: np.ndarray, targets: np.ndarray, min_leaf_rows: int
) -> Iterator[Nodes]:
    """Grow the subtree at `root` from all rows assigned to it, yielding its nodes level by level."""
    node_ids, node_idx, n_classes = (
        np.array([root]),
        np.zeros(len(targets), int),
        targets.max() + 1,
    )
    while len(node_ids):
        histograms = (
            _histogram(
                node_idx * BINS + feature_bins, len(node_ids) * BINS, targets, n_classes
            )
            for feature_bins in bins
        )
        level = find_best_splits(
            node_ids,
            class_counts(node_idx, len(node_ids), targets, n_classes),
            histograms,
            min_leaf_rows,
        )
        yield level
        is_split = level["input"] != LEAF
        is_active = is_split[node_idx]
        goes_right = (
            bins[level["input"][node_idx], np.arange(len(node_idx))]
            > level["bin"][node_idx]
        )
        node_idx = (2 * (is_split.cumsum() - 1)[node_idx] + goes_right)[is_active]
        node_ids, bins, targets = (
            (2 * node_ids[is_split, None] + [0, 1]).ravel(),
            bins.compress(is_active, axis=1),
            targets[is_active],
        )


def class_counts(
    groups: np.ndarray, n_groups: int, targets: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count rows by class and group."""
    return np.bincount(
        targets * n_groups + groups, minlength=n_classes * n_groups
    ).reshape(n_classes, n_groups)


def _histogram(
    row_cells: np.ndarray, n_cells: int, targets: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    is_occupied = np.zeros(n_cells, bool)
    compact_idx = np.empty(n_cells, np.int32)
    is_occupied[row_cells] = True
    cells = np.flatnonzero(is_occupied)
    compact_idx[cells] = np.arange(len(cells))
    return cells, class_counts(compact_idx[row_cells], len(cells), targets, n_classes)


def _gini(counts: np.ndarray) -> np.ndarray:
    return np.subtract.reduce(
        np.square(counts / counts.sum(axis=0).clip(1)), axis=0, initial=1.0
    )

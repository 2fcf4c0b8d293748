"""NumPy kernels that tasks run for each level of a regression tree: build histograms and select splits.

Each example is encoded as one bin index per feature. A categorical feature uses its category code as the bin and splits
one-vs-rest, which is equivalent to a split on a one-hot indicator. The cost per example is independent of cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfpulse.runtime.memory import prepare_for_short_tasks

DRAW_BITS = 16

# Dense counting is faster than sorting up to this ratio of histogram cells to examples.
MAX_CELLS_PER_EXAMPLE = 8

# Near the root, a full scan per split is faster than a lookup per example. Node IDs at these levels fit in a byte.
SCANNED_LEVELS = 6

# Bins ``low`` through ``high`` of the split feature ``asked`` go to node ``left``; all others go to ``left + 1``.
_NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("asked", "low", "high", "left")]
    + [(name, np.float64) for name in ("size", "total", "gain")]
)


class Growth(NamedTuple):
    """Training parameters shared by all trees in an ensemble.

    ``widths`` holds the bin count of each feature; the first ``n_numeric`` features have ordered bins. ``copies[k]`` is
    the number of possible random draws that sample an example k times. Targets are quantized to multiples of ``grain``,
    a power of two that keeps all sums exact, so splits do not depend on task completion order.
    """

    widths: tuple[int, ...]
    n_numeric: int
    max_depth: int
    min_leaf_size: int
    input_share: float
    copies: np.ndarray
    grain: float

    @property
    def n_slots(self) -> int:
        """The feature vector length, with one slot per numeric feature and per one-hot indicator."""
        return self.n_numeric + sum(self.widths[self.n_numeric :])

    def slots(self, feature_ids: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Map (feature, bin) pairs to their indices in the feature vector."""
        offsets = np.cumsum([0, *[1] * self.n_numeric, *self.widths[self.n_numeric :]])
        return offsets[feature_ids] + np.where(feature_ids < self.n_numeric, 0, bins)


class Slice(NamedTuple):
    """A batch of examples: their key hashes, their targets, and one array of bin indices per feature."""

    hashes: np.ndarray
    targets: np.ndarray
    bins: Sequence[np.ndarray]


class Histogram(NamedTuple):
    """Sample count and target sum of each non-empty cell, indexed by feature, then open node, then bin."""

    cells: np.ndarray
    sizes: np.ndarray
    totals: np.ndarray


def _make_leaf_nodes(first_id: int, n_nodes: int) -> np.ndarray:
    """Create leaf nodes, which route every example back to themselves."""
    nodes = np.zeros(n_nodes, _NODE_DTYPE)
    nodes["left"], nodes["high"] = (
        np.arange(first_id, first_id + n_nodes),
        np.iinfo(np.int64).max,
    )
    return nodes


class Tree(NamedTuple):
    """A regression tree stored in level order. The last ``n_open`` nodes are open, meaning they can still be split."""

    seed: int
    nodes: np.ndarray
    n_open: int = 1
    depth: int = 0

    @classmethod
    def root(cls, *seeds: int) -> Tree:
        """Create an untrained tree with only a root node."""
        return cls(
            int(
                np.random.default_rng([seed % 2**64 for seed in seeds]).integers(2**63)
            ),
            _make_leaf_nodes(0, 1),
        )

    @property
    def is_summed(self) -> np.ndarray:
        """Mask of the open nodes whose histograms are built from examples: the root, or each smaller sibling."""
        if not self.depth:
            return np.ones(1, bool)
        sizes = self.nodes["size"][len(self.nodes) - self.n_open :].reshape(-1, 2)
        return (sizes.argmin(axis=1)[:, None] == [0, 1]).ravel()

    def descend(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return the ID of the leaf that each example in a slice reaches."""
        node_ids = np.zeros(len(bins[0]), np.uint8)
        level = [0]
        for _ in range(min(self.depth, SCANNED_LEVELS)):
            parents, level = level, []
            for parent, (feature_id, low, high, left, *_) in zip(
                parents, self.nodes[parents].tolist()
            ):
                if left != parent:
                    goes_right = (
                        bins[feature_id] != high if low else bins[feature_id] > high
                    )
                    node_ids += (node_ids == parent).view(np.uint8) * (
                        goes_right.view(np.uint8) + (left - parent)
                    )
                    level += [left, left + 1]
        node_ids = node_ids.astype(np.int64)
        if self.depth > SCANNED_LEVELS:
            bin_matrix = np.asarray(bins)
            rows = np.arange(len(node_ids))
            offsets = self.nodes["asked"] * len(node_ids)
            left = self.nodes["left"].copy()
            low, high = (
                self.nodes[name].astype(bin_matrix.dtype) for name in ("low", "high")
            )
            for _ in range(SCANNED_LEVELS, self.depth):
                bin_ids = bin_matrix.take(offsets.take(node_ids) + rows)
                node_ids = left.take(node_ids) + (
                    (bin_ids < low.take(node_ids)) | (bin_ids > high.take(node_ids))
                )
        return node_ids


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _draw_sample_counts(growth: Growth, tree: Tree, hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ np.uint64(tree.seed)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 32)) * np.uint64(0x94D049BB133111EB)
    count_lookup = np.repeat(
        np.arange(len(growth.copies), dtype=np.uint8), growth.copies
    )
    return count_lookup.take((mixed >> (64 - DRAW_BITS)).view(np.int64))


def sum_slice(growth: Growth, tree: Tree, examples: Slice) -> Histogram:
    """Build a slice's histogram from the examples sampled for this tree that reach an ``is_summed`` node."""
    prepare_for_short_tasks()
    n_closed = len(tree.nodes) - tree.n_open
    leaf_ids = tree.descend(examples.bins)
    rows = np.flatnonzero(
        np.concatenate([np.zeros(n_closed, bool), tree.is_summed]).take(leaf_ids)
    )
    sample_counts = _draw_sample_counts(growth, tree, examples.hashes.take(rows))
    sampled = np.flatnonzero(sample_counts > 0)
    rows, weights = rows.take(sampled), sample_counts.take(sampled).astype(float)
    node_idx = leaf_ids.take(rows) - n_closed
    targets = (
        np.rint(examples.targets.take(rows) / growth.grain) * growth.grain * weights
    )

    def build_feature_histogram(feature_id: int, n_bins: int) -> tuple[np.ndarray, ...]:
        cell_idx = node_idx * n_bins + examples.bins[feature_id].take(rows)
        n_cells = tree.n_open * n_bins
        is_sparse = n_cells > MAX_CELLS_PER_EXAMPLE * len(rows)
        if is_sparse:
            unique_cells, cell_idx = np.unique(cell_idx, return_inverse=True)
        sizes = np.bincount(cell_idx, weights)
        totals = np.bincount(cell_idx, targets)
        nonempty = np.flatnonzero(sizes > 0)
        cells = unique_cells if is_sparse else nonempty
        stride = max(growth.widths)
        return (
            feature_id * tree.n_open * stride
            + cells // n_bins * (stride - n_bins)
            + cells,
            sizes[nonempty],
            totals[nonempty],
        )

    cells, sizes, totals = map(
        np.concatenate,
        zip(*(build_feature_histogram(*entry) for entry in enumerate(growth.widths))),
    )
    return Histogram(_downcast(cells), _downcast(sizes), totals)


def merge_histograms(*histograms: Histogram) -> Histogram:
    """Merge partial histograms by summing the counts and targets of each cell."""
    cells, sizes, totals = map(np.concatenate, zip(*histograms))
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    group_starts = np.flatnonzero(np.diff(cells.astype(np.int64), prepend=-1) > 0)
    sizes, totals = (
        np.add.reduceat(values[order].astype(float), group_starts)
        for values in (sizes, totals)
    )
    return Histogram(cells[group_starts], _downcast(sizes), totals)


def split_open_nodes(growth: Growth, tree: Tree, histogram: Histogram) -> Tree:
    """Split each open node to minimize squared error. If the sample is empty, reseed the tree so that it resamples."""
    if not len(histogram.cells):
        return Tree.root(tree.seed)
    group_ids, bins = np.divmod(histogram.cells.astype(np.int64), max(growth.widths))
    feature_ids, node_idx = np.divmod(group_ids, tree.n_open)
    group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1) > 0)
    is_numeric = feature_ids < growth.n_numeric

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = np.cumsum(values)
        left = np.where(
            is_numeric,
            cumulative - (cumulative - values)[group_starts][group_ids],
            values,
        )
        return left, np.add.reduceat(values, group_starts)[group_ids] - left

    (n_left, n_right), (left_sum, right_sum) = compute_split_sums(
        histogram.sizes.astype(float)
    ), compute_split_sums(histogram.totals)
    is_valid = (np.minimum(n_left, n_right) >= growth.min_leaf_size) & (
        tree.depth < growth.max_depth
    )
    if growth.input_share < 1:
        feature_mask = np.arange(growth.n_slots) < math.ceil(
            growth.input_share * growth.n_slots
        )
        feature_mask = np.random.default_rng([tree.seed, tree.depth]).permuted(
            np.tile(feature_mask, (tree.n_open, 1)), axis=1
        )
        is_valid &= feature_mask[node_idx, growth.slots(feature_ids, bins)]
    mean_diff = left_sum / n_left - right_sum / np.maximum(n_right, 1)
    gains = np.where(
        is_valid, n_left * n_right * (mean_diff / (n_left + n_right)) ** 2, 0.0
    )
    max_gains = (
        np.maximum.reduceat(gains, group_starts).reshape(-1, tree.n_open).max(axis=0)
    )
    tied = np.flatnonzero((gains == max_gains[node_idx]) & (gains > 0))
    best = tied[np.unique(node_idx[tied], return_index=True)[1]]

    n_nodes = len(tree.nodes)
    nodes = np.concatenate([tree.nodes, _make_leaf_nodes(n_nodes, 2 * len(best))])
    parents = n_nodes - tree.n_open + node_idx[best]
    nodes["asked"][parents], nodes["gain"][parents] = feature_ids[best], gains[best]
    nodes["low"][parents], nodes["high"][parents] = (
        np.where(is_numeric[best], 0, bins[best]),
        bins[best],
    )
    nodes["left"][parents] = np.arange(n_nodes, len(nodes), 2)
    for name, left, right in (
        ("size", n_left, n_right),
        ("total", left_sum, right_sum),
    ):
        nodes[name][n_nodes - tree.n_open : n_nodes] = (left + right)[
            group_starts[: tree.n_open]
        ]
        nodes[name][n_nodes:] = np.column_stack([left[best], right[best]]).ravel()
    return Tree(
        tree.seed,
        nodes,
        2 * len(best) if tree.depth + 1 < growth.max_depth else 0,
        tree.depth + 1,
    )


def _subtract_sibling_histograms(
    growth: Growth, tree: Tree, histogram: Histogram
) -> Histogram:
    """Subtract each ``is_summed`` node's histogram from its sibling's cells, which initially hold the parent's."""
    cells = histogram.cells.astype(np.int64)
    sizes = histogram.sizes.copy()
    totals = histogram.totals.copy()
    stride = max(growth.widths)
    node_idx = cells // stride % tree.n_open
    summed_idx = np.flatnonzero(tree.is_summed.take(node_idx))
    sibling_idx = cells.searchsorted(
        cells[summed_idx] + np.where(node_idx[summed_idx] & 1, -stride, stride)
    )
    sizes[sibling_idx] -= sizes[summed_idx]
    totals[sibling_idx] -= totals[summed_idx]
    nonempty = np.flatnonzero(sizes > 0)
    return Histogram(cells[nonempty], sizes[nonempty], totals[nonempty])


def grow_tree_level(
    growth: Growth, tree: Tree, merged: Histogram
) -> tuple[Tree, list[Histogram]]:
    """Grow one level from all slice histograms merged with the parent histograms of the previous level.

    Also returns the parent histograms for the next level, if any, re-indexed to each parent's larger child. Sums are
    exact, so that child's histogram is its parent's minus its sibling's, and below the root at most half of the
    examples are aggregated.
    """
    histogram = (
        _subtract_sibling_histograms(growth, tree, merged) if tree.depth else merged
    )
    next_tree = split_open_nodes(growth, tree, histogram)
    if not (next_tree.depth and next_tree.n_open):
        return next_tree, []
    stride = max(growth.widths)
    larger_children = np.full(tree.n_open, -1)
    is_split = (
        next_tree.nodes["gain"][len(tree.nodes) - tree.n_open : len(tree.nodes)] > 0
    )
    larger_children[is_split] = np.flatnonzero(~next_tree.is_summed)
    group_ids, bins = np.divmod(histogram.cells.astype(np.int64), stride)
    feature_ids, node_idx = np.divmod(group_ids, tree.n_open)
    cells = (feature_ids * next_tree.n_open + larger_children[node_idx]) * stride + bins
    split_idx = np.flatnonzero(is_split[node_idx])
    return next_tree, [
        Histogram(
            _downcast(cells[split_idx]),
            histogram.sizes[split_idx],
            histogram.totals[split_idx],
        )
    ]


def subtract_tree(tree: Tree, share: float, examples: Slice) -> Slice:
    """Return the slice with its targets replaced by residuals: target minus ``share`` times the tree's prediction."""
    predictions = share * tree.nodes["total"] / tree.nodes["size"]
    leaf_ids = tree.descend(examples.bins)
    return examples._replace(targets=examples.targets - predictions.take(leaf_ids))

"""The two steps that add a level to a random forest: building histograms and choosing splits.

Examples are encoded as cells. A cell is a bit-packed integer with the label in its lowest bit,
followed by the bin of each feature, so a test on any feature is a mask and a comparison.
"""

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

BIN_BITS = 7
MAX_BINS = 2**BIN_BITS
NO_SPLIT = -1
ROOT = 1

# Poisson sampling uses a quantile lookup table, with a normal approximation for larger means.
_QUANTILE_BITS = 12
_NORMAL_APPROX_THRESHOLD = 63


def bin_offset(feature: int | np.ndarray) -> int | np.ndarray:
    """Return the bit offset of the feature's bin within a cell."""
    return 1 + feature * BIN_BITS


class BootstrapSampler:
    """Generates per-tree bootstrap sample counts for the cells of a block.

    Each row is sampled Poisson(1) times, so each cell is sampled Poisson(`count`) times. Randomness
    comes only from the cell's `hash` and the tree, so it doesn't matter which block holds a cell.
    """

    def __init__(self, block: pa.Table):
        counts = block["count"].to_numpy()
        use_normal = counts > _NORMAL_APPROX_THRESHOLD
        self._hashes = block["hash"].to_numpy().view(np.uint64)
        self._first_quantile = np.where(use_normal, 0, counts) << _QUANTILE_BITS
        self._shift = counts * use_normal + 0.5
        self._scale = np.where(use_normal, np.sqrt(counts), 1)

        probs = (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS
        quantiles = [list(map(NormalDist().inv_cdf, probs.tolist()))]
        for mean in range(1, _NORMAL_APPROX_THRESHOLD + 1):
            pmf = np.cumprod(
                np.append(
                    math.exp(-mean), mean / np.arange(1, 3 * _NORMAL_APPROX_THRESHOLD)
                )
            )
            quantiles.append(np.searchsorted(pmf.cumsum(), probs))
        self._quantiles = np.concatenate(quantiles, dtype=np.float32)

    def draws(self, tree: int) -> np.ndarray:
        """Return the bootstrap sample count of each cell for the given tree."""
        multiplier = np.random.PCG64(tree).random_raw() | 1
        quantile_idx = (self._hashes * multiplier >> (64 - _QUANTILE_BITS)).view(
            np.int64
        )
        quantile = self._quantiles.take(self._first_quantile + quantile_idx)
        return (self._shift + self._scale * quantile).astype(np.int64)


class Splits(NamedTuple):
    """Selected splits, one entry per node. `counts` holds sample counts by side and class."""

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    last_left_bin: np.ndarray
    counts: np.ndarray

    def to_arrow(self) -> pa.RecordBatch:
        """Convert to a record batch with one row per node."""
        *columns, counts = self
        flat_counts = pa.ListArray.from_arrays(
            np.arange(len(counts) + 1) * 4, counts.ravel()
        )
        return pa.record_batch([*columns, flat_counts], list(self._fields))

    @classmethod
    def from_arrow(cls, rows: pa.Table) -> Self:
        """Build splits from rows produced by `to_arrow`."""
        *columns, counts = (column.combine_chunks() for column in rows.columns)
        return cls(
            *map(np.array, columns), np.array(counts.flatten()).reshape(-1, 2, 2)
        )


class PartialForest:
    """A partially trained forest, stored as (tree, node) arrays. Node k has children 2k and 2k + 1.

    An open node is one that has yet to be split. All open nodes are at the same `depth`.
    """

    def __init__(
        self,
        n_trees: int,
        max_depth: int,
        n_features: int,
        n_bins: int,
        class_weights: Sequence[float],
        seed: int,
    ):
        self.depth = 0
        self.max_depth = max_depth
        self.n_features = n_features
        self.n_bins = n_bins
        self.class_weights = np.array(class_weights)
        self.seed = seed
        self.feature = np.full((n_trees, 2 ** (max_depth + 1)), NO_SPLIT, np.int8)
        self.last_left_bin = np.zeros(self.feature.shape, np.int8)
        self.is_open = np.zeros(self.feature.shape, bool)
        self.is_open[:, ROOT] = True

    def histograms(
        self, block: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the block's sparse histogram for each unfinished tree as (tree, indices, counts).

        A histogram counts bootstrap samples by candidate feature, open node, class and bin.
        """
        all_cells = block["cell"].to_numpy()
        sampler = BootstrapSampler(block)
        for tree in np.flatnonzero(self.is_open.any(axis=1)).tolist():
            weights = sampler.draws(tree)
            in_bag = np.flatnonzero(weights > 0)
            cells = all_cells.take(in_bag)
            weights = weights.take(in_bag)
            # Open nodes are numbered from 1; slot 0 is for cells that already reached a leaf.
            node_to_slot = np.cumsum(self.is_open[tree]) * self.is_open[tree]
            slots = node_to_slot.take(self._nodes(tree, cells))
            active = np.flatnonzero(slots > 0)
            cells = cells.take(active)
            weights = weights.take(active)
            slots = slots.take(active) - 1

            offsets = bin_offset(self._candidates(tree))
            first_bins = (2 * slots + (cells & 1)) * self.n_bins
            histogram = np.zeros(
                (len(offsets), offsets.shape[1] * 2 * self.n_bins), np.int64
            )
            for offset, counts in zip(offsets, histogram):
                np.add.at(
                    counts,
                    first_bins + (cells >> offset.take(slots) & MAX_BINS - 1),
                    weights,
                )
            nonzero_idx = np.flatnonzero(histogram > 0)
            yield tree, nonzero_idx.astype(np.int32), histogram.take(nonzero_idx)

    def empty_histogram(self, tree: int) -> np.ndarray:
        """Return a zeroed accumulator for the tree's per-block histograms."""
        return np.zeros(self._candidates(tree).size * 2 * self.n_bins, np.int64)

    def best_splits(self, tree: int, histogram: np.ndarray) -> Splits:
        """Pick each open node's split by minimum weighted Gini impurity over the full histogram."""
        nodes = np.flatnonzero(self.is_open[tree])
        candidates = self._candidates(tree)
        left = histogram.reshape(*candidates.shape, 2, self.n_bins).cumsum(axis=-1)
        right = left[..., -1:] - left
        impurity = self._impurity(left) + self._impurity(right)

        slot = np.arange(len(nodes))
        candidate = impurity.min(axis=-1).argmin(axis=0)
        last_left_bin = impurity[candidate, slot].argmin(axis=-1)
        can_split = np.isfinite(impurity[candidate, slot, last_left_bin])
        feature = np.where(can_split, candidates[candidate, slot], NO_SPLIT)
        counts = np.stack(
            [side[candidate, slot, :, last_left_bin] for side in (left, right)], 1
        )
        return Splits(np.full(len(nodes), tree), nodes, feature, last_left_bin, counts)

    def add_level(self, splits: Splits) -> None:
        """Apply the splits of all open nodes and open the children that contain both classes."""
        tree, node, feature, last_left_bin, counts = splits
        self.feature[tree, node], self.last_left_bin[tree, node] = (
            feature,
            last_left_bin,
        )
        self.depth += 1
        can_grow = (feature != NO_SPLIT) & (self.depth < self.max_depth)
        for side in (0, 1):
            self.is_open[tree, 2 * node + side] = can_grow & counts[:, side].all(axis=1)
        self.is_open[tree, node] = False

    def _nodes(self, tree: int, cells: np.ndarray) -> np.ndarray:
        """Return each cell's node at the current depth. Cells past a leaf map to a closed node."""
        offset = bin_offset(np.maximum(self.feature[tree], 0).astype(np.int64))
        feature_mask = (MAX_BINS - 1) << offset
        threshold = self.last_left_bin[tree] << offset
        nodes = np.full(len(cells), ROOT)
        for _ in range(self.depth):
            nodes += nodes + (
                (cells & feature_mask.take(nodes)) > threshold.take(nodes)
            )
        return nodes

    def _candidates(self, tree: int) -> np.ndarray:
        """Sample candidate split features, returning one column per open node."""
        rng = np.random.default_rng([self.seed, self.depth, tree])
        permutations = rng.random((self.n_features, self.is_open[tree].sum())).argsort(
            axis=0
        )
        return permutations[: math.ceil(math.sqrt(self.n_features))]

    def _impurity(self, side: np.ndarray) -> np.ndarray:
        """Return one side's contribution to the weighted Gini impurity, or infinity if empty."""
        normal, fraud = (
            side[..., label, :] * self.class_weights[label] for label in (0, 1)
        )
        total_weight = normal + fraud
        impurity = np.full(total_weight.shape, np.inf)
        return np.divide(
            normal * fraud, total_weight, out=impurity, where=total_weight > 0
        )

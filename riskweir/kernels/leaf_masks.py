"""Score a batch of rows with a forest by intersecting bitmasks instead of traversing its trees.

Each leaf covers one interval per feature and is assigned a bit. For each feature, a lookup table
maps a value to the leaves whose interval contains it. ANDing a row's table entries yields one set
bit per tree, which identifies the row's exit leaf. This follows QuickScorer (Lucchese et al.,
SIGIR 2015) and finds exactly the same leaves as tree traversal, several times faster.
"""

import numpy as np
import pandas as pd

_WORD_BITS = 64
# Words and rows processed per step, sized to fit in a core's cache.
_BLOCK_WORDS = 32
_BLOCK_ROWS = 512
_MIN_REPEATS = 6


def build_lookup_tables(
    tree_sizes, feature, threshold, left, right, leaf_value, *, n_features, edge_value
):
    """Build lookup tables from node arrays concatenated by tree, with each tree's root first.

    A leaf's score is its `leaf_value` plus `edge_value` times its depth. The result contains only
    builtins and arrays, so it can be broadcast.
    """
    roots = np.cumsum(tree_sizes) - tree_sizes
    tree = np.repeat(np.arange(len(roots)), tree_sizes)

    # A feature's thresholds divide its axis into bins; a node covers bins `start` to `stop` - 1.
    bin_edges = [np.unique(threshold[feature == axis]) for axis in range(n_features)]
    first_right_bin = np.zeros(len(feature), np.int32)
    for axis, edges in enumerate(bin_edges):
        first_right_bin[feature == axis] = (
            np.searchsorted(edges, threshold[feature == axis]) + 1
        )
    start = np.zeros((len(feature), n_features), np.int32)
    stop = start + np.array([len(edges) + 1 for edges in bin_edges], np.int32)
    depth = np.zeros(len(feature))
    nodes = roots
    while len(nodes := nodes[feature[nodes] >= 0]):
        left_nodes = left[nodes] + roots[tree[nodes]]
        right_nodes = right[nodes] + roots[tree[nodes]]
        for children in (left_nodes, right_nodes):
            start[children], stop[children] = start[nodes], stop[nodes]
            depth[children] = depth[nodes] + 1
        axis = feature[nodes]
        boundary = np.clip(
            first_right_bin[nodes], start[nodes, axis], stop[nodes, axis]
        )
        stop[left_nodes, axis] = start[right_nodes, axis] = boundary
        nodes = np.concatenate([left_nodes, right_nodes])

    # Trees never share a word, so at most one bit per word is set after the AND.
    leaves = np.flatnonzero(feature < 0)
    bit = (
        np.arange(len(leaves)) - np.searchsorted(leaves, roots)[tree[leaves]]
    ) % _WORD_BITS
    block, word = np.divmod(np.cumsum(bit == 0) - 1, _BLOCK_WORDS)
    scores = (leaf_value + edge_value * depth)[leaves]
    blocks = [
        _build_block_tables(
            bin_edges,
            start[leaves[idx]],
            stop[leaves[idx]],
            word[idx],
            bit[idx],
            scores[idx],
        )
        for idx in np.split(np.arange(len(leaves)), np.flatnonzero(np.diff(block)) + 1)
    ]
    return bin_edges, blocks, len(roots)


def _build_block_tables(bin_edges, start, stop, word, bit, scores):
    n_words = word[-1] + 1
    mask = np.uint64(1) << bit.astype(np.uint64)
    tables = []
    for axis, edges in enumerate(bin_edges):
        is_boundary = np.zeros(len(edges) + 2, np.uint16)
        is_boundary[start[:, axis]] = is_boundary[stop[:, axis]] = 1
        bin_to_row = np.cumsum(is_boundary, dtype=np.uint16)
        toggles = np.zeros((bin_to_row[-1] + 1, n_words), np.uint64)
        for boundary in (start, stop):
            np.bitwise_xor.at(toggles, (bin_to_row[boundary[:, axis]], word), mask)
        tables.append((bin_to_row, np.bitwise_xor.accumulate(toggles)))
    # The extra slot is read when a word has no bits set.
    score_by_bit = np.zeros((n_words, _WORD_BITS + 1))
    score_by_bit[word, bit] = scores
    return tables, score_by_bit


def mean_leaf_value(forest, points):
    """Return the mean leaf score per row of `points`. `forest` comes from `build_lookup_tables`."""
    bin_edges, blocks, n_trees = forest
    feature_bins = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, points.T)
    ]
    low_card_axes, other_axes, group_ids, representative_rows = (
        _low_cardinality_combinations(feature_bins)
    )
    totals = np.zeros(len(points))
    for tables, score_by_bit in blocks:
        lookups = [
            (masks, rows.take(bins))
            for (rows, masks), bins in zip(tables, feature_bins)
        ]
        group_masks = _intersect_masks(
            [lookups[axis] for axis in low_card_axes], representative_rows
        )
        lookups = [(group_masks, group_ids), *(lookups[axis] for axis in other_axes)]
        word_offset = np.arange(0, score_by_bit.size, _WORD_BITS + 1, dtype=np.uint16)
        for batch_start in range(0, len(points), _BLOCK_ROWS):
            batch = slice(batch_start, batch_start + _BLOCK_ROWS)
            leaf_bits = _intersect_masks(lookups, batch)
            # The index of a single set bit is popcount(x - 1). "wrap" skips the bounds check.
            leaf_bits -= np.uint64(1)
            scores = score_by_bit.take(
                np.bitwise_count(leaf_bits) + word_offset, mode="wrap"
            )
            totals[batch] += np.einsum("ij->i", scores)
    return totals / n_trees


def _low_cardinality_combinations(feature_bins):
    """Group rows by low-cardinality features (e.g. hour, weekday) to evaluate each group once.

    Returns those features, the other features, each row's group ID and one row index per group.
    """
    first_axis, *other_axes = np.argsort(
        [np.count_nonzero(np.bincount(bins)) for bins in feature_bins]
    )
    low_card_axes, (group_ids, uniques) = [first_axis], pd.factorize(
        feature_bins[first_axis]
    )
    while other_axes:
        refined_groups = pd.factorize(group_ids << 32 | feature_bins[other_axes[0]])
        if len(refined_groups[1]) * _MIN_REPEATS > len(group_ids):
            break
        group_ids, uniques = refined_groups
        low_card_axes.append(other_axes.pop(0))
    representative_rows = np.zeros(len(uniques), int)
    representative_rows[group_ids] = np.arange(len(group_ids))
    return low_card_axes, other_axes, group_ids, representative_rows


def _intersect_masks(lookups, selection):
    entries = (masks.take(rows[selection], axis=0) for masks, rows in lookups)
    intersection = next(entries)
    for entry in entries:
        intersection &= entry
    return intersection

"""Fit the class-balanced random forest on all rows.

The trees cannot distinguish rows that share a quantile bin in every feature, so rows are first
aggregated into cells, after which the cost no longer depends on the row count. Each level is one
Spark job that maps blocks of cells to sparse class histograms and reduces them by tree to the
best splits, as in PLANET (Panda et al., VLDB 2009). All counts are integers and all sampling is
hash-based, so the same rows and seed produce the same forest on any cluster.

Spark ML's classifier bootstraps by partition and keeps state for each (row, tree) pair, so its
forest depends on the partitioning and is far slower to fit at 200 trees.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskweir.kernels.forest_levels import (
    NO_SPLIT,
    ROOT,
    PartialForest,
    Splits,
    bin_offset,
)
from riskweir.models.binning import BIN_COLUMNS, bin_edges, with_bins
from riskweir.models.forests import RANDOM_FOREST
from riskweir.models.scaler import IDENTITY_SCALER, Scaler
from riskweir.models.settings import TrainingSettings
from riskweir.operators.frames import persisted
from riskweir.operators.ranks import random_key
from riskweir.operators.training_sets import class_sizes
from riskweir.schemas import FEATURES, LABELS

# Approximate upper limit on cells per task (48 MB).
MAX_CELLS_PER_BLOCK = 2_000_000
# Smaller blocks don't justify the overhead of a separate task.
MIN_CELLS_PER_BLOCK = 8_000

_TREES_PER_BATCH = 16

_HISTOGRAMS_SCHEMA = "tree int, entries binary, counts binary"
_SPLITS_SCHEMA = (
    "tree long, node long, feature long, last_left_bin long, counts array<long>"
)

_Batches = Iterator[pa.RecordBatch]


def fit_random_forest(
    examples: DataFrame, settings: TrainingSettings, scaler: Scaler = IDENTITY_SCALER
) -> pa.Table:
    """Fit the forest with balanced class weights and return one row per tree.

    Requires a unique `row_id`, a label and finite features. The fitted trees expect features
    scaled by `scaler`.
    """
    rows = examples.select(
        "row_id", col("is_fraud").cast("int"), *scaler.scaled_features()
    )
    sizes = class_sizes(rows)
    class_weights = [sum(sizes) / (len(LABELS) * max(size, 1)) for size in sizes]
    forest_shape = (
        settings.rf_n_estimators,
        settings.rf_max_depth,
        len(FEATURES),
        settings.rf_max_bins,
    )
    forest = PartialForest(*forest_shape, class_weights, settings.seed)
    class_counts = np.zeros((*forest.feature.shape, len(LABELS)), np.int64)
    if not all(sizes):
        # With only one class there is nothing to split, so every tree is a single leaf.
        class_counts[:, ROOT] = sizes
        return _build_tree_table(forest, class_counts, edges=[np.zeros(1)])

    edges = bin_edges(
        rows, sizes, settings.rf_max_bins, settings.rf_edge_sample, settings.seed
    )
    with persisted(_count_rows_per_cell(rows, edges, settings.seed)) as cells:
        with persisted(cells.repartition(_block_count(cells), "cell")) as blocks:
            while forest.is_open.any():
                splits = _find_level_splits(blocks, forest)
                forest.add_level(splits)
                class_counts[splits.tree, splits.node] = splits.counts.sum(axis=1)
                for side in (0, 1):
                    class_counts[splits.tree, 2 * splits.node + side] = splits.counts[
                        :, side
                    ]
    return _build_tree_table(forest, class_counts, edges)


def _count_rows_per_cell(
    rows: DataFrame, edges: Sequence[np.ndarray], seed: int
) -> DataFrame:
    """Return each distinct `cell` with its row `count` and a `hash` for bootstrap sampling."""
    shifted_bins = (
        f"shiftleft(bigint({name}), {bin_offset(i)})"
        for i, name in enumerate(BIN_COLUMNS)
    )
    cell = expr(" | ".join(["is_fraud", *shifted_bins])).alias("cell")
    cell_counts = with_bins(rows, edges).groupBy(cell).count()
    return cell_counts.withColumn("hash", random_key("cell", seed, "bootstrap"))


def _block_count(cells: DataFrame) -> int:
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    n_cells = cells.count()
    return max(
        n_cells // MAX_CELLS_PER_BLOCK + 1, min(n_cores, n_cells // MIN_CELLS_PER_BLOCK)
    )


def _find_level_splits(blocks: DataFrame, forest: PartialForest) -> Splits:
    """Find and collect the best splits for all open nodes. The settings bound the node count."""

    def build_histograms(batches: _Batches) -> _Batches:
        if not (block := list(batches)):
            return
        for tree_batch in batched(
            forest.histograms(pa.Table.from_batches(block)), _TREES_PER_BATCH
        ):
            trees, *arrays = zip(*tree_batch)
            binary_columns = (
                [array.tobytes() for array in column] for column in arrays
            )
            yield pa.record_batch(
                [np.int32(trees), *binary_columns], ["tree", "entries", "counts"]
            )

    def choose_splits(batches: _Batches) -> _Batches:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        split_batches = []
        for tree, partial_histograms in groupby(rows, itemgetter(0)):
            histogram = forest.empty_histogram(tree)
            for _, entries, counts in partial_histograms:
                histogram[np.frombuffer(entries, np.int32)] += np.frombuffer(
                    counts, np.int64
                )
            split_batches.append(forest.best_splits(tree, histogram).to_arrow())
        if split_batches:
            yield pa.concat_batches(split_batches)

    n_tasks = min(
        blocks.sparkSession.sparkContext.defaultParallelism, len(forest.feature)
    )
    by_tree = blocks.mapInArrow(build_histograms, _HISTOGRAMS_SCHEMA).repartitionById(
        n_tasks, "tree"
    )
    splits = by_tree.sortWithinPartitions("tree").mapInArrow(
        choose_splits, _SPLITS_SCHEMA
    )
    return Splits.from_arrow(splits.toArrow())


def _build_tree_table(
    forest: PartialForest, class_counts: np.ndarray, edges: Sequence[np.ndarray]
) -> pa.Table:
    """Convert the fitted trees to the tree table's `tree_id`, `forest` and `nodes` columns."""
    is_split = forest.feature != NO_SPLIT
    node_mask = np.repeat(is_split[:, : is_split.shape[1] // 2], 2, axis=1)
    node_mask[:, ROOT] = True
    tree, node = np.nonzero(node_mask)
    feature = forest.feature[node_mask]
    is_leaf = ~is_split[node_mask]
    counts = class_counts[tree, node]
    # In breadth-first order, the k-th internal node has its children at 2k - 1 and 2k.
    right_child = 2 * is_split.cumsum(axis=1, dtype=np.int32)[node_mask]
    edge_table = np.array([np.resize(values, forest.n_bins) for values in edges])
    normal, fraud = (counts * forest.class_weights).T
    fraud_share = np.divide(
        fraud, normal + fraud, out=np.full(len(node), 0.5), where=counts.any(axis=1)
    )
    nodes = pa.record_batch(
        {
            "feature": feature.astype(np.int32),
            "threshold": pa.array(
                edge_table[feature, forest.last_left_bin[node_mask]], mask=is_leaf
            ),
            "left_child": np.where(is_leaf, -1, right_child - 1),
            "right_child": np.where(is_leaf, -1, right_child),
            "n_samples": counts.sum(axis=1)
            .clip(1, np.iinfo(np.int32).max)
            .astype(np.int32),
            "fraud_share": pa.array(fraud_share, mask=~is_leaf),
        }
    )
    offsets = np.append(0, node_mask.sum(axis=1).cumsum())
    return pa.table(
        {
            "tree_id": np.arange(len(node_mask)),
            "forest": [RANDOM_FOREST] * len(node_mask),
            "nodes": pa.ListArray.from_arrays(offsets, nodes.to_struct_array()),
        }
    )

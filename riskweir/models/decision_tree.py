"""A shallow, class-balanced decision tree with exact splits, as a readable fallback rule candidate.

Spark ML's trees only consider binned thresholds. Here every value is a candidate, but few are
shuffled: Gini impurity is concave, so the class counts at a bin's edges give a lower bound for any
split inside it, and only bins that might improve on the best bin-edge split are searched.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    posexplode,
    when,
)

from riskweir.models.binning import BIN_COLUMNS, bin_edges, with_bins
from riskweir.operators.frames import create_local_df
from riskweir.schemas import DOUBLE, FEATURES, INT, LONG, STRING, struct

LEVELS = 3
# Impurities within this tolerance tie. Ties go to the earlier feature, then the smaller value.
TIE_TOLERANCE = 1e-12

ROWS_PER_BIN = 1_000_000
MIN_BINS = 128
MAX_BINS = 32_768
_EDGE_SAMPLE_SIZE = 10_000

_NODE_SCHEMA = struct(
    node_no=INT, feature=STRING, threshold=DOUBLE, n_rows=LONG, n_fraud=LONG
)
_CLASSES = ("normal", "fraud")


@dataclass
class _Node:
    n_normal: int
    n_fraud: int
    feature: str | None = None
    threshold: float | None = None


def fit_shallow_tree(examples: DataFrame, max_depth: int = LEVELS) -> DataFrame:
    """Fit a decision tree and return one row per node.

    The root is node 1. Node k has children 2k (at or below the threshold) and 2k + 1.
    """
    root = _Node(*examples.agg(*_class_counts()).first())
    tree = {1: root}
    if root.n_normal and root.n_fraud:
        binned_df = _assign_bins(examples, root)
    for depth in range(max_depth):
        impure_nodes = [
            k
            for k, node in tree.items()
            if k >= 2**depth and node.n_normal and node.n_fraud
        ]
        if not impure_nodes:
            break
        routed_df = binned_df.withColumn("node_no", _route_to_node(tree))
        for split in _best_splits(
            routed_df.filter(col("node_no").isin(impure_nodes)), root
        ):
            node = tree[split.node_no]
            node.feature, node.threshold = FEATURES[split.feature], split.value
            tree[2 * split.node_no] = _Node(split.normal_left, split.fraud_left)
            tree[2 * split.node_no + 1] = _Node(
                node.n_normal - split.normal_left, node.n_fraud - split.fraud_left
            )
    rows = [
        (k, node.feature, node.threshold, node.n_normal + node.n_fraud, node.n_fraud)
        for k, node in sorted(tree.items())
    ]
    return create_local_df(examples.sparkSession, rows, _NODE_SCHEMA)


def _class_counts() -> list[Column]:
    return [
        count_if(col("is_fraud") == label).alias(c) for label, c in enumerate(_CLASSES)
    ]


def _assign_bins(examples: DataFrame, root: _Node) -> DataFrame:
    """Add `bins`, with one bin index per feature. Binning affects performance but not the tree."""
    class_sizes = (root.n_normal, root.n_fraud)
    n_bins = min(max(sum(class_sizes) // ROWS_PER_BIN, MIN_BINS), MAX_BINS)
    binned_df = with_bins(
        examples, bin_edges(examples, class_sizes, n_bins, _EDGE_SAMPLE_SIZE, seed=0)
    )
    return binned_df.withColumn("bins", array(*BIN_COLUMNS).cast("array<int>"))


def _route_to_node(tree: dict[int, _Node], k: int = 1) -> Column:
    node = tree[k]
    if node.feature is None:
        return lit(k)
    goes_left = col(node.feature) <= node.threshold
    return when(goes_left, _route_to_node(tree, 2 * k)).otherwise(
        _route_to_node(tree, 2 * k + 1)
    )


def _impurity(normal_left: str, fraud_left: str, root: _Node) -> Column:
    """Return the weighted Gini impurity of a split, given the left child's class counts."""

    def child_impurity_sql(n_normal: str, n_fraud: str) -> str:
        a = f"(({n_normal}) / {root.n_normal})"
        b = f"(({n_fraud}) / {root.n_fraud})"
        return f"ifnull(try_divide({a} * {b}, {a} + {b}), 0)"

    right_sql = child_impurity_sql(
        f"normal_all - {normal_left}", f"fraud_all - {fraud_left}"
    )
    return expr(f"{child_impurity_sql(normal_left, fraud_left)} + {right_sql}")


def _candidate_bins(values: DataFrame, root: _Node) -> DataFrame:
    """Return bins that may hold a node's best split: at most nodes x features x `MAX_BINS` rows."""
    running_window = Window.partitionBy("node_no", "feature").orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {}
    for c in _CLASSES:
        counts[f"{c}_before"] = F.sum(c).over(running_window) - col(c)
        counts[f"{c}_after"] = F.sum(c).over(running_window)
        counts[f"{c}_all"] = F.sum(c).over(full_window)
    edges = ("before", "after")
    lower_bound = least(
        *(_impurity(f"normal_{a}", f"fraud_{b}", root) for a in edges for b in edges)
    )
    edge_impurity = _impurity("normal_after", "fraud_after", root)
    min_edge_impurity = F.min(edge_impurity).over(Window.partitionBy("node_no"))
    return (
        values.groupBy("node_no", "feature", "bin")
        .agg(*_class_counts())
        .repartition("node_no")
        .withColumns(counts)
        .withColumn("promising", lower_bound <= min_edge_impurity + 2 * TIE_TOLERANCE)
        .filter("promising")
        .drop(*_CLASSES)
    )


def _best_splits(routed_df: DataFrame, root: _Node) -> list[Row]:
    """Return the best split for each node whose rows differ in at least one feature."""
    values = routed_df.select(
        "node_no",
        "is_fraud",
        "bins",
        posexplode(array(*FEATURES)).alias("feature", "value"),
    ).withColumn("bin", get("bins", "feature"))
    bin_key = ["node_no", "feature", "bin"]
    count_columns = [f"{c}_{suffix}" for c in _CLASSES for suffix in ("before", "all")]
    running_window = Window.partitionBy(*bin_key).orderBy("value")

    def is_tied_for_best(*partition_columns: str) -> Column:
        min_impurity = F.min("impurity").over(Window.partitionBy(*partition_columns))
        return col("impurity") <= min_impurity + TIE_TOLERANCE

    candidates = (
        values.join(broadcast(_candidate_bins(values, root)), bin_key)
        .groupBy(*bin_key, *count_columns, "value")
        .agg(*_class_counts())
        .withColumns(
            {
                f"{c}_left": col(f"{c}_before") + F.sum(c).over(running_window)
                for c in _CLASSES
            }
        )
        .filter("normal_left + fraud_left < normal_all + fraud_all")
        .withColumn("impurity", _impurity("normal_left", "fraud_left", root))
    )
    for partition_columns in (bin_key, ["node_no"]):
        candidates = candidates.withColumn(
            "ties", is_tied_for_best(*partition_columns)
        ).filter("ties")
    best_split = F.min(F.struct("feature", "value", "normal_left", "fraud_left")).alias(
        "winner"
    )
    return (
        candidates.groupBy("node_no")
        .agg(best_split)
        .select("node_no", "winner.*")
        .collect()
    )

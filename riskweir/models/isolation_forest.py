"""Isolation forest training: sample rows for each tree in Spark and fit the trees in parallel."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    percentile_approx,
    row_number,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema

from riskweir.functions.numbers import QUANTILE_ACCURACY
from riskweir.kernels.isolation_tree import grow
from riskweir.models.forests import ISOLATION_FOREST
from riskweir.models.scaler import IDENTITY_SCALER, Scaler
from riskweir.models.settings import TrainingSettings
from riskweir.operators.ranks import key_to_fraction, random_key
from riskweir.schemas import DOUBLE, INT, TREE_NODE, struct

NODE_SCHEMA = struct(
    tree_no=INT,
    node_no=INT,
    depth=INT,
    feature=INT,
    threshold=DOUBLE,
    left_child=INT,
    right_child=INT,
    n_samples=INT,
)


def draw_samples(rows: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Draw a uniform sample without replacement from all rows for each `tree_no`.

    Each tree samples row indices. Any random row order is a valid indexing, so the m distinct
    indices can be mapped to the m rows with the smallest random keys. Finding those takes one
    scan, and m is at most the tree count times the sample size, regardless of the row count.
    """
    n_rows = rows.count()
    sample_size = min(settings.iso_sample_size, n_rows)
    rng = np.random.default_rng(settings.seed)
    indices = [
        rng.choice(n_rows, sample_size, replace=False)
        for _ in range(settings.iso_n_estimators)
    ]
    unique_indices, slot = np.unique(np.concatenate(indices), return_inverse=True)
    tree_no = np.repeat(
        np.arange(settings.iso_n_estimators, dtype=np.int32), sample_size
    )
    assignments = rows.sparkSession.createDataFrame(
        pa.table({"tree_no": tree_no, "slot": slot + 1})
    )

    # Pre-filter to m rows plus ten standard deviations, so the top-m sort skips nearly all rows.
    key = random_key("row_id", settings.seed, "isolation")
    fraction = (len(unique_indices) + 10 * math.sqrt(len(unique_indices)) + 100) / max(
        n_rows, 1
    )
    sampled = (
        rows.where(key_to_fraction(key) <= fraction)
        .orderBy(key)
        .limit(len(unique_indices))
    )
    indexed = sampled.withColumn("slot", row_number().over(Window.orderBy(key)))
    return indexed.join(broadcast(assignments), "slot").drop("slot")


def grow_nodes(
    rows: DataFrame, settings: TrainingSettings, scaler: Scaler = IDENTITY_SCALER
) -> DataFrame:
    """Fit the forest and return one row per node. Requires a unique `row_id` and finite features."""
    seed = settings.seed
    arrow_schema = to_arrow_schema(NODE_SCHEMA)

    def grow_tree(sample: pa.Table) -> pa.Table:
        tree_no = sample["tree_no"][0].as_py()
        points = (
            sample["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(sample), -1)
        )
        nodes = grow(points, np.random.default_rng([seed, tree_no + 1]))
        return pa.Table.from_pylist(
            [node | {"tree_no": tree_no} for node in nodes], arrow_schema
        )

    samples = draw_samples(
        rows.select("row_id", scaler.scaled_vector().alias("point")), settings
    )
    n_tasks = min(
        settings.iso_n_estimators, rows.sparkSession.sparkContext.defaultParallelism
    )
    by_tree = (
        samples.select("tree_no", "point")
        .repartition(n_tasks, "tree_no")
        .groupBy("tree_no")
    )
    return by_tree.applyInArrow(grow_tree, NODE_SCHEMA)


def pack_tree_rows(nodes: DataFrame) -> pa.Table:
    """Collect nodes into `tree_id`, `forest` and `nodes` columns. The settings bound the node count."""
    sorted_nodes = sort_array(collect_list(F.struct("node_no", "node")))
    return (
        nodes.fillna(-1, ["feature", "left_child", "right_child"])
        .withColumn("fraud_share", lit(None).cast("double"))
        .withColumn("node", F.struct(*TREE_NODE.names))
        .groupBy(col("tree_no").cast("long").alias("tree_id"))
        .agg(lit(ISOLATION_FOREST).alias("forest"), sorted_nodes["node"].alias("nodes"))
        .toArrow()
        .sort_by("tree_id")
    )


def fit_isolation_forest(
    rows: DataFrame, settings: TrainingSettings, scaler: Scaler = IDENTITY_SCALER
) -> pa.Table:
    """Fit the forest and return one row per tree. Requires a unique `row_id` and finite features."""
    return pack_tree_rows(grow_nodes(rows, settings, scaler))


def outlier_cutoff(score: Column | str, settings: TrainingSettings) -> Column:
    """Return an aggregate for the outlier threshold: the approximate (1 - contamination) quantile."""
    return percentile_approx(score, 1 - settings.iso_contamination, QUANTILE_ACCURACY)

"""Expose saved forests as column functions, so rows can be scored without a shuffle."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from riskweir.functions.risk import blend_scores
from riskweir.kernels.isolation_tree import expected_path_length
from riskweir.kernels.leaf_masks import build_lookup_tables, mean_leaf_value
from riskweir.models.scaler import IDENTITY_SCALER, Scaler

RANDOM_FOREST = "random_forest"
ISOLATION_FOREST = "isolation_forest"


class Forest(ABC):
    """Base class that selects one forest from the tree table and broadcasts it as lookup tables.

    The trees come from the registry or from training, both of which validate the node count.
    """

    kind: str
    edge_value: float

    def __init__(
        self, spark: SparkSession, trees: pa.Table, scaler: Scaler = IDENTITY_SCALER
    ):
        node_lists = trees.filter(pc.field("forest") == self.kind)[
            "nodes"
        ].combine_chunks()
        if not len(node_lists):
            raise LookupError(f"the model has no {self.kind} trees")
        nodes = pa.Table.from_struct_array(node_lists.flatten())
        self.scaler = scaler
        self._nodes = {name: nodes[name].to_numpy() for name in nodes.column_names}
        tables = build_lookup_tables(
            node_lists.value_lengths().to_numpy(),
            *(
                self._nodes[name]
                for name in ("feature", "threshold", "left_child", "right_child")
            ),
            self._leaf_values(),
            n_features=len(scaler.means),
            edge_value=self.edge_value,
        )
        self._broadcast = broadcast_tables = spark.sparkContext.broadcast(tables)
        means = np.array(scaler.means)
        scales = np.array(scaler.scales)

        def mean_over_trees(vectors: pa.Array) -> pa.Array:
            features = (
                vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(means))
            )
            with np.errstate(over="ignore"):
                values = mean_leaf_value(
                    broadcast_tables.value, (features - means) / scales
                )
            return pa.array(values, mask=~np.isfinite(features).all(axis=1))

        mean_over_trees.__name__ = self.kind
        self._mean_over_trees = arrow_udf(mean_over_trees, "double")

    @abstractmethod
    def _leaf_values(self) -> np.ndarray:
        """Return each node's output value, which is used only if the node is a leaf."""

    def release(self) -> None:
        """Unpersist the broadcast from the executors when a long-running job switches models."""
        self._broadcast.unpersist()


class RandomForest(Forest):
    """Random forest that predicts a row's fraud probability."""

    kind = RANDOM_FOREST
    edge_value = 0.0

    def _leaf_values(self) -> np.ndarray:
        return self._nodes["fraud_share"]

    @property
    def probability(self) -> Callable[[Column], Column]:
        """UDF for a feature vector's mean leaf fraud rate; null unless all features are finite."""
        return self._mean_over_trees


class IsolationForest(Forest):
    """Isolation forest that scores anomalies by how few random splits it takes to isolate a row."""

    kind = ISOLATION_FOREST
    edge_value = 1.0

    def _leaf_values(self) -> np.ndarray:
        return expected_path_length(self._nodes["n_samples"])

    @property
    def path_length(self) -> Callable[[Column], Column]:
        """UDF for a feature vector's mean path length; null unless all features are finite."""
        return self._mean_over_trees

    @property
    def typical_path_length(self) -> float:
        """The mean path length that corresponds to an anomaly score of 0.5."""
        return max(float(expected_path_length(self._nodes["n_samples"][0])), 1.0)

    def score(self, vector: Column) -> Column:
        """Return the anomaly score in (0, 1]; higher is more anomalous."""
        return F.pow(lit(2.0), -self.path_length(vector) / self.typical_path_length)


@dataclass(frozen=True)
class RiskModel:
    """The random forest and isolation forest from one training run."""

    random_forest: RandomForest
    isolation_forest: IsolationForest
    version: int | None = None

    @classmethod
    def from_trees(
        cls,
        spark: SparkSession,
        trees: pa.Table,
        scaler: Scaler,
        version: int | None = None,
    ) -> Self:
        """Build a model from one training run's trees, which expect features scaled by `scaler`."""
        forests = RandomForest(spark, trees, scaler), IsolationForest(
            spark, trees, scaler
        )
        return cls(*forests, version)

    def risk_score(self, vector: Column) -> Column:
        """Return the blended score to four decimal places; null unless all features are finite."""
        return blend_scores(
            self.random_forest.probability(vector), self.isolation_forest.score(vector)
        )

    def release(self) -> None:
        """Unpersist both forests' broadcasts from the executors."""
        self.random_forest.release()
        self.isolation_forest.release()

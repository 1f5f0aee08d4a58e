"""The model registry: four append-only Parquet tables in one folder.

`model_runs` logs params and metrics, `model_scalers` and `model_trees` store run artifacts, and
`model_versions` lists the runs that may be served. Each append writes a single file and the version
is written last, so an interrupted run is never served. Assumes a single writer at a time.
"""

from collections.abc import Mapping, Sequence, Set
from dataclasses import replace
from functools import partial
from itertools import batched
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    least,
    lit,
    max_by,
    size,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from riskweir import schemas
from riskweir.functions.numbers import double_from_text, int_from_text
from riskweir.models.forests import ISOLATION_FOREST, RANDOM_FOREST, Forest, RiskModel
from riskweir.models.scaler import Scaler
from riskweir.models.settings import MAX_MODEL_NODES
from riskweir.operators.frames import collect_at_most, create_local_df, run_concurrently
from riskweir.sources import files
from riskweir.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from riskweir.sources.scratch import scratch_folder

MODEL_NAME = "fraud-detector"
MAX_VERSIONS = 100_000
MODELS_PER_READ = 16

_TABLES = ("model_runs", "model_scalers", "model_trees", "model_versions")

# The (kind, key, parser) of each field that a run logs as a string.
_LOGGED_FIELDS = (
    ("param", "rf_n_estimators", int_from_text),
    ("param", "rf_max_depth", int_from_text),
    ("param", "iso_n_estimators", int_from_text),
    ("param", "iso_contamination", double_from_text),
    ("param", "n_features", int_from_text),
    ("param", "features", lambda text: text),
    ("metric", "f1_score", double_from_text),
    ("metric", "train_size", double_from_text),
    ("metric", "test_size", double_from_text),
    ("metric", "fraud_ratio", double_from_text),
)


class UnusableModelError(ValueError):
    """Raised when a fully saved model cannot be served. Not retryable."""


class ModelVersion(NamedTuple):
    """A registered version, effective from `created_us` (epoch microseconds)."""

    number: int
    run_id: str
    created_us: int


class ModelRegistry:
    """Client for the registry in `folder`, used by the jobs of the model called `name`."""

    def __init__(self, spark: SparkSession, folder: str, name: str = MODEL_NAME):
        self.spark = spark
        self.folder = folder
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty registry in the cluster's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "registry").uri)

    def scratch_copy(self) -> Self:
        """Create a writable copy of this registry in the cluster's shared scratch folder."""
        return self.copy_to(scratch_folder(self.spark, "registry").uri)

    def copy_to(self, folder: str) -> Self:
        """Copy this registry to `folder`, which must not already contain one, and return the copy."""
        target = type(self)(self.spark, folder, self.name)

        def copy_table(table: str) -> None:
            self._read(table).write.parquet(input_path(target.folder, table))

        run_concurrently(self.spark, *(partial(copy_table, table) for table in _TABLES))
        return target

    def _read(self, table: str) -> DataFrame:
        if files.exists(self.spark, input_path(self.folder, table)):
            return read_input(self.spark, self.folder, table)
        return create_local_df(self.spark, [], INPUT_SCHEMAS[table])

    def _append(self, table: str, rows: DataFrame) -> None:
        coalesced = rows.to(INPUT_SCHEMAS[table]).coalesce(1)
        coalesced.write.mode("append").parquet(input_path(self.folder, table))

    def versions(self) -> DataFrame:
        """Return the versions of all models, with `version` cast to int so it sorts numerically."""
        return self._read("model_versions").withColumn(
            "version", col("version").cast("int")
        )

    def own_versions(self) -> DataFrame:
        """Return the versions registered under this model's name."""
        return self.versions().where(col("name") == self.name)

    def history(self) -> list[ModelVersion]:
        """Return this model's versions in descending order."""
        rows = self.own_versions().select(
            "version", "run_id", unix_micros("created_at")
        )
        versions = map(
            ModelVersion._make, collect_at_most(rows, MAX_VERSIONS, "versions")
        )
        return sorted(versions, reverse=True)

    def newest(self) -> ModelVersion | None:
        """Return the highest version, which is the one served, or None if there are no versions."""
        return next(iter(self.history()), None)

    def load_scalers(self, run_ids: Set[str]) -> dict[str, Scaler]:
        """Load the scaler that each run's trees expect, keyed by run ID."""
        scaler_rows = self._read("model_scalers").where(col("run_id").isin(*run_ids))
        scalers = {}
        for row in collect_at_most(scaler_rows, len(run_ids), "scalers"):
            if tuple(row.features) != schemas.FEATURES:
                raise UnusableModelError(
                    f"run {row.run_id} has other features: {row.features}"
                )
            scalers[row.run_id] = Scaler(tuple(row.means), tuple(row.scales))
        if missing := run_ids - scalers.keys():
            raise LookupError(f"no scaler was saved by {sorted(missing)}")
        return scalers

    def load_forest[T: Forest](self, run_id: str, kind: type[T]) -> T:
        """Load one of a run's forests for scoring. The run need not be registered or complete."""
        scaler = self.load_scalers({run_id})[run_id]
        return kind(self.spark, self._fetch_trees({run_id}), scaler)

    def load_runs(self, run_ids: Set[str]) -> dict[str, RiskModel]:
        """Load each run's model for scoring, validating the size of the forests first."""
        models = {}
        for run_batch in map(set, batched(run_ids, MODELS_PER_READ)):
            scalers, trees = run_concurrently(
                self.spark,
                partial(self.load_scalers, run_batch),
                partial(self._fetch_trees, run_batch),
            )
            for run_id in run_batch:
                run_trees = trees.filter(pc.field("run_id") == run_id)
                models[run_id] = RiskModel.from_trees(
                    self.spark, run_trees, scalers[run_id]
                )
        return models

    def load(self, versions: Sequence[ModelVersion]) -> list[RiskModel]:
        """Load the model for each version. Versions of the same run share its forests."""
        models = self.load_runs({version.run_id for version in versions})
        return [
            replace(models[version.run_id], version=version.number)
            for version in versions
        ]

    def load_newest(self) -> RiskModel | None:
        """Load the currently served model, or return None if no version is registered."""
        return next(iter(self.load(self.history()[:1])), None)

    def _fetch_trees(self, run_ids: Set[str]) -> pa.Table:
        trees = self._read("model_trees").where(col("run_id").isin(*run_ids))
        max_nodes = MAX_MODEL_NODES * len(run_ids)
        # Every tree has at least one node, so max_nodes + 1 trees are enough to check the limit.
        node_counts = trees.select(size("nodes.feature")).limit(max_nodes + 1).collect()
        if sum(n_nodes for (n_nodes,) in node_counts) > max_nodes:
            raise UnusableModelError(
                f"the trees of {sorted(run_ids)} are too large to broadcast"
            )
        return trees.toArrow().sort_by("tree_id")

    def saved_pieces(self) -> DataFrame:
        """Return tree and node counts and a `loadable` flag for each run with saved artifacts."""
        trees = self._read("model_trees").select(
            "run_id",
            col("forest").alias("piece"),
            size("nodes.feature").alias("n_nodes"),
        )
        scalers = self._read("model_scalers").select("run_id", lit("scaler"), lit(0))
        artifacts = (RANDOM_FOREST, ISOLATION_FOREST, "scaler")
        rf_trees, iso_trees, n_scalers = (
            count_if(col("piece") == artifact) for artifact in artifacts
        )
        return (
            trees.union(scalers)
            .groupBy("run_id")
            .agg(
                rf_trees.alias("rf_trees"),
                iso_trees.alias("iso_trees"),
                F.sum("n_nodes").alias("n_nodes"),
                (least(rf_trees, iso_trees, n_scalers) > 0).alias("loadable"),
            )
        )

    def latest_versions(self) -> DataFrame:
        """Return the highest version of each model with a summary of its run's artifacts."""
        by_name = self.versions().groupBy("name")
        latest = by_name.agg(
            F.max("version").alias("version"),
            max_by("run_id", "version").alias("run_id"),
            count("*").alias("n_versions"),
        )
        artifacts = self.saved_pieces()
        joined = latest.join(artifacts, "run_id", "left").fillna(0).fillna(False)
        return joined.select(*latest.columns, *artifacts.drop("run_id").columns)

    def run_summaries(self) -> DataFrame:
        """Return one row per logged run with its registered version and latest params and metrics."""

        def get_latest_value(kind: str, key: str) -> Column:
            is_match = (col("kind") == kind) & (col("key") == key)
            return F.max(when(is_match, struct("logged_at", "value")))["value"].alias(
                key
            )

        runs = self._read("model_runs").groupBy("run_id")
        runs = runs.agg(
            *(get_latest_value(kind, key) for kind, key, _ in _LOGGED_FIELDS)
        )
        run_versions = (
            self.own_versions().groupBy("run_id").agg(F.max("version").alias("version"))
        )
        return runs.join(run_versions, "run_id", "left").select(
            "run_id",
            "version",
            *(parse(col(key)).alias(key) for _, key, parse in _LOGGED_FIELDS),
        )

    def log(self, run_id: str, kind: str, values: Mapping[str, object]) -> None:
        """Log values for the run. `kind` is either 'param' or 'metric'."""
        entries = [
            (run_id, kind, key, str(value), None) for key, value in values.items()
        ]
        rows = create_local_df(self.spark, entries, schemas.MODEL_RUN)
        self._append("model_runs", rows.withColumn("logged_at", current_timestamp()))

    def save_scaler(self, run_id: str, scaler: Scaler) -> None:
        """Save the run's scaler with the ordered feature list."""
        row = (run_id, schemas.FEATURES, scaler.means, scaler.scales)
        self._append(
            "model_scalers", create_local_df(self.spark, [row], schemas.MODEL_SCALER)
        )

    def save_forests(self, run_id: str, *forests: pa.Table) -> None:
        """Save the run's fitted forests, assigning sequential tree IDs after the registry's highest."""
        if not any(map(len, forests)):
            return
        next_tree_id = (
            self._read("model_trees").agg(F.max("tree_id") + 1).first()[0] or 0
        )
        schema = to_arrow_schema(schemas.MODEL_TREE[2:])
        trees = pa.concat_tables(
            forest.select(schema.names).cast(schema) for forest in forests
        )
        trees = trees.append_column(
            "tree_id", [range(next_tree_id, next_tree_id + len(trees))]
        )
        rows = self.spark.createDataFrame(trees).withColumn("run_id", lit(run_id))
        self._append("model_trees", rows)

    def register(self, run_id: str) -> int:
        """Register a fully saved run as the next version and return the version number."""
        run = self.saved_pieces().where((col("run_id") == run_id) & col("loadable"))
        if run.isEmpty():
            raise LookupError(f"run {run_id} hasn't saved a scaler and both forests")
        return self._add_versions([run_id])[0]

    def register_finished_runs(self) -> list[int]:
        """Register all evaluated, fully saved runs that have no version yet, oldest first."""
        is_f1_metric = (col("kind") == "metric") & (col("key") == "f1_score")
        unregistered = (
            self._read("model_runs")
            .groupBy("run_id")
            .agg(
                F.max("logged_at").alias("finished_at"),
                bool_or(is_f1_metric).alias("evaluated"),
            )
            .where("evaluated")
            .join(self.saved_pieces().where("loadable"), "run_id", "left_semi")
            .join(self.versions(), "run_id", "left_anti")
            .select(unix_micros("finished_at"), "run_id")
        )
        runs = sorted(collect_at_most(unregistered, MAX_VERSIONS, "unregistered runs"))
        return self._add_versions([run.run_id for run in runs]) if runs else []

    def _add_versions(self, run_ids: Sequence[str]) -> list[int]:
        latest = self.newest()
        new_versions = list(
            enumerate(run_ids, start=latest.number + 1 if latest else 1)
        )
        entries = [
            (self.name, str(number), run_id, None) for number, run_id in new_versions
        ]
        rows = create_local_df(self.spark, entries, schemas.MODEL_VERSION)
        self._append(
            "model_versions", rows.withColumn("created_at", current_timestamp())
        )
        return [number for number, _ in new_versions]

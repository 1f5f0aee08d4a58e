"""Jobs that prepare training sets and fit models."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskweir import schemas
from riskweir.functions.features import feature_vector, has_finite_features
from riskweir.functions.risk import blend_scores, is_anomaly
from riskweir.models import isolation_forest, training
from riskweir.models.decision_tree import fit_shallow_tree
from riskweir.models.forests import IsolationForest, RandomForest, RiskModel
from riskweir.models.random_forest import fit_random_forest
from riskweir.models.registry import ModelRegistry
from riskweir.models.scaler import IDENTITY_SCALER, Scaler
from riskweir.models.settings import PRODUCTION_SETTINGS, TrainingSettings
from riskweir.operators import training_sets
from riskweir.operators.frames import create_local_df, repartition_if_needed
from riskweir.operators.scoring import with_component_scores
from riskweir.plans.common import compute_landed_features, read_usable_rows
from riskweir.sources.inputs import read_input
from riskweir.sources.scratch import materialize

logger = logging.getLogger(__name__)

_SCALER_STATS_SCHEMA = schemas.struct(
    feature=schemas.STRING,
    position=schemas.INT,
    n_rows=schemas.LONG,
    mean=schemas.DOUBLE,
    scale=schemas.DOUBLE,
)


def _materialize_with_row_ids(features: DataFrame) -> DataFrame:
    """Materialize with a `row_id` derived from the five event fields, as no unique key exists."""
    features_with_ids = training_sets.with_content_ids(
        features, schemas.FRAUD_EVENT.names
    )
    return materialize(features_with_ids, "features")


def _save_unscaled_model(trees: pa.Table, registry: ModelRegistry) -> None:
    """Save a forest fitted on unscaled features, with an identity scaler for the feature list."""
    run_id = training.new_run_id()
    registry.save_scaler(run_id, IDENTITY_SCALER)
    registry.save_forests(run_id, trees)
    logger.info("saved the forest as run %s in %s", run_id, registry.folder)


def training_set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the prepared examples and the labelled events into one training set.

    Unlabelled events are excluded, but still contribute to the user history features.
    """

    def select_examples(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        return df.select(
            lit(origin).alias("origin"),
            col(id_column).cast("string").alias("source_id"),
            *schemas.FEATURES,
            col("is_fraud").cast("int"),
        )

    events = training_sets.labelled_events(compute_landed_features(spark, data_dir))
    prepared = select_examples(
        read_usable_rows(spark, data_dir), "training_rows", "row_id"
    )
    return prepared.unionByName(
        select_examples(events, "fraud_events", "transaction_id")
    )


def training_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a position in a reproducible random order.

    Positions are contiguous, start at 0 and depend only on the row IDs and the seed.
    """
    df = read_input(spark, data_dir, "training_rows").select("row_id", "is_fraud")
    return training_sets.shuffled(df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the usable training rows 80/20, with exact stratification by class."""
    examples = training_sets.with_split(read_usable_rows(spark, data_dir))
    return examples.select("row_id", "is_fraud", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, proportion, split sizes and balanced weight of each class.

    The weights give both classes the same total weight in the training split.
    """
    return training_sets.class_balance(read_usable_rows(spark, data_dir))


def scaler_fit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and save the scaler, returning each feature's mean and population standard deviation.

    Constant features get a scale of 1 to avoid division by zero. The scaler is saved as a new run
    in the registry directory `target` (a scratch registry by default), and its location is logged.
    """
    scaler = Scaler.fit(read_usable_rows(spark, data_dir))
    statistics = [(0, None, None)] * len(schemas.FEATURES)
    if scaler:
        registry = (
            ModelRegistry(spark, target) if target else ModelRegistry.scratch(spark)
        )
        registry.save_scaler(run_id := training.new_run_id(), scaler)
        logger.info("saved the scaler as run %s in %s", run_id, registry.folder)
        statistics = [
            (scaler.n_rows, *pair) for pair in zip(scaler.means, scaler.scales)
        ]
    rows = [
        (name, index, *statistics[index]) for index, name in enumerate(schemas.FEATURES)
    ]
    return create_local_df(spark, rows, _SCALER_STATS_SCHEMA)


def scaled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the train and test vectors using statistics from the training split only."""
    examples = training_sets.with_split(read_usable_rows(spark, data_dir))
    scaler = Scaler.fit(examples.filter(col("split") == "train")) or IDENTITY_SCALER
    return examples.select(
        "row_id",
        "is_fraud",
        "split",
        feature_vector().alias("features"),
        scaler.scaled_vector().alias("scaled"),
    )


def random_forest_fit(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = PRODUCTION_SETTINGS,
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Fit and save the random forest, and return predictions for all train and test rows.

    The forest is fitted on the training split only and saved to `registry` as an unversioned run.
    """
    examples = training_sets.with_split(
        read_usable_rows(spark, data_dir), settings.seed
    )
    trees = fit_random_forest(examples.filter(col("split") == "train"), settings)
    _save_unscaled_model(trees, registry or ModelRegistry.scratch(spark))
    return training.with_prediction(
        repartition_if_needed(examples), RandomForest(spark, trees)
    ).select("row_id", "is_fraud", "split", "rf_fraud_probability", "prediction")


def isolation_forest_fit(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = PRODUCTION_SETTINGS,
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Fit and save the isolation forest, and return its nodes.

    Each tree randomly splits its own sample until rows are isolated or the maximum depth is
    reached. Leaf nodes have no feature, threshold or children.
    """
    fitted_nodes = isolation_forest.grow_nodes(
        read_usable_rows(spark, data_dir), settings
    )
    nodes = materialize(fitted_nodes, "isolation-nodes")
    _save_unscaled_model(
        isolation_forest.pack_tree_rows(nodes), registry or ModelRegistry.scratch(spark)
    )
    return nodes


def isolation_outlier_events(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Flag the most anomalous 5% of landed events using an unsupervised isolation forest."""
    events = _materialize_with_row_ids(
        compute_landed_features(spark, data_dir).filter(has_finite_features())
    )
    trees = isolation_forest.fit_isolation_forest(events, settings)
    score = (
        IsolationForest(spark, trees).score(feature_vector())
        if len(trees)
        else lit(1.0)
    )
    columns = (*schemas.FRAUD_EVENT.names, score.alias("isolation_anomaly_score"))
    scored = materialize(
        repartition_if_needed(events).select(*columns), "isolation-scores"
    )
    cutoff = scored.agg(
        isolation_forest.outlier_cutoff("isolation_anomaly_score", settings)
    )
    return scored.withColumn(
        "is_outlier", col("isolation_anomaly_score") > cutoff.first()[0]
    )


def event_history_backtest(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Fit both forests on the older labelled events and score the most recent 20%.

    Unlike a random split, this measures performance on events after the training period.
    """
    events = _materialize_with_row_ids(
        training_sets.labelled_events(compute_landed_features(spark, data_dir))
    )
    is_train = col("timestamp") <= training_sets.time_cutoff(events)
    rf_trees, isolation_trees = training.fit_both_forests(
        events.filter(is_train), settings
    )
    model = None
    if len(isolation_trees):
        forests = RandomForest(spark, rf_trees), IsolationForest(spark, isolation_trees)
        model = RiskModel(*forests)
    score_columns = ("rf_fraud_probability", "isolation_anomaly_score")
    risk_score = blend_scores(*map(col, score_columns))
    return with_component_scores(
        repartition_if_needed(events.filter(~is_train)), model, feature_vector()
    ).select(
        *schemas.FRAUD_EVENT.names,
        *score_columns,
        risk_score.alias("risk_score"),
        is_anomaly(risk_score).alias("is_anomaly"),
    )


def forest_cross_validation(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Run five-fold cross-validation and return an out-of-fold prediction for each row.

    The fraud-class F1 score is logged per fold to show how reliable a single test split is.
    """
    return training.cross_validate(read_usable_rows(spark, data_dir), settings)


def fallback_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-3 decision tree as an interpretable alternative to the fixed amount bands.

    Node k routes rows at or below its threshold to node 2k, and all other rows to node 2k + 1.
    """
    return fit_shallow_tree(read_usable_rows(spark, data_dir))


def train_and_register(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Train and register the next version in a copy of the registry, and return its run summary."""
    registry = ModelRegistry(spark, data_dir).scratch_copy()
    version = training.train(
        read_input(spark, data_dir, "training_rows"), registry, settings
    )
    return (
        registry.run_summaries()
        .filter(col("version") == version)
        .select(
            lit(registry.name).alias("name"),
            "version",
            "run_id",
            *settings.logged_params(),
            "f1_score",
            col("train_size").cast("long"),
            col("test_size").cast("long"),
            "fraud_ratio",
        )
    )

"""Train, register and cross-validate models on labelled data."""

import logging
import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from riskweir.functions.features import feature_vector
from riskweir.functions.risk import predicted_label
from riskweir.models.forests import RandomForest
from riskweir.models.isolation_forest import fit_isolation_forest
from riskweir.models.random_forest import fit_random_forest
from riskweir.models.registry import ModelRegistry
from riskweir.models.scaler import IDENTITY_SCALER, Scaler
from riskweir.models.settings import PRODUCTION_SETTINGS, TrainingSettings
from riskweir.operators import training_sets
from riskweir.operators.evaluation import build_classification_report, f1_by
from riskweir.operators.frames import run_concurrently, repartition_if_needed, union_all
from riskweir.schemas import FEATURES
from riskweir.sources.scratch import materialize, stored

logger = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


def with_prediction(rows: DataFrame, forest: RandomForest | None) -> DataFrame:
    """Add the forest's `rf_fraud_probability` and its predicted label, `prediction`."""
    probability = (
        forest.probability(feature_vector()) if forest else lit(None).cast("double")
    )
    scored = rows.withColumn("rf_fraud_probability", probability)
    return scored.withColumn("prediction", predicted_label(col("rf_fraud_probability")))


def fit_both_forests(
    examples: DataFrame, settings: TrainingSettings, scaler: Scaler = IDENTITY_SCALER
) -> list[pa.Table]:
    """Fit the random forest and the isolation forest concurrently and return their tree tables."""
    fit_functions = (fit_random_forest, fit_isolation_forest)
    tasks = (partial(fit, examples, settings, scaler) for fit in fit_functions)
    return run_concurrently(examples.sparkSession, *tasks)


def train(
    rows: DataFrame,
    registry: ModelRegistry,
    settings: TrainingSettings = PRODUCTION_SETTINGS,
) -> int:
    """Fit, evaluate, save and register a model, and return its version number.

    The scaler and both forests are fitted on the training split only. The holdout set is scored
    with the model reloaded from the registry, so the logged F1 reflects what will be served.
    Unusable rows are quarantined in the registry folder. Nothing is written if a class is missing.
    """
    columns = ("row_id", "is_fraud", *FEATURES)
    with stored(
        training_sets.filter_usable_examples(rows).select(*columns), "examples"
    ) as examples:
        unusable_rows = training_sets.with_training_features(rows).filter("NOT usable")
        run_id = _train_and_log_run(
            examples, unusable_rows.select(rows.columns), registry, settings
        )
    version = registry.register(run_id)
    logger.info("registered run %s as %s version %d", run_id, registry.name, version)
    return version


def _train_and_log_run(
    examples: DataFrame,
    unusable_rows: DataFrame,
    registry: ModelRegistry,
    settings: TrainingSettings,
) -> str:
    n_normal, n_fraud = training_sets.class_sizes(examples)
    if not (n_normal and n_fraud):
        raise ValueError(
            f"training needs both classes, got {n_normal} normal and {n_fraud} fraud"
        )

    spark = examples.sparkSession
    run_id = new_run_id()
    examples, *_ = run_concurrently(
        spark,
        partial(training_sets.with_split, examples, settings.seed),
        partial(registry.log, run_id, "param", settings.logged_params()),
        partial(
            unusable_rows.write.parquet,
            f"{registry.folder}/unusable_rows/run_id={run_id}",
        ),
    )

    training_set, holdout = (
        examples.filter(col("split") == split) for split in ("train", "test")
    )
    scaler = Scaler.fit(training_set)
    forests = fit_both_forests(training_set, settings, scaler)
    registry.save_scaler(run_id, scaler)
    registry.save_forests(run_id, *forests)

    report = _evaluate_holdout(holdout, registry.load_forest(run_id, RandomForest))
    metrics = {
        "f1_score": report["1"].f1_score,
        "train_size": scaler.n_rows,
        "test_size": report["accuracy"].support,
        "fraud_ratio": n_fraud / (n_normal + n_fraud),
    }
    registry.log(run_id, "metric", metrics)
    return run_id


def _evaluate_holdout(holdout: DataFrame, forest: RandomForest) -> dict[str, Row]:
    predictions = with_prediction(repartition_if_needed(holdout), forest)
    report = build_classification_report(predictions, col("prediction") == 1).collect()
    for row in report:
        logger.info(
            "hold-out %s: precision %.4f, recall %.4f, F1 %.4f, support %d", *row
        )
    return {row.label: row for row in report}


def cross_validate(
    examples: DataFrame, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Assign each example to a `fold` and return the out-of-fold random forest predictions."""
    spark = examples.sparkSession
    examples = training_sets.with_folds(examples, settings.seed)

    def predict_fold(fold: int) -> DataFrame:
        is_holdout = col("fold") == fold
        trees = fit_random_forest(examples.filter(~is_holdout), settings)
        return with_prediction(examples.filter(is_holdout), RandomForest(spark, trees))

    tasks = (partial(predict_fold, fold) for fold in range(training_sets.N_FOLDS))
    scored_folds = union_all(run_concurrently(spark, *tasks))
    columns = ("row_id", "is_fraud", "fold", "rf_fraud_probability", "prediction")
    predictions = materialize(scored_folds.select(*columns), "cross-validation")
    for row in sorted(f1_by(predictions, "fold", col("prediction") == 1).collect()):
        logger.info("fold %d: fraud F1 %.4f", *row)
    return predictions

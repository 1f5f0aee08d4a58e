"""Jobs that evaluate the amount rule, saved models and a remote scorer against fraud labels."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from riskweir import schemas
from riskweir.functions.features import feature_vector
from riskweir.functions.risk import (
    blend_scores,
    is_anomaly,
    predicted_label,
    rule_score,
)
from riskweir.models.forests import RiskModel
from riskweir.models.registry import ModelRegistry
from riskweir.operators import evaluation, importance, replies
from riskweir.operators.frames import create_local_df, repartition_if_needed
from riskweir.operators.scoring import score_events, with_component_scores
from riskweir.plans.common import (
    score_landed_events,
    load_latest_model,
    read_for_parsing,
    read_usable_rows,
)
from riskweir.sources.inputs import read_input

# Maximum number of models a task holds in memory. Longer histories take multiple passes.
MODELS_PER_PASS = 16

_RUN_RESULT_SCHEMA = schemas.struct(
    run_id=schemas.STRING,
    **dict.fromkeys(evaluation.CONFUSION_COLUMNS, schemas.LONG),
    f1_score=schemas.DOUBLE
)


def _score_examples(
    spark: SparkSession, data_dir: str, model: RiskModel | None
) -> DataFrame:
    return with_component_scores(
        repartition_if_needed(read_usable_rows(spark, data_dir)),
        model,
        feature_vector(),
    )


def rule_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount rule's confusion matrix on landed events, with counts and total amounts."""
    events = read_input(spark, data_dir, "fraud_events")
    return evaluation.amounts_by_outcome(score_events(events, model=None))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for the latest random forest.

    The report covers all usable training rows and ends with accuracy and the macro and weighted
    averages. It is empty if there is no model.
    """
    model = load_latest_model(spark, data_dir)
    is_flagged = predicted_label(col("rf_fraud_probability")) == 1
    report = evaluation.build_classification_report(
        _score_examples(spark, data_dir, model), is_flagged
    )
    return report.filter(lit(model is not None))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics on labelled landed events for each flag threshold.

    There is one row per threshold from 0% to 100% in steps of 1%. The tables flag at 50% or above.
    """
    labelled = score_landed_events(spark, data_dir).filter(col("is_fraud").isNotNull())
    return evaluation.sweep_thresholds(labelled)


def score_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for the rule, each forest and their blend.

    Metrics are computed on the usable training rows. Without a model, only the rule is evaluated.
    """
    model = load_latest_model(spark, data_dir)
    scorers = {"rule": rule_score(col("amount"))}
    if model:
        forest = col("rf_fraud_probability")
        isolation = col("isolation_anomaly_score")
        scorers |= {
            "forest": forest,
            "isolation": isolation,
            "blend": blend_scores(forest, isolation),
        }
    return evaluation.ranking_metrics(_score_examples(spark, data_dir, model), scorers)


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate blend weights for the two forests in steps of 10%.

    This shows whether any weighting has a better F1 than the 70% random forest weight used in
    serving. The result is empty if there is no model.
    """
    model = load_latest_model(spark, data_dir)
    forest = col("rf_fraud_probability")
    isolation = col("isolation_anomaly_score")
    flags = {
        pct: is_anomaly(blend_scores(forest, isolation, (pct / 100, 1 - pct / 100)))
        for pct in range(0, 101, 10)
    }
    examples = _score_examples(spark, data_dir, model)
    sweep = evaluation.compare_flags(examples, "forest_weight_pct", flags)
    return sweep.filter(lit(model is not None))


def logged_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a remote scorer's predicted risk with the observed fraud rate per score band.

    Each labelled transaction is counted once, using its latest valid reply.
    """
    score_replies = read_for_parsing(spark, data_dir, "score_replies")
    return replies.calibration(
        score_replies, read_input(spark, data_dir, "fraud_events")
    )


def model_version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all registered versions by F1 on the same rows to check whether the latest is the best.

    Versions from the same run are scored once and share a rank.
    """
    registry = ModelRegistry(spark, data_dir)
    examples = repartition_if_needed(read_usable_rows(spark, data_dir))
    vector = feature_vector()
    run_ids = sorted({version.run_id for version in registry.history()})
    results = []
    for run_batch in batched(run_ids, MODELS_PER_PASS):
        models = registry.load_runs(set(run_batch))
        flags = {
            run_id: is_anomaly(models[run_id].risk_score(vector))
            for run_id in run_batch
        }
        results += evaluation.compare_flags(examples, "run_id", flags).collect()
        for model in models.values():
            model.release()
    rank = F.rank().over(Window.partitionBy("name").orderBy(desc("f1_score")))
    version_metrics = registry.own_versions().join(
        create_local_df(spark, results, _RUN_RESULT_SCHEMA), "run_id"
    )
    return version_metrics.select(
        "version", *_RUN_RESULT_SCHEMA.names, rank.alias("place")
    )


def model_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's permutation importance as the latest model's F1 drop on training rows.

    This shows the cost of using placeholders for the two history inputs in the streaming job.
    """
    return importance.input_importance(
        read_usable_rows(spark, data_dir), load_latest_model(spark, data_dir)
    )

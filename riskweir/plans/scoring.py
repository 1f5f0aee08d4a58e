"""Batch scoring jobs for events, requests, labelled rows and remote scorer responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from riskweir import schemas
from riskweir.functions.features import (
    feature_vector,
    has_finite_features,
    placeholder_feature_vector,
)
from riskweir.functions.risk import is_anomaly, rule_score
from riskweir.models.forests import RiskModel
from riskweir.models.isolation_forest import outlier_cutoff
from riskweir.models.settings import PRODUCTION_SETTINGS
from riskweir.models.training import with_prediction
from riskweir.operators import reasons, replies, requests, scoring
from riskweir.operators.frames import repartition_if_needed
from riskweir.operators.training_sets import with_training_features
from riskweir.plans.common import (
    backfill_scored_table,
    compute_landed_features,
    load_latest_model,
)
from riskweir.sources.inputs import read_input
from riskweir.sources.scratch import materialize
from riskweir.sources.warehouse import Warehouse


def _load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_training_features(
        repartition_if_needed(read_input(spark, data_dir, "training_rows"))
    )


def _materialize_isolation_scores(
    rows: DataFrame, model: RiskModel | None
) -> DataFrame:
    scorable = rows.filter(has_finite_features())
    scored = scoring.with_component_scores(scorable, model, feature_vector())
    return materialize(
        scored.select("row_id", "isolation_anomaly_score"), "isolation-scores"
    )


def score_fraud_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the scored table from landed events, with the same scores as the streaming job.

    `score_source` indicates whether the score came from the model or the amount rule. Events
    without a finite amount are quarantined.
    """
    scored_table = backfill_scored_table(
        Warehouse.scratch(spark), data_dir, load_latest_model(spark, data_dir)
    )
    score_source = when(col("model_version").isNull(), "rule").otherwise("model")
    return scored_table.read().select(
        *schemas.SCORED_EVENT.names, score_source.alias("score_source")
    )


def score_events_with_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landed event twice: with actual user history and with placeholder features.

    The difference shows what the streaming job would gain by maintaining user history.
    """
    model = load_latest_model(spark, data_dir)
    history_score, placeholder_score = (
        coalesce(scoring.model_score(model, vector), rule_score(col("amount")))
        for vector in (feature_vector(), placeholder_feature_vector())
    )
    return compute_landed_features(spark, data_dir).select(
        *schemas.FRAUD_EVENT.names,
        history_score.alias("ai_risk_score"),
        is_anomaly(history_score).alias("ml_is_anomaly"),
        placeholder_score.alias("placeholder_score"),
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each flagged event to its amount, hour or weekday, or to the amount rule."""
    model = load_latest_model(spark, data_dir)
    scored = scoring.score_events(
        repartition_if_needed(read_input(spark, data_dir, "fraud_events")), model
    )
    return reasons.flagged_with_reasons(scored, model).drop(
        "model_version", "ml_is_anomaly"
    )


def sql_callable_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `risk_score(amount, epoch_millis)` as a SQL function and use it to score payments.

    The function never fails a query: it returns null if the amount is null or non-finite.
    """
    scoring.register_sql_score(spark, load_latest_model(spark, data_dir))
    scored = spark.sql(
        "SELECT id, amount, timestamp, risk_score(amount, timestamp) AS ai_risk_score FROM {rows}",
        rows=repartition_if_needed(read_input(spark, data_dir, "payments")),
    )
    return scored.withColumn("ml_is_anomaly", is_anomaly(col("ai_risk_score")))


def predict_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's prediction, or an error, for each single-instance request.

    A prediction has the anomaly flag and the blended and per-forest scores, to four decimals.
    """
    requests_df = read_input(spark, data_dir, "score_requests")
    return requests.answer_single(requests_df, load_latest_model(spark, data_dir))


def predict_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's prediction, or an error, for each instance of each batch request.

    An invalid instance gets a score of 0 and an error without affecting the rest of the batch. A
    request with no instances produces one error row at position -1.
    """
    requests_df = repartition_if_needed(read_input(spark, data_dir, "score_requests"))
    return requests.answer_batch(requests_df, load_latest_model(spark, data_dir))


def forest_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest random forest's fraud probability and prediction for each training row.

    Both are null if there is no model or any feature is not finite. The label is not used.
    """
    model = load_latest_model(spark, data_dir)
    predictions = with_prediction(
        _load_training_features(spark, data_dir), model and model.random_forest
    )
    return predictions.select("row_id", "rf_fraud_probability", "prediction")


def isolation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest isolation forest's mean path length and anomaly score per training row.

    Outliers are isolated in fewer splits, so a shorter path means a higher score.
    """
    model = load_latest_model(spark, data_dir)
    vector = feature_vector()
    path_length = model.isolation_forest.path_length(vector) if model else lit(None)
    return scoring.with_component_scores(
        _load_training_features(spark, data_dir), model, vector
    ).select(
        "row_id",
        path_length.cast("double").alias("mean_path_length"),
        "isolation_anomaly_score",
    )


def isolation_score_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalize isolation scores from 0 (least anomalous) to 1 (most anomalous).

    `raw_score` is the negated anomaly score. `normalized_score` is null if all scores are equal.
    """
    features = _load_training_features(spark, data_dir)
    model = load_latest_model(spark, data_dir)
    scores = _materialize_isolation_scores(features, model)
    raw_score = -col("isolation_anomaly_score")
    min_score, score_range = scores.agg(
        F.min(raw_score), F.max(raw_score) - F.min(raw_score)
    ).first()
    normalized_score = (
        1 - (raw_score - min_score) / score_range if score_range else lit(None)
    )
    return scores.select(
        "row_id",
        raw_score.alias("raw_score"),
        normalized_score.cast("double").alias("normalized_score"),
    )


def contamination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the isolation score threshold for the most anomalous 5% of training rows.

    The cutoff is approximate; the count of rows above it is exact. Returns no rows without a model.
    """
    features = _load_training_features(spark, data_dir)
    model = load_latest_model(spark, data_dir)
    scores = _materialize_isolation_scores(features, model)
    score = col("isolation_anomaly_score")
    cutoff = lit(
        scores.agg(outlier_cutoff(score, PRODUCTION_SETTINGS)).first()[0]
    ).cast("double")
    return scores.agg(
        lit(model and model.version).cast("int").alias("version"),
        count(score).alias("n_rows"),
        cutoff.alias("cutoff"),
        count_if(score > cutoff).alias("n_outliers"),
    ).filter(col("n_rows") > 0)


def reply_score_or_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each remote call's score from its response, falling back to the rule on failure.

    A valid response has status 200 and a JSON number as `risk_score`. Its anomaly flag is ignored.
    """
    scored = replies.score_replies(read_input(spark, data_dir, "score_replies"))
    return scored.select(
        "call_id", "transaction_id", "score_source", "ai_risk_score", "ml_is_anomaly"
    )


def threshold_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls flagged at the scored table's two decimals but not at the scorer's four.

    These have scores in [0.495, 0.5), which round up to the threshold.
    """
    scored = replies.score_replies(read_input(spark, data_dir, "score_replies"))
    return scored.filter(is_anomaly(col("risk_score")) != col("ml_is_anomaly")).select(
        "call_id", "transaction_id", "risk_score", "ai_risk_score"
    )

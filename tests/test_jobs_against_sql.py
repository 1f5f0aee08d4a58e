"""Every job whose result SQL can state, compared with that SQL as DuckDB runs it."""

from functools import partial

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit

from riskweir.operators.frames import run_concurrently
from riskweir.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    messages,
    messages_sql,
    registry,
    registry_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql


def _replace_error_with_flag(answers: DataFrame) -> DataFrame:
    has_error = coalesce(length("error") > 0, lit(False))
    return answers.withColumn("has_error", has_error).drop("error")


def single_answers(spark, data_dir):
    return _replace_error_with_flag(scoring.predict_single_requests(spark, data_dir))


def batch_answers(spark, data_dir):
    return _replace_error_with_flag(scoring.predict_batch_requests(spark, data_dir))


JOBS = [
    (messages.decode_fraud_messages, messages_sql.DECODED_FRAUD_MESSAGES),
    (messages.quarantine_fraud_messages, messages_sql.QUARANTINED_FRAUD_MESSAGES),
    (messages.repair_quarantined_messages, messages_sql.REPAIRED_FRAUD_MESSAGES),
    (messages.payment_field_quality, messages_sql.PAYMENT_FIELD_QUALITY),
    (messages.unknown_field_census, messages_sql.UNKNOWN_FIELDS),
    (messages.topic_offset_gaps, messages_sql.OFFSET_GAPS),
    (messages.payment_sequence_gaps, messages_sql.SEQUENCE_GAPS),
    (upkeep.repeated_transaction_ids, upkeep_sql.DUPLICATE_TRANSACTIONS),
    (upkeep.merge_payment_messages, upkeep_sql.MERGED_PAYMENTS),
    (upkeep.replay_into_scored_table, upkeep_sql.REPLAYED_SCORED_TABLE),
    (upkeep.rescore_with_newest_version, upkeep_sql.RESCORED_EVENTS),
    (upkeep.catalog_table_upkeep, upkeep_sql.MAINTAINED_CATALOG_TABLE),
    (features.training_feature_rows, features_sql.TRAINING_FEATURES),
    (features.model_request_bodies, features_sql.REQUEST_BODIES),
    (features.request_feature_rows, features_sql.REQUEST_FEATURES),
    (features.user_velocity_1h, features_sql.HOURLY_COUNTS),
    (features.user_average_24h, features_sql.DAILY_AVERAGES),
    (features.event_feature_rows, features_sql.EVENT_FEATURES),
    (features.incremental_event_features, features_sql.NEW_MESSAGE_FEATURES),
    (features.high_frequency_episodes, features_sql.HIGH_FREQUENCY_EPISODES),
    (features.feature_drift, features_sql.FEATURE_DRIFT),
    (scoring.score_fraud_events, scoring_sql.SCORED_EVENTS),
    (scoring.score_events_with_velocity, scoring_sql.SCORES_WITH_HISTORY),
    (scoring.alert_reasons, scoring_sql.ALERT_REASONS),
    (scoring.sql_callable_score, scoring_sql.SCORED_PAYMENTS),
    (single_answers, scoring_sql.SINGLE_RESPONSES),
    (batch_answers, scoring_sql.BATCH_RESPONSES),
    (scoring.forest_probability, scoring_sql.FOREST_PROBABILITIES),
    (scoring.isolation_score, scoring_sql.ISOLATION_SCORES),
    (scoring.isolation_score_minmax, scoring_sql.NORMALIZED_ISOLATION_SCORES),
    (scoring.reply_score_or_rule, scoring_sql.REPLY_SCORES),
    (scoring.threshold_disagreements, scoring_sql.THRESHOLD_DISAGREEMENTS),
    (training.training_set_union, training_sql.COMBINED_TRAINING_SET),
    (training.class_weights, training_sql.CLASS_WEIGHTS),
    (training.scaler_fit, training_sql.SCALER_STATISTICS),
    (training.fallback_tree_fit, training_sql.SHALLOW_TREE),
    (evaluation.rule_confusion_counts, evaluation_sql.RULE_CONFUSION),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
    (evaluation.score_auc_comparison, evaluation_sql.RANKING_QUALITY),
    (evaluation.blend_weight_sweep, evaluation_sql.BLEND_WEIGHT_SWEEP),
    (evaluation.logged_score_calibration, evaluation_sql.SCORE_CALIBRATION),
    (evaluation.model_version_leaderboard, evaluation_sql.VERSION_LEADERBOARD),
    (evaluation.model_input_importance, evaluation_sql.INPUT_IMPORTANCE),
    (registry.latest_model_versions, registry_sql.LATEST_VERSIONS),
    (registry.register_finished_runs, registry_sql.EXTENDED_REGISTRY),
    (registry.run_comparison, registry_sql.RUN_SUMMARIES),
    (streams.stream_score_fraud_messages, streams_sql.SCORED_MESSAGES),
    (streams.stream_score_rule_fallback, streams_sql.RULE_SCORED_MESSAGES),
    (streams.stream_model_refresh, streams_sql.SCORES_BY_ACTIVE_VERSION),
    (streams.stream_user_velocity, streams_sql.LIVE_HISTORY_FEATURES),
    (streams.stream_score_with_velocity, streams_sql.SCORES_WITH_LIVE_HISTORY),
    (streams.stream_model_recovery, streams_sql.SCORES_ACROSS_OUTAGE),
    (streams.stream_payments_after_alert, streams_sql.PAYMENTS_AFTER_ALERTS),
    (streams.stream_ingest_payments, streams_sql.INGESTED_PAYMENTS),
    (streams.stream_ingest_resume, streams_sql.LANDED_AND_INGESTED_PAYMENTS),
    (streams.stream_dedup_payments, streams_sql.DEDUPLICATED_PAYMENTS),
    (streams.stream_progress_counts, streams_sql.PARTITION_TOTALS),
    (streams.stream_hourly_risk, streams_sql.HOURLY_RISK),
    (streams.stream_user_risk_upsert, streams_sql.USER_RISK),
    (reports.top_anomalies, reports_sql.TOP_ANOMALIES),
    (reports.adhoc_sql, reports_sql.FAILURES_BY_RISK),
    (reports.daily_anomaly_summary, reports_sql.DAILY_SUMMARY),
    (reports.riskiest_users, reports_sql.MOST_FLAGGED_USERS),
    (reports.fraud_by_hour_and_weekday, reports_sql.WEEKLY_FRAUD_PATTERN),
    (reports.payment_category_rollup, reports_sql.CATEGORY_ROLLUP),
    (reports.model_call_health, reports_sql.CALL_HEALTH),
]


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, awkward_dir, no_model_dir, no_rows_dir):
    """A session for each data folder, so that a job can be run on all of them at once."""
    # The first stream would set this up, but streams that start together would race to.
    ensure_callback_server_started(spark.sparkContext._gateway)
    folders = (sample_dir, awkward_dir, no_model_dir, no_rows_dir)
    return {data_dir: spark.newSession() for data_dir in folders}


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_on_sample_and_awkward_rows_and_without_a_model_or_rows(
    spark, sessions, job, sql
):
    def compare(data_dir):
        assert_matches_sql(job(sessions[data_dir], data_dir), data_dir, sql)

    run_concurrently(spark, *(partial(compare, data_dir) for data_dir in sessions))

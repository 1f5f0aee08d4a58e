"""Streaming jobs that process all stored topic messages and return their output tables."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.streaming import StreamingQuery

from riskweir import schemas
from riskweir.models.registry import ModelRegistry
from riskweir.models.settings import PRODUCTION_SETTINGS, TrainingSettings
from riskweir.models.training import train
from riskweir.plans.common import arrival_day, open_input_topic
from riskweir.sources.inputs import read_input
from riskweir.sources.tables import Table
from riskweir.sources.topics import FolderTopic
from riskweir.sources.warehouse import Warehouse
from riskweir.streaming import ingest, totals
from riskweir.streaming.events import Enrichment, start_event_stream
from riskweir.streaming.history import LiveFeatures
from riskweir.streaming.ordering import ArrivalOrderBuffer, FolderWatermark
from riskweir.streaming.replay import replay_in_batches
from riskweir.streaming.reviews import ReviewTables, start_reviews
from riskweir.streaming.runner import StreamSettings, process_available, await_streams
from riskweir.streaming.scoring import PointInTimeModelScorer, LatestModelScorer


def _read_topic_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return open_input_topic(data_dir, topic).read_stream(spark)


def _available_now_settings(warehouse: Warehouse, job: str) -> StreamSettings:
    return StreamSettings(warehouse.checkpoint(job), trigger_seconds=None)


def _run_ingest(warehouse: Warehouse, messages: DataFrame) -> Table:
    payments = warehouse.table("payments")
    ingest.start_ingest(
        messages, payments, _available_now_settings(warehouse, "ingest")
    ).awaitTermination()
    return payments


def _live_features(warehouse: Warehouse) -> LiveFeatures:
    return LiveFeatures(warehouse.table("user_history"), warehouse.table("user_hours"))


def _start_ordered_stream(
    warehouse: Warehouse,
    topic: FolderTopic,
    enrich: Enrichment,
    output: Table,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    return start_event_stream(
        topic.read_stream(warehouse.spark),
        enrich,
        output,
        warehouse.table("quarantined_messages"),
        StreamSettings(warehouse.checkpoint("events"), trigger_seconds),
        ArrivalOrderBuffer(warehouse.table("held_messages"), FolderWatermark(topic)),
    )


def _score_topic(spark: SparkSession, data_dir: str, scorer: Enrichment) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    scored = warehouse.table("scored_events")
    quarantine = warehouse.table("quarantined_messages")
    messages = _read_topic_stream(spark, data_dir, "fraud_messages")
    settings = _available_now_settings(warehouse, "events")
    start_event_stream(
        messages, scorer, scored, quarantine, settings
    ).awaitTermination()
    return scored.read()


def stream_score_fraud_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fraud topic with the latest registered model, falling back to the amount rule.

    Each message with a finite amount produces one row. All other messages are quarantined.
    """
    scorer = LatestModelScorer(ModelRegistry(spark, data_dir))
    return _score_topic(spark, data_dir, scorer).select(schemas.SCORED_EVENT.names)


def stream_score_rule_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fraud topic with an empty registry, so all events fall back to the amount rule."""
    scorer = LatestModelScorer(ModelRegistry.scratch(spark))
    return _score_topic(spark, data_dir, scorer).select(schemas.SCORED_EVENT.names)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fraud message with the model active at its arrival time and record the version.

    A version is active from its registration until a higher version is registered. Messages that
    arrive before the first registration fall back to the amount rule.
    """
    scored = _score_topic(
        spark, data_dir, PointInTimeModelScorer(ModelRegistry(spark, data_dir))
    )
    return scored.select(
        "message_id",
        "transaction_id",
        "model_version",
        "ai_risk_score",
        "ml_is_anomaly",
    )


def train_then_score_stream(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Run end to end from an empty registry: train, register, load and score the fraud topic."""
    registry = ModelRegistry.scratch(spark)
    train(read_input(spark, data_dir, "training_rows"), registry, settings)
    return _score_topic(spark, data_dir, LatestModelScorer(registry)).select(
        *schemas.DECODED_EVENT.names, "model_version", "ai_risk_score", "ml_is_anomaly"
    )


def stream_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's 1-hour count and 24-hour average amount to each fraud message on arrival.

    The windows cover the message itself and earlier arrivals; later arrivals never update them.
    Messages more than a day late or missing a user ID or timestamp are processed without history.
    """
    warehouse = Warehouse.scratch(spark)
    topic = open_input_topic(data_dir, "fraud_messages")
    output = warehouse.table("message_features")
    _start_ordered_stream(
        warehouse, topic, _live_features(warehouse), output
    ).awaitTermination()
    return output.read()


def stream_score_with_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fraud topic using live user history instead of placeholder features."""
    warehouse = Warehouse.scratch(spark)
    topic = open_input_topic(data_dir, "fraud_messages")
    scored = warehouse.table("scored_events")
    scorer = LatestModelScorer(
        ModelRegistry(spark, data_dir), _live_features(warehouse)
    )
    _start_ordered_stream(warehouse, topic, scorer, scored).awaitTermination()
    return scored.read().select("message_id", *schemas.SCORED_EVENT.names)


def stream_model_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with live user history while simulating a registry outage on the topic's first day.

    The query falls back to the amount rule for that day, then detects the restored registry without
    a restart or notification. First-day rows keep their scores and count towards user history.
    """
    warehouse = Warehouse.scratch(spark)
    registry = ModelRegistry.scratch(spark)
    scored = warehouse.table("scored_events")
    messages = read_input(spark, data_dir, "fraud_messages")
    is_after_first_day = arrival_day() > lit(
        messages.agg(F.min(arrival_day())).first()[0]
    )
    with closing(
        replay_in_batches(messages, 2, is_after_first_day.cast("int"))
    ) as batches:
        scorer = LatestModelScorer(registry, _live_features(warehouse))
        query = _start_ordered_stream(
            warehouse, next(batches), scorer, scored, trigger_seconds=0
        )
        try:
            process_available(query)
            ModelRegistry(spark, data_dir).copy_to(registry.folder)
            next(batches)
            process_available(query)
        finally:
            query.stop()
    return scored.read().select(
        *schemas.DECODED_EVENT.names, "model_version", "ai_risk_score", "ml_is_anomaly"
    )


def stream_payments_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select payments for review that occur within 24 hours after an alert for the same user.

    The payment and the alert can arrive in either order. Messages more than a day late or missing
    a user ID or timestamp are excluded.
    """
    warehouse = Warehouse.scratch(spark)
    tables = ReviewTables(
        *map(warehouse.table, ("payment_reviews", "alerts", "watched_payments"))
    )
    streams = (
        _read_topic_stream(spark, data_dir, topic)
        for topic in ("fraud_messages", "payment_messages")
    )
    scorer = LatestModelScorer(ModelRegistry(spark, data_dir))
    start_reviews(
        *streams, scorer, tables, _available_now_settings(warehouse, "reviews")
    ).awaitTermination()
    return tables.reviews.read()


def stream_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payment topic and append every message to the raw table.

    A malformed payload is written as a row of nulls, so the table has exactly one row per message.
    """
    messages = _read_topic_stream(spark, data_dir, "payment_messages")
    return _run_ingest(Warehouse.scratch(spark), messages).read()


def stream_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic to the landed payments over three runs that share a checkpoint.

    The first run stops partway, the second resumes and the third finds no new data. The result has
    every landed row plus one row per message, regardless of where the restarts occur.
    """
    warehouse = Warehouse.scratch(spark)
    payments = warehouse.table("payments")
    payments.append(read_input(spark, data_dir, "payments"), "landed")
    messages = read_input(spark, data_dir, "payment_messages")
    is_second_batch = col("message_id") > lit(
        messages.agg(avg("message_id")).first()[0]
    )
    for topic in replay_in_batches(messages, 3, is_second_batch.cast("int")):
        _run_ingest(warehouse, topic.read_stream(spark))
    return payments.read()


def stream_dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment topic, keeping the first message for each payment ID.

    Later duplicates are dropped even if their values differ. Messages with no ID are quarantined.
    """
    warehouse = Warehouse.scratch(spark)
    payments = warehouse.table("first_payments")
    quarantine = warehouse.table("quarantined_messages")
    messages = _read_topic_stream(spark, data_dir, "payment_messages")
    await_streams(
        ingest.start_first_copies(
            messages, payments, _available_now_settings(warehouse, "first_copies")
        ),
        ingest.start_id_quarantine(
            messages, quarantine, _available_now_settings(warehouse, "no_id")
        ),
    )
    return payments.read().drop("arrived_at")


def stream_progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log micro-batch progress for the payment topic and return totals per topic partition."""
    warehouse = Warehouse.scratch(spark)
    progress_log = warehouse.table("ingest_progress")
    messages = _read_topic_stream(spark, data_dir, "payment_messages")
    ingest.start_progress_log(
        messages, progress_log, _available_now_settings(warehouse, "progress")
    ).awaitTermination()
    return ingest.get_cumulative_progress(progress_log)


def stream_hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by event-time hour and amount band, updating past hours when late events arrive."""
    warehouse = Warehouse.scratch(spark)
    hourly_risk = warehouse.table("hourly_risk")
    messages = _read_topic_stream(spark, data_dir, "fraud_messages")
    totals.start_hourly_risk(
        messages, hourly_risk, _available_now_settings(warehouse, "hours")
    ).awaitTermination()
    return hourly_risk.read()


def stream_user_risk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per user with running totals, rule flag counts and the latest transaction.

    A late message updates the totals but does not overwrite a transaction with a later timestamp.
    """
    warehouse = Warehouse.scratch(spark)
    user_risk = warehouse.table("user_risk")
    messages = _read_topic_stream(spark, data_dir, "fraud_messages")
    totals.start_user_risk(
        messages, user_risk, _available_now_settings(warehouse, "users")
    ).awaitTermination()
    return user_risk.read()

"""Streaming aggregations of the fraud topic. There is no watermark, so late events always count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from riskweir import schemas
from riskweir.functions.event_time import hour_start
from riskweir.functions.numbers import is_finite
from riskweir.functions.risk import is_anomaly, rule_band, rule_score
from riskweir.operators.decoding import decode
from riskweir.sources.tables import Table
from riskweir.streaming.runner import (
    StreamSettings,
    use_rocksdb_state_store,
    start_aggregation,
)


def _decode_valid_events(messages: DataFrame, required: str) -> DataFrame:
    events = decode(messages, schemas.FRAUD_EVENT)
    return events.filter(is_finite("amount") & col(required).isNotNull())


def start_hourly_risk(
    messages: DataFrame, hours: Table, settings: StreamSettings
) -> StreamingQuery:
    """Aggregate event count, fraud count and total amount per hour and amount band.

    State size is bounded by the number of calendar hours.
    """
    hour = hour_start("timestamp")
    band = rule_band(col("amount"))
    totals = (
        _decode_valid_events(messages, "timestamp")
        .groupBy(hour.alias("hour_start_ms"), band.alias("band"))
        .agg(
            count("*").alias("n_events"),
            count_if("is_fraud").alias("n_fraud"),
            F.sum("amount").alias("total_amount"),
        )
    )
    return start_aggregation(totals, hours, settings)


def start_user_risk(
    messages: DataFrame, users: Table, settings: StreamSettings
) -> StreamingQuery:
    """Upsert one row per user with totals, rule flag count and the latest transaction by event time."""
    latest = F.max(
        struct("timestamp", "arrived_at", "message_id", "transaction_id", "amount")
    )
    totals = (
        _decode_valid_events(messages, "user_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_events"),
            F.sum("amount").alias("total_amount"),
            count_if(is_anomaly(rule_score(col("amount")))).alias("n_flagged"),
            latest["timestamp"].alias("last_timestamp"),
            latest["transaction_id"].alias("last_transaction_id"),
            latest["amount"].alias("last_amount"),
        )
    )
    with use_rocksdb_state_store(messages.sparkSession):
        return start_aggregation(totals, users, settings)

"""Monitor both topics and flag payments for review when they follow an alert for the same user."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_add
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskweir import schemas
from riskweir.functions.event_time import DAY_MS, is_on_time
from riskweir.operators.alerts import payments_after_alerts
from riskweir.operators.decoding import decode
from riskweir.operators.frames import persisted, run_concurrently, repartition_if_needed
from riskweir.operators.skew import salted_join
from riskweir.operators.trailing import history_near
from riskweir.sources.tables import Table
from riskweir.streaming.events import Enrichment
from riskweir.streaming.runner import StreamSettings, start_foreach_batch


class ReviewTables(NamedTuple):
    """The review table, plus the full alert and payment history that either topic may still need."""

    reviews: Table
    alerts: Table
    payments: Table


def start_reviews(
    fraud_messages: DataFrame,
    payment_messages: DataFrame,
    scorer: Enrichment,
    tables: ReviewTables,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert one review per payment with an alert in its trailing 24 hours, in any arrival order.

    A stream-stream join would pair every alert with every payment of a hot user in a single task,
    and its watermark would drop rows from a lagging topic. Instead, each batch stores its rows by
    event date and recounts alerts for the affected payments, reading only nearby date partitions.
    """

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        with (
            scorer(
                _decode_valid_events(batch.filter("is_event"), schemas.FRAUD_EVENT),
                commit_id,
            ) as scored,
            persisted(
                scored.filter("ml_is_anomaly").to(tables.alerts.schema)
            ) as alerts,
            persisted(
                _decode_valid_events(batch.filter("NOT is_event"), schemas.PAYMENT)
            ) as payments,
        ):
            run_concurrently(
                batch.sparkSession,
                partial(tables.alerts.append, alerts, commit_id),
                partial(tables.payments.append, payments, commit_id),
            )
            with persisted(
                _get_affected_payments(tables.payments, payments, alerts)
            ) as affected_payments:
                candidate_alerts = history_near(
                    _read_with_partition_column(tables.alerts), affected_payments
                )
                tables.reviews.append(
                    payments_after_alerts(affected_payments, candidate_alerts),
                    commit_id,
                )

    combined = fraud_messages.withColumn("is_event", lit(True)).union(
        payment_messages.withColumn("is_event", lit(False))
    )
    return start_foreach_batch(combined, settings, write_batch)


def _decode_valid_events(messages: DataFrame, schema: StructType) -> DataFrame:
    decoded = decode(repartition_if_needed(messages), schema).drop("payload")
    return decoded.filter(col("user_id").isNotNull() & is_on_time())


def _read_with_partition_column(table: Table) -> DataFrame:
    return table.spark.table(table.name)


def _get_affected_payments(
    payments_table: Table, new_payments: DataFrame, new_alerts: DataFrame
) -> DataFrame:
    """Return new payments, plus stored ones from the user's first new alert to a day after the alerts."""
    window_ends = new_alerts.withColumn("timestamp", try_add("timestamp", lit(DAY_MS)))
    first_alerts = new_alerts.groupBy("user_id").agg(F.min("timestamp").alias("since"))
    candidates = history_near(_read_with_partition_column(payments_table), window_ends)
    affected = salted_join(candidates, first_alerts, ["user_id"], "message_id").filter(
        "timestamp >= since"
    )
    return (
        affected.to(payments_table.schema)
        .union(new_payments.to(payments_table.schema))
        .distinct()
    )

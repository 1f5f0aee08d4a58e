"""Streaming jobs for the payment topic: raw ingestion, deduplication and progress logging."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct
from pyspark.sql.streaming import StreamingQuery

from riskweir import schemas
from riskweir.operators.decoding import decode
from riskweir.operators.frames import repartition_if_needed
from riskweir.sources.scratch import stored
from riskweir.sources.tables import KeyedTable, Table
from riskweir.streaming.runner import (
    StreamSettings,
    use_rocksdb_state_store,
    start_foreach_batch,
)

logger = logging.getLogger(__name__)


def start_ingest(
    messages: DataFrame, payments: Table, settings: StreamSettings
) -> StreamingQuery:
    """Append one decoded row per message, even if all of its fields decode to null."""

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        payments.append(
            decode(repartition_if_needed(batch, by_size=True), schemas.PAYMENT),
            commit_id,
        )

    return start_foreach_batch(messages, settings, write_batch)


def start_first_copies(
    messages: DataFrame, payments: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate payments by id, keeping the earliest arrival however late the duplicates are.

    `dropDuplicates` would keep an arbitrary duplicate within a batch. Instead, a stateful
    aggregation tracks the earliest message per id, which also combines duplicates before the
    shuffle, and each batch writes only the messages that match it. If a lagging partition delivers
    an even earlier duplicate, it replaces the row for that id.
    """
    decoded = decode(messages, schemas.PAYMENT).filter(col("id").isNotNull())
    first_message_id = F.min(struct("arrived_at", "message_id"))["message_id"].alias(
        "message_id"
    )
    markers = decoded.groupBy("id").agg(first_message_id).drop("id")
    combined = decoded.select(payments.schema.names).unionByName(
        markers, allowMissingColumns=True
    )

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        # Materialize the batch exactly once, even if already committed, so the state advances.
        with stored(batch, "copies") as materialized:
            first_message_ids = materialized.filter("id IS NULL").select("message_id")
            deduplicated = materialized.filter("id IS NOT NULL").join(
                first_message_ids, "message_id", "left_semi"
            )
            payments.append(deduplicated, commit_id)

    with use_rocksdb_state_store(messages.sparkSession):
        return start_foreach_batch(combined, settings, write_batch, "update")


def start_id_quarantine(
    messages: DataFrame, quarantine: Table, settings: StreamSettings
) -> StreamingQuery:
    """Quarantine messages that have no id and therefore cannot be deduplicated."""
    without_id = decode(messages, schemas.struct(id=schemas.STRING)).filter(
        col("id").isNull()
    )
    with_reason = without_id.withColumn("reason", lit("id_missing"))
    return start_foreach_batch(with_reason, settings, quarantine.append)


def start_progress_log(
    messages: DataFrame, log: Table, settings: StreamSettings
) -> StreamingQuery:
    """Record each batch's message count, byte count and offset range per topic partition."""

    def write_batch(batch: DataFrame, commit_id: str) -> None:
        observation = Observation()
        progress = batch.groupBy("topic_partition").agg(
            lit(commit_id).alias("batch"),
            count("*").alias("n_messages"),
            F.sum(coalesce(length("payload"), lit(0))).alias("n_bytes"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
        )
        if log.append(
            progress.observe(observation, F.sum("n_messages").alias("rows")), commit_id
        ):
            logger.info(
                "batch %s read %d rows", commit_id, observation.get["rows"] or 0
            )

    return start_foreach_batch(messages, settings, write_batch)


def get_cumulative_progress(log: Table) -> DataFrame:
    """Aggregate the progress log into totals and offset ranges per topic partition."""
    by_partition = log.read().groupBy("topic_partition")
    return by_partition.agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )

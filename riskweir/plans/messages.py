"""Jobs that decode, publish and audit the fraud and payment topics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from riskweir import schemas
from riskweir.operators import audits, decoding
from riskweir.operators.frames import persisted, union_all
from riskweir.operators.gaps import missing_ranges
from riskweir.plans.common import read_for_parsing
from riskweir.sources.inputs import read_input
from riskweir.sources.scratch import scratch_folder
from riskweir.sources.topics import FolderTopic
from riskweir.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PAYLOAD_SCHEMAS = {
    "fraud_messages": schemas.FRAUD_EVENT,
    "payment_messages": schemas.PAYMENT,
}


def decode_fraud_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored fraud message into five typed fields, with null for missing values.

    Messages are never dropped or deduplicated. If a payload isn't a single JSON object, all five
    fields are null; a type mismatch nulls only the affected field.
    """
    messages = read_input(spark, data_dir, "fraud_messages")
    return decoding.decode(messages, schemas.FRAUD_EVENT).select(
        schemas.DECODED_EVENT.names
    )


def quarantine_fraud_messages(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Route messages to the accepted or quarantine table and return the rejects with reasons.

    Only the amount is validated. The reasons are `empty`, `malformed`, `amount_missing`,
    `amount_not_finite` and `amount_type`. Quarantined payloads are stored unchanged for repair.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    accepted_table = warehouse.table("accepted_events")
    quarantine_table = warehouse.table("quarantined_messages")
    validated = decoding.validate_fraud_messages(
        read_for_parsing(spark, data_dir, "fraud_messages")
    )
    with persisted(decoding.drop_valid_payloads(validated)) as validated:
        accepted_table.append(decoding.filter_accepted(validated), "stored_topic")
        quarantine_table.append(decoding.filter_rejected(validated), "stored_topic")
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return quarantine_table.read().select(
        "message_id", "topic_partition", "topic_offset", "reason", payload_bytes
    )


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events quarantined only for a quoted amount or incorrect field name casing."""
    validated = decoding.validate_fraud_messages(
        read_for_parsing(spark, data_dir, "fraud_messages")
    )
    repaired = decoding.repair_fraud_messages(decoding.filter_rejected(validated))
    return repaired.select(*schemas.DECODED_EVENT.names, "reason")


def _publish(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = read_input(spark, data_dir, table)
    messages = decoding.encode(df, df.schema)
    topic = FolderTopic(scratch_folder(spark, "topic").uri)
    logger.info("sent %d messages to %s", topic.publish(messages), topic.path)
    return messages


def publish_fraud_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed events to a topic for the scoring stream and return each with its message.

    Serialization is lossless, so history can be replayed through the stream.
    """
    return _publish(spark, data_dir, "fraud_events")


def publish_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landed payments to a topic for the ingest stream and return each with its message.

    Every row is published, including all-null rows, and the message count is logged.
    """
    return _publish(spark, data_dir, "payments")


def payment_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid values and nulls by cause for each payment field.

    Distinguishes missing, null, mistyped and unparseable values, which all decode to null.
    """
    messages = read_for_parsing(spark, data_dir, "payment_messages")
    return audits.field_quality(messages, schemas.PAYMENT)


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields on either topic that are not in the schema and are dropped by decoding.

    The first and last arrival dates show when a producer changed its schema.
    """
    return union_all(
        audits.unknown_fields(read_for_parsing(spark, data_dir, topic), schema).select(
            lit(topic).alias("topic"), "*"
        )
        for topic, schema in _PAYLOAD_SCHEMAS.items()
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition, which the streams silently skip.

    Ranges are inclusive. Gaps before the first or after the last stored offset can't be detected.
    """
    offsets = union_all(
        read_input(spark, data_dir, topic).withColumn("topic", lit(topic))
        for topic in _PAYLOAD_SCHEMAS
    )
    return missing_ranges(offsets, "topic_offset", by=("topic", "topic_partition"))


def payment_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of producer sequence numbers missing from both the payments table and the topic.

    Duplicate sequence numbers from retries or producer restarts don't affect the result.
    """
    landed = read_input(spark, data_dir, "payments").select("seq")
    published = decoding.decode(
        read_for_parsing(spark, data_dir, "payment_messages"), landed.schema
    )
    return missing_ranges(landed.unionByName(published.select("seq")), "seq")

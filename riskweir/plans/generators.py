"""Generate synthetic feeds and training data, each sized to match its input table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskweir import schemas
from riskweir.functions.features import derived_features
from riskweir.operators.decoding import encode
from riskweir.operators.training_sets import SEED, shuffled
from riskweir.sources import synthetic
from riskweir.sources.inputs import read_input
from riskweir.sources.scratch import scratch_folder
from riskweir.sources.topics import FolderTopic, Topic

logger = logging.getLogger(__name__)

# Midnight UTC on 1 January 2024.
START_MS = 1_704_067_200_000

_NORMAL_PER_FRAUD = 20


def _published(rows: DataFrame, schema: StructType, topic: Topic | None) -> DataFrame:
    topic = topic or FolderTopic(scratch_folder(rows.sparkSession, "topic").uri)
    logger.info("sent %d messages to %s", topic.publish(encode(rows, schema)), topic)
    return rows


def generate_fraud_events(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    seed: int = SEED,
    start_ms: int = START_MS,
) -> DataFrame:
    """Generate and publish synthetic fraud events 500 ms apart, matching the landed row count.

    Output is deterministic given the row count, seed and start. `topic` defaults to a new folder.
    """
    ticks = synthetic.generate_ticks(
        spark, read_input(spark, data_dir, "fraud_events").count(), start_ms
    )
    events = synthetic.fraud_events(ticks.withColumn("event_no", col("seq")), seed)
    return _published(events, schemas.FRAUD_EVENT, topic)


def generate_payments(
    spark: SparkSession,
    data_dir: str,
    topic: Topic | None = None,
    seed: int = SEED,
    start_ms: int = START_MS,
) -> DataFrame:
    """Generate and publish sequence-numbered payments 500 ms apart, matching the landed row count.

    Output is deterministic given the row count, seed and start. `topic` defaults to a new folder.
    """
    ticks = synthetic.generate_ticks(
        spark, read_input(spark, data_dir, "payments").count(), start_ms
    )
    return _published(synthetic.payments(ticks, seed), schemas.PAYMENT, topic)


def generate_training_rows(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate a shuffled training set of the stored set's size, at 20:1 normal to fraud."""
    n_rows = read_input(spark, data_dir, "training_rows").count()
    n_fraud = round(n_rows / (_NORMAL_PER_FRAUD + 1))
    training_df = shuffled(
        synthetic.training_rows(spark, n_rows - n_fraud, n_fraud, seed), seed
    )
    features = training_df.withColumns(derived_features())
    return features.select(
        col("position").alias("row_id"), *schemas.FEATURES, "is_fraud"
    )

"""Feature engineering jobs for training data, requests, landed events and new messages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskweir import schemas
from riskweir.models.registry import ModelRegistry
from riskweir.operators import maintenance, requests
from riskweir.operators.event_features import sessionize_bursts, daily_drift
from riskweir.operators.frames import repartition_if_needed
from riskweir.operators.training_sets import with_training_features
from riskweir.plans.common import compute_landed_features
from riskweir.sources.inputs import read_input
from riskweir.sources.scratch import scratch_folder
from riskweir.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def training_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features, the label and a `usable` flag for each training row.

    A row is usable for training if it has a 0/1 label and all eight features are finite.
    """
    features = with_training_features(read_input(spark, data_dir, "training_rows"))
    return features.select("row_id", *schemas.FEATURES, "is_fraud", "usable")


def model_request_bodies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each event's remote scoring request body, one per line, and return the bodies.

    Amounts have exactly two decimals. Events without a finite amount or a timestamp are skipped.
    `target` is a new output directory, by default in the shared scratch folder. Its path is logged.
    """
    bodies = requests.with_request_body(
        repartition_if_needed(read_input(spark, data_dir, "fraud_events"))
    )
    target = target or scratch_folder(spark, "request-bodies").uri
    bodies.select("body").write.text(target)
    logger.info("wrote the request bodies to %s", target)
    return bodies.select("transaction_id", "timestamp", "body")


def request_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated features for each instance in the single and batch scoring requests.

    Missing inputs take their defaults, but a null or non-numeric input makes the instance
    invalid. Numeric strings are accepted.
    """
    return requests.request_features(
        repartition_if_needed(read_input(spark, data_dir, "score_requests"))
    )


def user_velocity_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its user's transaction count over a trailing one-hour window.

    Both window bounds are inclusive, so the event itself counts. Events without a finite amount are
    excluded. If the user ID or timestamp is null, the window contains only the event itself.
    """
    features = compute_landed_features(spark, data_dir)
    return features.select(*schemas.FRAUD_EVENT.names, "tx_per_user_last_1h")


def user_average_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its user's mean amount over a trailing 24-hour window.

    Boundary, filtering and null handling rules match `user_velocity_1h`.
    """
    features = compute_landed_features(spark, data_dir)
    return features.select(*schemas.FRAUD_EVENT.names, "avg_amount_last_24h")


def event_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with all eight features for each landed event.

    The count and average are point-in-time correct: they use only user history up to the event.
    """
    table = Warehouse.scratch(spark).table("event_features")
    table.append(compute_landed_features(spark, data_dir), "landed")
    return table.read()


def incremental_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append history features for new messages without updating those of landed events.

    Windows use event time, so a late message gets the history as of its own timestamp.
    """
    table = Warehouse.scratch(spark).table("message_features")
    messages = read_input(spark, data_dir, "fraud_messages")
    maintenance.append_new_features(
        messages, read_input(spark, data_dir, "fraud_events"), table
    )
    return table.read()


def high_frequency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's high-frequency events into one row per burst, to alert only once.

    An event is high-frequency if its user has more than five events in the trailing hour. A gap of
    more than an hour between such events ends the burst.
    """
    return sessionize_bursts(read_input(spark, data_dir, "fraud_events"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of each feature's mean from the latest model's training mean.

    `shift` is in standard deviations of the training data, and is null if there is no model.
    """
    registry = ModelRegistry(spark, data_dir)
    version = registry.newest()
    scaler = (
        registry.load_scalers({version.run_id})[version.run_id] if version else None
    )
    return daily_drift(compute_landed_features(spark, data_dir), scaler)

"""Input and setup helpers shared by multiple jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from riskweir.functions.event_time import epoch_day
from riskweir.models.forests import RiskModel
from riskweir.models.registry import ModelRegistry
from riskweir.operators.event_features import event_features
from riskweir.operators.frames import repartition_if_needed
from riskweir.operators.maintenance import backfill
from riskweir.operators.scoring import score_events
from riskweir.operators.training_sets import filter_usable_examples
from riskweir.sources.inputs import input_path, read_input
from riskweir.sources.tables import Table
from riskweir.sources.topics import FolderTopic
from riskweir.sources.warehouse import Warehouse


def load_latest_model(spark: SparkSession, data_dir: str) -> RiskModel | None:
    """Load the latest model from the data directory's registry, if any."""
    return ModelRegistry(spark, data_dir).load_newest()


def open_input_topic(data_dir: str, table_name: str) -> FolderTopic:
    """Open an input table of raw records as a topic."""
    return FolderTopic(input_path(data_dir, table_name))


def arrival_day() -> Column:
    """Return a message's UTC arrival date as days since the epoch."""
    return epoch_day(unix_millis("arrived_at"))


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read JSON documents, repartitioning if needed since parsing costs far more than reading."""
    return repartition_if_needed(read_input(spark, data_dir, table_name))


def read_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows that have a valid label and eight finite features."""
    return filter_usable_examples(read_input(spark, data_dir, "training_rows"))


def compute_landed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight features for landed events with a finite amount, without writing them."""
    return event_features(read_input(spark, data_dir, "fraud_events"))


def score_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed events, returning the rows that a backfill would write."""
    events = repartition_if_needed(read_input(spark, data_dir, "fraud_events"))
    return score_events(events, load_latest_model(spark, data_dir))


def backfill_scored_table(
    warehouse: Warehouse, data_dir: str, model: RiskModel | None
) -> Table:
    """Backfill the warehouse's scored table from the landed events and return the table."""
    scored_table = warehouse.table("scored_events")
    quarantine_table = warehouse.table("quarantined_events")
    events = read_input(warehouse.spark, data_dir, "fraud_events")
    backfill(events, model, scored_table, quarantine_table, "landed")
    return scored_table

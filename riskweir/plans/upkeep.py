"""Table maintenance jobs: audit, merge, replay, rescoring and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    xxhash64,
)

from riskweir import schemas
from riskweir.functions.numbers import is_finite, sum_where
from riskweir.functions.risk import is_anomaly
from riskweir.models.registry import ModelRegistry
from riskweir.operators import audits, maintenance
from riskweir.plans.common import (
    arrival_day,
    backfill_scored_table,
    load_latest_model,
    open_input_topic,
)
from riskweir.session import session_settings
from riskweir.sources.catalog import CatalogNamespace
from riskweir.sources.inputs import read_input
from riskweir.sources.warehouse import Warehouse
from riskweir.streaming.events import start_event_stream
from riskweir.streaming.runner import StreamSettings
from riskweir.streaming.scoring import LatestModelScorer

# Files to write per input split, simulating the small files produced by frequent commits.
_LANDED_FILES_PER_SPLIT = 64


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, distinguishing identical retries from conflicting records.

    A single variant means all duplicates are identical. `label_conflict` flags transactions
    labelled as both fraud and non-fraud.
    """
    return audits.find_duplicate_transactions(
        read_input(spark, data_dir, "fraud_events")
    )


def merge_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the landed payments and return one row per ID, with its origin.

    The row with the latest timestamp is kept, so a correction replaces the entire earlier record.
    """
    warehouse = Warehouse.scratch(spark)
    payments = warehouse.table("current_payments")
    quarantine = warehouse.table("unmerged_payments")
    maintenance.load_initial_payments(
        read_input(spark, data_dir, "payments"), payments, quarantine
    )
    messages = read_input(spark, data_dir, "payment_messages")
    maintenance.merge_payments(messages, payments, quarantine)
    return payments.read().select(schemas.MERGED_PAYMENT.names)


def replay_into_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full topic into the rule-scored table, as when recovering from a lost checkpoint.

    Existing rows are never updated. The first message of each new transaction is inserted.
    """
    warehouse = Warehouse.scratch(spark)
    scored = backfill_scored_table(warehouse, data_dir, None)
    quarantine = warehouse.table("quarantined_messages")
    maintenance.replay(
        read_input(spark, data_dir, "fraud_messages"), None, scored, quarantine
    )
    return scored.read().select(schemas.SCORED_EVENT.names)


def rescore_with_newest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with the previous model, rescore with the latest and mark changed anomaly flags.

    If fewer than two versions are registered, the amount rule is used for the missing versions.
    """
    registry = ModelRegistry(spark, data_dir)
    latest_model, previous_model, *_ = (
        *registry.load(registry.history()[:2]),
        None,
        None,
    )
    scored = backfill_scored_table(Warehouse.scratch(spark), data_dir, previous_model)
    maintenance.rescore(scored, latest_model)
    flag_changed = is_anomaly(col("previous_score")) != col("ml_is_anomaly")
    return scored.read().select(
        *schemas.SCORED_EVENT.names,
        "previous_score",
        flag_changed.alias("flag_changed"),
    )


def compact_payments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments as small files, compact them by event date and return totals per date.

    The totals are read from the compacted table to verify that the data is unchanged.
    """
    table = Warehouse.scratch(spark).table("payments")
    payments = read_input(spark, data_dir, "payments")
    n_files = _LANDED_FILES_PER_SPLIT * max(payments.rdd.getNumPartitions(), 1)
    small_files_conf = {
        "spark.sql.files.maxRecordsPerFile": str(payments.count() // n_files + 1)
    }
    with session_settings(spark, small_files_conf):
        table.append(payments, "landed")
    maintenance.compact(table)
    compacted = spark.table(table.name).withColumn("file", xxhash64(input_file_name()))
    return compacted.groupBy("event_date").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        sum_where(is_finite("amount"), "amount").alias("total_amount"),
        count_distinct("file").alias("n_files"),
    )


def catalog_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    namespace: CatalogNamespace | None = None,
    table: str = "scored_events",
) -> DataFrame:
    """Run backfill, streaming, replay, rescoring and compaction on a single catalog table.

    The amount rule scores the landed events and the messages streamed before the topic's last day.
    A replay then inserts the missing transactions, and the latest model rescores all rows. By
    default the table is plain Parquet in a new namespace.
    """
    warehouse = Warehouse.scratch(spark)
    namespace = namespace or CatalogNamespace(spark, warehouse.namespace, "parquet")
    scored = namespace.table("scored_events", table)
    unscored = namespace.table("quarantined_events", f"{table}_unscored")
    quarantine = namespace.table("quarantined_messages", f"{table}_quarantine")
    topic = open_input_topic(data_dir, "fraud_messages")

    events = read_input(spark, data_dir, "fraud_events")
    maintenance.backfill(events, None, scored, unscored, "landed")
    last_day = topic.read(spark).agg(F.max(arrival_day())).first()[0]
    earlier_messages = topic.read_stream(spark).filter(arrival_day() < lit(last_day))
    rule_scorer = LatestModelScorer(ModelRegistry.scratch(spark))
    settings = StreamSettings(warehouse.checkpoint(table), trigger_seconds=None)
    start_event_stream(
        earlier_messages, rule_scorer, scored, quarantine, settings
    ).awaitTermination()
    maintenance.replay(topic.read(spark), None, scored, quarantine)
    maintenance.rescore(scored, load_latest_model(spark, data_dir))
    maintenance.compact(scored)
    return spark.sql(
        f"SELECT {', '.join(schemas.SCORED_EVENT.names)} FROM {scored.name}"
    )

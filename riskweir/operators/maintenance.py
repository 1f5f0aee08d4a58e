"""Batch table maintenance. Every operation is safe to interrupt at any point and rerun."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from riskweir import schemas
from riskweir.functions.numbers import is_finite
from riskweir.models.forests import RiskModel
from riskweir.operators import decoding
from riskweir.operators.event_features import event_features
from riskweir.operators.frames import persisted, run_concurrently, repartition_if_needed
from riskweir.operators.scoring import score_events
from riskweir.operators.trailing import history_near
from riskweir.session import session_settings
from riskweir.sources.scratch import stored
from riskweir.sources.tables import SINGLE_PARTITION, Validator, KeyedTable, Table

TARGET_FILE_BYTES = 256 * 2**20

# Approximate size of shuffle data relative to the same rows in Parquet.
_SHUFFLE_TO_PARQUET_RATIO = 2

# Files within this factor of the target size are not worth rewriting.
_SIZE_TOLERANCE = 4

# A task with fewer output partitions than this uses concurrent writers and skips the sort.
_MAX_OPEN_FILES = 16


def as_scored_rows(scored: DataFrame) -> DataFrame:
    """Conform scored events to the scored table's schema, with null for missing provenance columns."""
    return scored.to(schemas.SCORED_ROW)


def backfill(
    events: DataFrame,
    model: RiskModel | None,
    scored: Table,
    quarantine: Table,
    load_id: str,
) -> None:
    """Score landed events and append them to the scored table. Idempotent per `load_id`."""
    reason = when(col("amount").isNull(), "amount_missing").otherwise(
        "amount_not_finite"
    )
    unscorable = events.filter(~is_finite("amount")).withColumn("reason", reason)
    run_concurrently(
        events.sparkSession,
        lambda: quarantine.append(unscorable, load_id),
        lambda: scored.append(
            as_scored_rows(score_events(repartition_if_needed(events), model)), load_id
        ),
    )


def append_new_features(
    messages: DataFrame, landed: DataFrame, features: Table
) -> None:
    """Compute and append history features for messages not yet in the feature table.

    The history includes the other new messages, the landed events and the rows already in the table.
    """
    columns = schemas.USER_HISTORY.names
    decoded = decoding.decode(
        repartition_if_needed(messages), schemas.USER_HISTORY
    ).filter(is_finite("amount"))
    unprocessed = features.missing(decoded.select("message_id", *columns), "message_id")
    history = landed.select(columns).unionByName(features.read().select(columns))
    with stored(unprocessed, "messages") as new_df, stored(
        history_near(history, new_df), "history"
    ) as lookback_df:
        features_df = event_features(
            new_df.unionByName(lookback_df, allowMissingColumns=True)
        )
        features.append(features_df.filter(col("message_id").isNotNull()))


def replay(
    messages: DataFrame, model: RiskModel | None, scored: Table, quarantine: Table
) -> None:
    """Score and insert the earliest valid message of each transaction not yet in the scored table."""
    missing_id_reason = when(col("transaction_id").isNull(), "id_missing")
    validated = decoding.validate_fraud_messages(repartition_if_needed(messages))
    validated = validated.withColumn("reason", coalesce("reason", missing_id_reason))
    with persisted(decoding.drop_valid_payloads(validated)) as validated:
        quarantine.insert_missing(decoding.filter_rejected(validated), "message_id")
        earliest = F.min(struct("arrived_at", *schemas.DECODED_EVENT.names)).alias(
            "first"
        )
        deduplicated = (
            decoding.filter_accepted(validated).groupBy("transaction_id").agg(earliest)
        )
        new_events = scored.missing(deduplicated, "transaction_id").select("first.*")
        scored.append(as_scored_rows(score_events(new_events, model)))


def replay_repaired(model: RiskModel | None, scored: Table, quarantine: Table) -> None:
    """Replay the quarantined messages that can be repaired. The originals stay in quarantine."""
    events = decoding.repair_fraud_messages(quarantine.read())
    encoded = decoding.encode(events, schemas.FRAUD_EVENT)
    messages = encoded.withColumn("payload", col("value").cast("binary"))
    replay(messages.select(schemas.MESSAGE.names), model, scored, quarantine)


def rescore(scored: Table, model: RiskModel | None) -> None:
    """Rescore every row with `model`, keeping the prior score in `previous_score`."""
    scored.finish_pending()
    existing = scored.read().withColumnsRenamed(
        {"ai_risk_score": "old_score", "model_version": "old_version"}
    )
    is_same_version = col("model_version").eqNullSafe(col("old_version"))
    previous_score = coalesce(when(is_same_version, col("previous_score")), "old_score")
    rescored = score_events(existing, model).withColumn(
        "previous_score", previous_score
    )
    scored.replace(rescored, check=_row_count_check(scored, existing.count()))


def load_initial_payments(
    landed: DataFrame, payments: KeyedTable, quarantine: Table
) -> None:
    """Run the initial load of the current payments table, unless it has already been loaded."""
    landed, is_id_missing = (
        landed.withColumn("origin", lit("table")),
        col("id").isNull(),
    )
    run_concurrently(
        landed.sparkSession,
        lambda: quarantine.append(
            landed.filter(is_id_missing).to(quarantine.schema), "landed"
        ),
        lambda: payments.append(
            landed.filter(~is_id_missing).to(payments.schema), "landed"
        ),
    )


def merge_payments(
    messages: DataFrame, payments: KeyedTable, quarantine: Table
) -> None:
    """Upsert payment messages without reading the table. Messages without an id are quarantined.

    The latest timestamp takes precedence. Ties prefer messages over landed rows, then later messages
    over earlier ones; the remaining fields break ties between landed rows.
    """
    decoded = decoding.decode(repartition_if_needed(messages), schemas.PAYMENT)
    decoded = decoded.withColumn("origin", lit("topic"))
    is_id_missing = col("id").isNull()
    with persisted(
        decoded.withColumn("payload", when(is_id_missing, col("payload")))
    ) as decoded:
        quarantine.insert_missing(decoded.filter(is_id_missing), "message_id")
        payments.append(payments.latest(decoded.filter(~is_id_missing)))


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite only the partitions whose file sizes are far from the target.

    The write rebalances by partition, producing one file for a small partition and splitting a
    large one. There are at least as many tasks as partitions, and rows are streamed to files, so
    a task buffers only the row groups it is writing.
    """
    table.finish_pending()
    to_compact = {
        partition: sizes
        for partition, sizes in table.file_sizes().items()
        if len(sizes) > 1 + _SIZE_TOLERANCE * sum(sizes) / target_file_bytes
        or max(sizes, default=0) > _SIZE_TOLERANCE * target_file_bytes
    }
    if not to_compact:
        return
    is_unpartitioned = table.partitioning is SINGLE_PARTITION
    df = (
        table.read().hint("rebalance")
        if is_unpartitioned
        else table.read(table.partitioning.among(to_compact))
    )
    n_rows = df.count()
    rows_per_file = target_file_bytes * n_rows // sum(map(sum, to_compact.values()))
    n_tasks = max(
        len(to_compact), int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    settings = {
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
        "spark.sql.adaptive.enabled": "true",
        # Table partitions never share a file, so coalescing would only make the tasks larger.
        "spark.sql.adaptive.coalescePartitions.enabled": is_unpartitioned,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_file_bytes
        * _SHUFFLE_TO_PARQUET_RATIO,
        "spark.sql.files.maxRecordsPerFile": max(2 * rows_per_file, 1),
    }
    with session_settings(
        table.spark, {key: str(value) for key, value in settings.items()}
    ):
        table.replace(df, to_compact, _row_count_check(table, n_rows))


def _row_count_check(table: Table, expected: int) -> Validator:
    def validate_row_count(written: DataFrame) -> None:
        if (actual := written.count()) != expected:
            raise RuntimeError(
                f"rewriting {table.name} gave {actual} rows instead of {expected}"
            )

    return validate_row_count

"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    inherited = [field for schema in base_schemas for field in schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Fraud and payment feeds. `timestamp` is the producer's event time in epoch milliseconds.
FRAUD_EVENT = struct(
    transaction_id=STRING,
    user_id=STRING,
    amount=DOUBLE,
    timestamp=LONG,
    is_fraud=BOOLEAN,
)
PAYMENT = struct(
    id=STRING,
    seq=LONG,
    timestamp=LONG,
    amount=DOUBLE,
    category=STRING,
    user_id=STRING,
    currency=STRING,
    status=STRING,
)

# A raw topic record. Arrival order is `arrived_at`, then `message_id`.
MESSAGE = struct(
    message_id=LONG,
    topic_partition=INT,
    topic_offset=LONG,
    arrived_at=TIMESTAMP,
    payload=BinaryType(),
)

# Model input columns, and the training features in feature vector order.
MODEL_INPUT = struct(
    amount=DOUBLE,
    hour=INT,
    day_of_week=INT,
    tx_per_user_last_1h=INT,
    avg_amount_last_24h=DOUBLE,
)
FEATURES = (*MODEL_INPUT.names, "amount_to_avg_ratio", "is_night", "high_frequency")
TRAINING_ROW = struct(struct(row_id=LONG), MODEL_INPUT, is_fraud=INT)
# Class labels for `is_fraud` in the training data: 0 is normal, 1 is fraud.
LABELS = (0, 1)

SCORE_REQUEST = struct(
    request_id=LONG, endpoint=STRING, received_at=TIMESTAMP, body=STRING
)
SCORE_REPLY = struct(
    call_id=LONG,
    transaction_id=STRING,
    amount=DOUBLE,
    called_at=TIMESTAMP,
    elapsed_ms=INT,
    http_status=INT,
    body=STRING,
)

# The scored table. `message_id` is null for backfilled rows, `model_version` is null for
# rule-based scores, and `previous_score` is null until the table is rescored.
SCORED_EVENT = struct(FRAUD_EVENT, ai_risk_score=DOUBLE, ml_is_anomaly=BOOLEAN)
SCORED_ROW = struct(
    SCORED_EVENT, model_version=INT, message_id=LONG, previous_score=DOUBLE
)

QUARANTINED_MESSAGE = struct(MESSAGE, reason=STRING)
QUARANTINED_EVENT = struct(FRAUD_EVENT, reason=STRING)
DECODED_EVENT = struct(struct(message_id=LONG), FRAUD_EVENT)
DEDUPLICATED_PAYMENT = struct(PAYMENT, message_id=LONG, arrived_at=TIMESTAMP)
MERGED_PAYMENT = struct(PAYMENT, origin=STRING)
PAYMENT_REVISION = struct(MERGED_PAYMENT, message_id=LONG, arrived_at=TIMESTAMP)
UNMERGED_PAYMENT = struct(MERGED_PAYMENT, MESSAGE)

# A message buffered for later processing. A row with a null `message_id` records its batch's
# watermark.
BUFFERED_MESSAGE = struct(
    DECODED_EVENT,
    topic_partition=INT,
    arrived_at=TIMESTAMP,
    reason=STRING,
    batch=STRING,
)

ALERT = struct(user_id=STRING, timestamp=LONG)
MONITORED_PAYMENT = struct(
    message_id=LONG,
    id=STRING,
    user_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    timestamp=LONG,
)
PAYMENT_REVIEW = struct(MONITORED_PAYMENT, n_alerts=LONG, last_alert_ms=LONG)

EVENT_FEATURES = struct(
    FRAUD_EVENT,
    hour=INT,
    day_of_week=INT,
    tx_per_user_last_1h=LONG,
    avg_amount_last_24h=DOUBLE,
    amount_to_avg_ratio=DOUBLE,
    is_night=INT,
    high_frequency=INT,
)
USER_HISTORY = struct(user_id=STRING, amount=DOUBLE, timestamp=LONG)
# Hourly aggregate per user: start of the hour, event count and total `amount`.
USER_HOUR = struct(USER_HISTORY, n_events=LONG)
MESSAGE_FEATURES = struct(
    struct(message_id=LONG),
    USER_HISTORY,
    tx_per_user_last_1h=LONG,
    avg_amount_last_24h=DOUBLE,
)

HOURLY_RISK = struct(
    hour_start_ms=LONG, band=STRING, n_events=LONG, n_fraud=LONG, total_amount=DOUBLE
)
USER_RISK = struct(
    user_id=STRING,
    n_events=LONG,
    total_amount=DOUBLE,
    n_flagged=LONG,
    last_timestamp=LONG,
    last_transaction_id=STRING,
    last_amount=DOUBLE,
)
BATCH_PROGRESS = struct(
    batch=STRING,
    topic_partition=INT,
    n_messages=LONG,
    n_bytes=LONG,
    first_offset=LONG,
    last_offset=LONG,
)

# Model registry tables. In a leaf node, `feature` and both child indices are -1.
TREE_NODE = struct(
    feature=INT,
    threshold=DOUBLE,
    left_child=INT,
    right_child=INT,
    n_samples=INT,
    fraud_share=DOUBLE,
)
MODEL_TREE = struct(
    tree_id=LONG, run_id=STRING, forest=STRING, nodes=ArrayType(TREE_NODE)
)
MODEL_SCALER = struct(
    run_id=STRING,
    features=ArrayType(STRING),
    means=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
)
MODEL_RUN = struct(
    run_id=STRING, kind=STRING, key=STRING, value=STRING, logged_at=TIMESTAMP
)
MODEL_VERSION = struct(name=STRING, version=STRING, run_id=STRING, created_at=TIMESTAMP)

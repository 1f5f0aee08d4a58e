"""DuckDB reference queries used to test the jobs in `messages`."""

from riskweir.plans.shared_sql import (
    EVENT_COLUMNS,
    FRAUD_TOPIC,
    PAYLOAD_TEXT,
    PAYMENT_COLUMNS,
    PAYMENT_TOPIC,
    decoded_field,
    json_object,
    with_json_fields,
)

DECODED_FRAUD_MESSAGES = f"SELECT message_id, {EVENT_COLUMNS} FROM {FRAUD_TOPIC}"

QUARANTINED_FRAUD_MESSAGES = f"""
SELECT message_id, topic_partition, topic_offset,
    CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_amount IS NULL OR json_type(json_amount) = 'NULL' THEN 'amount_missing'
        WHEN amount IS NOT NULL THEN 'amount_not_finite'
        ELSE 'amount_type' END AS reason,
    octet_length(payload) AS payload_bytes
FROM {FRAUD_TOPIC} WHERE isfinite(amount) IS NOT TRUE
"""

_QUARANTINE = f"""(
    FROM fraud_messages JOIN ({QUARANTINED_FRAUD_MESSAGES}) USING (message_id)
    WHERE reason IN ('amount_missing', 'amount_type'))"""

REPAIRED_FRAUD_MESSAGES = rf"""
SELECT message_id, {decoded_field("transaction_id")} AS transaction_id,
    {decoded_field("user_id")} AS user_id,
    try_cast(regexp_extract(json_amount ->> '$', '^\s*([-+.0-9eE]+)\s*$', 1) AS DOUBLE) AS amount,
    {decoded_field("timestamp")} AS timestamp, {decoded_field("is_fraud")} AS is_fraud, reason
FROM {with_json_fields(_QUARANTINE, PAYLOAD_TEXT, EVENT_COLUMNS, key="lower(field.key)")}
WHERE isfinite(amount)
"""

PAYMENT_FIELD_QUALITY = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, count({name}) AS n_ok,
        count(*) FILTER (document IS NOT NULL AND json_{name} IS NULL) AS n_missing,
        count(*) FILTER (json_type(json_{name}) = 'NULL') AS n_null,
        count(*) FILTER (json_type(json_{name}) <> 'NULL' AND {name} IS NULL) AS n_wrong_type,
        count(*) FILTER (document IS NULL) AS n_unreadable
    FROM {PAYMENT_TOPIC}""" for name in PAYMENT_COLUMNS.split(", "))

UNKNOWN_FIELDS = " UNION ALL ".join(
    f"""
    SELECT '{topic}' AS topic, field, count(DISTINCT message_id) AS n_messages,
        min(arrival_date) AS first_seen, max(arrival_date) AS last_seen
    FROM (
        SELECT message_id, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
            unnest(json_keys({json_object(PAYLOAD_TEXT)})) AS field
        FROM {topic})
    WHERE field NOT IN string_split('{known_fields}', ', ') GROUP BY field"""
    for topic, known_fields in (
        ("fraud_messages", EVENT_COLUMNS),
        ("payment_messages", PAYMENT_COLUMNS),
    )
)

OFFSET_GAPS = """
SELECT topic, topic_partition,
    lag(topic_offset) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) + 1
        AS first_missing,
    topic_offset - 1 AS last_missing, last_missing - first_missing + 1 AS n_missing
FROM (
    SELECT 'fraud_messages' AS topic, * FROM fraud_messages
    UNION ALL SELECT 'payment_messages', * FROM payment_messages)
QUALIFY n_missing > 0
"""

SEQUENCE_GAPS = f"""
SELECT lag(seq) OVER (ORDER BY seq) + 1 AS first_missing, seq - 1 AS last_missing,
    last_missing - first_missing + 1 AS n_missing
FROM (SELECT seq FROM payments UNION SELECT seq FROM {PAYMENT_TOPIC})
QUALIFY n_missing > 0
"""

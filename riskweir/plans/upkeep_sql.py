"""DuckDB reference queries for testing the jobs in `upkeep`."""

from riskweir.plans.shared_sql import (
    EVENT_COLUMNS,
    FRAUD_TOPIC,
    PAYMENT_COLUMNS,
    PAYMENT_TOPIC,
    PREVIOUS_RUN,
    RULE_SCORE,
    with_placeholder_scores,
)

DUPLICATE_TRANSACTIONS = """
SELECT transaction_id, count(*) AS n_rows,
    count(DISTINCT row(user_id, amount, timestamp, is_fraud)) AS n_variants,
    count(DISTINCT is_fraud) = 2 AS label_conflict
FROM fraud_events WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

MERGED_PAYMENTS = f"""
SELECT {PAYMENT_COLUMNS}, origin
FROM (
    SELECT *, 'table' AS origin FROM payments
    UNION ALL BY NAME SELECT *, 'topic' AS origin FROM {PAYMENT_TOPIC})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY timestamp DESC, origin = 'topic' DESC, arrived_at DESC, message_id DESC,
        seq DESC, amount DESC, category DESC, user_id DESC, currency DESC, status DESC) = 1
"""

REPLAYED_SCORED_TABLE = f"""
SELECT *, {RULE_SCORE} AS ai_risk_score, ai_risk_score >= 0.5 AS ml_is_anomaly
FROM (
    SELECT {EVENT_COLUMNS} FROM fraud_events WHERE isfinite(amount)
    UNION ALL
    SELECT {EVENT_COLUMNS}
    FROM {FRAUD_TOPIC} ANTI JOIN (FROM fraud_events WHERE isfinite(amount)) USING (transaction_id)
    WHERE isfinite(amount) AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, message_id) = 1)
"""

_PREVIOUSLY_SCORED = f"""(
    SELECT {EVENT_COLUMNS}, ai_risk_score AS previous_score
    FROM {with_placeholder_scores("fraud_events", PREVIOUS_RUN)})"""

RESCORED_EVENTS = f"""
SELECT {EVENT_COLUMNS}, ai_risk_score, ml_is_anomaly, previous_score,
    (previous_score >= 0.5) <> ml_is_anomaly AS flag_changed
FROM {with_placeholder_scores(_PREVIOUSLY_SCORED)}
"""

_BACKFILLED_STREAMED_AND_REPLAYED = f"""(
    WITH messages AS MATERIALIZED (
        SELECT *, epoch_us(arrived_at) // 86400000000 AS day FROM {FRAUD_TOPIC}
    ), before_replay AS (
        SELECT {EVENT_COLUMNS} FROM fraud_events WHERE isfinite(amount)
        UNION ALL
        SELECT {EVENT_COLUMNS} FROM messages
        WHERE isfinite(amount) AND day < (SELECT max(day) FROM messages)
    )
    FROM before_replay
    UNION ALL
    SELECT {EVENT_COLUMNS} FROM messages ANTI JOIN before_replay USING (transaction_id)
    WHERE isfinite(amount) AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, message_id) = 1)"""

MAINTAINED_CATALOG_TABLE = f"""
SELECT {EVENT_COLUMNS}, ai_risk_score, ml_is_anomaly
FROM {with_placeholder_scores(_BACKFILLED_STREAMED_AND_REPLAYED)}
"""

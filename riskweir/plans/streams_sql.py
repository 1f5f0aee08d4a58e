"""DuckDB reference queries for testing the final output tables of the jobs in `streams`."""

from riskweir.plans.shared_sql import (
    EVENT_COLUMNS,
    EVENT_HOUR,
    EVENT_WEEKDAY,
    FRAUD_TOPIC,
    LATEST_RUN,
    PAYMENT_COLUMNS,
    PAYMENT_TOPIC,
    RULE_SCORE,
    SERVED_VERSIONS,
    with_derived_features,
    with_placeholder_scores,
    with_table_scores,
)

SCORED_MESSAGES = f"""
SELECT {EVENT_COLUMNS}, ai_risk_score, ml_is_anomaly FROM {with_placeholder_scores(FRAUD_TOPIC)}
"""

RULE_SCORED_MESSAGES = f"""
SELECT {EVENT_COLUMNS}, {RULE_SCORE} AS ai_risk_score, ai_risk_score >= 0.5 AS ml_is_anomaly
FROM {FRAUD_TOPIC} WHERE isfinite(amount)
"""

_WITH_ACTIVE_VERSION = f"""(
    FROM {FRAUD_TOPIC}, LATERAL (
        SELECT max(version) AS version, arg_max(run_id, version) AS run
        FROM {SERVED_VERSIONS} WHERE created_at <= arrived_at))"""

SCORES_BY_ACTIVE_VERSION = f"""
SELECT message_id, transaction_id, if(score_source = 'model', version, NULL) AS model_version,
    ai_risk_score, ml_is_anomaly
FROM {with_placeholder_scores(_WITH_ACTIVE_VERSION, "run")}
"""

_LIVE_INPUTS = f"""(
    WITH events AS MATERIALIZED (
        SELECT message_id, arrived_at, {EVENT_COLUMNS},
            if(timestamp * 1000 >= epoch_us(arrived_at) - 86400000000, user_id, NULL) AS tracked
        FROM {FRAUD_TOPIC} WHERE isfinite(amount)
    )
    SELECT event.*, {EVENT_HOUR} AS hour, {EVENT_WEEKDAY} AS day_of_week,
        greatest(n_in_hour, 1) AS tx_per_user_last_1h,
        coalesce(mean_of_day, amount) AS avg_amount_last_24h
    FROM events AS event, LATERAL (
        SELECT count(*) FILTER (seen.timestamp >= event.timestamp - 3600000) AS n_in_hour,
            avg(seen.amount) AS mean_of_day
        FROM events AS seen
        WHERE seen.tracked = event.tracked
            AND seen.timestamp BETWEEN event.timestamp - 86400000 AND event.timestamp
            AND (seen.arrived_at, seen.message_id) <= (event.arrived_at, event.message_id)))"""

LIVE_HISTORY_FEATURES = f"""
SELECT message_id, user_id, amount, timestamp, tx_per_user_last_1h, avg_amount_last_24h
FROM {_LIVE_INPUTS}
"""

SCORES_WITH_LIVE_HISTORY = f"""
SELECT message_id, {EVENT_COLUMNS}, ai_risk_score, ml_is_anomaly
FROM {with_table_scores(with_derived_features(_LIVE_INPUTS, "1e-9"))}
"""

INGESTED_PAYMENTS = f"SELECT {PAYMENT_COLUMNS} FROM {PAYMENT_TOPIC}"

LANDED_AND_INGESTED_PAYMENTS = f"""
SELECT {PAYMENT_COLUMNS} FROM payments UNION ALL {INGESTED_PAYMENTS}
"""

DEDUPLICATED_PAYMENTS = f"""
SELECT {PAYMENT_COLUMNS}, message_id FROM {PAYMENT_TOPIC} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, message_id) = 1
"""

PARTITION_TOTALS = """
SELECT topic_partition, count(*) AS n_messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM payment_messages GROUP BY topic_partition
"""

HOURLY_RISK = f"""
SELECT epoch_ms(date_trunc('hour', epoch_ms(timestamp))) AS hour_start_ms,
    CASE WHEN amount > 5000 THEN 'high' WHEN amount > 2000 THEN 'medium' ELSE 'low' END AS band,
    count(*) AS n_events, count(*) FILTER (is_fraud) AS n_fraud, sum(amount) AS total_amount
FROM {FRAUD_TOPIC} WHERE isfinite(amount) AND timestamp IS NOT NULL GROUP BY ALL
"""

USER_RISK = f"""
SELECT user_id, count(*) OVER own AS n_events, sum(amount) OVER own AS total_amount,
    count(*) FILTER (amount > 5000) OVER own AS n_flagged, timestamp AS last_timestamp,
    transaction_id AS last_transaction_id, amount AS last_amount
FROM {FRAUD_TOPIC} WHERE isfinite(amount) AND user_id IS NOT NULL
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY timestamp DESC, arrived_at DESC, message_id DESC) = 1
"""

_RUN_AFTER_FIRST_DAY = f"""if(
    epoch_us(arrived_at) // 86400000000
        > (SELECT min(epoch_us(arrived_at)) // 86400000000 FROM fraud_messages),
    {LATEST_RUN}, NULL)"""

SCORES_ACROSS_OUTAGE = f"""
SELECT message_id, {EVENT_COLUMNS},
    if(score_source = 'model', (SELECT max(version) FROM {SERVED_VERSIONS}), NULL) AS model_version,
    ai_risk_score, ml_is_anomaly
FROM {with_table_scores(with_derived_features(_LIVE_INPUTS, "1e-9"), _RUN_AFTER_FIRST_DAY)}
"""

_ON_TIME = "timestamp * 1000 >= epoch_us(arrived_at) - 86400000000"

PAYMENTS_AFTER_ALERTS = f"""
SELECT paid.message_id, id, user_id, paid.amount, currency, paid.timestamp,
    count(*) AS n_alerts, max(alert.timestamp) AS last_alert_ms
FROM (FROM {PAYMENT_TOPIC} WHERE {_ON_TIME}) AS paid
JOIN (FROM {with_placeholder_scores(FRAUD_TOPIC)} WHERE ml_is_anomaly AND {_ON_TIME}) AS alert
    USING (user_id)
WHERE alert.timestamp BETWEEN paid.timestamp - 86400000 AND paid.timestamp
GROUP BY ALL
"""

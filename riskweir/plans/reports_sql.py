"""DuckDB reference queries used to test the non-approximate jobs in `reports`."""

from riskweir.plans.shared_sql import (
    EVENT_DATE,
    EVENT_HOUR,
    EVENT_WEEKDAY,
    LANDED_SCORES,
    REPLIES,
)

TOP_ANOMALIES = f"""
SELECT transaction_id, amount, ai_risk_score, ml_is_anomaly FROM {LANDED_SCORES}
WHERE ml_is_anomaly ORDER BY ai_risk_score DESC, transaction_id NULLS LAST, amount LIMIT 10
"""

FAILURES_BY_RISK = f"""
SELECT peak_risk, count(DISTINCT user_id) AS n_users, count(*) AS n_payments,
    count(*) FILTER (status = 'failed') AS n_failed, n_failed / n_payments AS failure_rate
FROM payments JOIN (
    SELECT user_id, floor(max(ai_risk_score) * 10) / 10 AS peak_risk
    FROM {LANDED_SCORES} GROUP BY user_id) USING (user_id)
GROUP BY peak_risk
"""

DAILY_SUMMARY = f"""
SELECT {EVENT_DATE} AS event_date, count(*) AS n_events,
    count(*) FILTER (ml_is_anomaly) AS n_flagged,
    coalesce(sum(amount) FILTER (ml_is_anomaly), 0) AS flagged_amount,
    avg(ai_risk_score) AS mean_risk_score, count(*) FILTER (is_fraud) AS n_fraud,
    count(*) FILTER (is_fraud AND ml_is_anomaly) AS n_caught
FROM {LANDED_SCORES} GROUP BY event_date
"""

MOST_FLAGGED_USERS = f"""
SELECT event_date,
    row_number() OVER (
        PARTITION BY event_date ORDER BY n_flagged DESC, max_risk_score DESC, user_id
    )::INT AS place,
    user_id, n_flagged, max_risk_score,
    (SELECT count(*) FROM payments
        WHERE user_id = flagged.user_id AND {EVENT_DATE} = event_date AND status = 'failed')
        AS n_failed_payments
FROM (
    SELECT {EVENT_DATE} AS event_date, user_id, count(*) AS n_flagged,
        max(ai_risk_score) AS max_risk_score
    FROM {LANDED_SCORES}
    WHERE ml_is_anomaly AND user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL) AS flagged
QUALIFY place <= 10
"""

WEEKLY_FRAUD_PATTERN = f"""
SELECT {EVENT_WEEKDAY} AS day_of_week, {EVENT_HOUR} AS hour,
    (hour NOT BETWEEN 6 AND 22)::INT AS is_night, count(*) AS n_events,
    count(is_fraud) AS n_labelled, count(*) FILTER (is_fraud) AS n_fraud,
    n_fraud / nullif(n_labelled, 0) AS fraud_rate
FROM fraud_events WHERE timestamp IS NOT NULL GROUP BY day_of_week, hour
"""

CATEGORY_ROLLUP = """
SELECT if(grouping(category) = 1, 'currency', 'category') AS level, currency, category,
    count(*) AS n_payments, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (status = 'failed') AS n_failed, n_failed / n_payments AS failure_rate,
    coalesce(sum(amount) FILTER (status = 'completed' AND isfinite(amount)), 0) AS completed_amount
FROM payments GROUP BY currency, ROLLUP (category)
"""

CALL_HEALTH = f"""
SELECT epoch_us(called_at) // 3600000000 * 3600000 AS hour_start_ms, count(*) AS n_calls,
    count(risk_score) AS n_good, count(*) FILTER (http_status IS NULL) AS n_no_reply,
    count(*) FILTER (http_status <> 200) AS n_error,
    count(*) FILTER (http_status = 200 AND risk_score IS NULL) AS n_unreadable,
    (n_calls - n_good) / n_calls AS fallback_rate,
    list(elapsed_ms ORDER BY elapsed_ms)[(95 * n_calls + 99) // 100] AS p95_elapsed_ms
FROM {REPLIES} GROUP BY hour_start_ms
"""

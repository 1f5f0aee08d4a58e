"""DuckDB reference queries used to test the jobs in `scoring`."""

from riskweir.plans.features_sql import VALIDATED_INSTANCES
from riskweir.plans.shared_sql import (
    BLENDED_SCORE,
    EVENT_COLUMNS,
    EVENT_HOUR,
    EVENT_WEEKDAY,
    LANDED_SCORES,
    LATEST_RUN,
    PLACEHOLDER_AMOUNT,
    PLACEHOLDER_AVERAGE,
    REPLIES,
    RULE_SCORE,
    TRAINING_ROWS,
    all_finite,
    round_to_four_decimals,
    round_to_two_decimals,
    with_derived_features,
    with_history_features,
    with_model_scores,
    with_placeholder_scores,
    with_table_scores,
)

SCORED_EVENTS = f"SELECT * FROM {LANDED_SCORES}"

_PLACEHOLDER_SCORES = f"""(
    SELECT {EVENT_COLUMNS}, ai_risk_score AS placeholder_score FROM {LANDED_SCORES})"""

SCORES_WITH_HISTORY = f"""
SELECT {EVENT_COLUMNS}, ai_risk_score, ml_is_anomaly, placeholder_score
FROM {with_table_scores(with_history_features(_PLACEHOLDER_SCORES))}
"""

_WITH_ONE_BASELINE_INPUT = f"""(
    SELECT alert_no, reason, 1 AS tx_per_user_last_1h,
        if(reason = 'amount', means[5], {PLACEHOLDER_AVERAGE}) AS avg_amount_last_24h,
        if(reason = 'amount', means[1], {PLACEHOLDER_AMOUNT}) AS amount,
        if(reason = 'hour', 12, {EVENT_HOUR}) AS hour,
        if(reason = 'weekday', 3, {EVENT_WEEKDAY}) AS day_of_week
    FROM (SELECT *, unnest(['amount', 'hour', 'weekday']) AS reason FROM alerts)
    JOIN model_scalers ON run_id = {LATEST_RUN}
    WHERE score_source = 'model')"""

ALERT_REASONS = f"""
WITH alerts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS alert_no FROM {LANDED_SCORES} WHERE ml_is_anomaly
), outcomes AS (
    SELECT alert_no, list(ai_risk_score ORDER BY reason) AS scores,
        first(reason ORDER BY ai_risk_score, reason) AS strongest
    FROM {with_table_scores(with_derived_features(_WITH_ONE_BASELINE_INPUT))} GROUP BY alert_no
)
SELECT {EVENT_COLUMNS}, ai_risk_score, scores[1] AS score_without_amount,
    scores[2] AS score_without_hour, scores[3] AS score_without_weekday,
    CASE WHEN score_source = 'rule' THEN 'amount_rule'
        WHEN list_min(scores) < ai_risk_score THEN strongest END AS main_reason
FROM alerts LEFT JOIN outcomes USING (alert_no)
"""

SCORED_PAYMENTS = f"""
SELECT id, amount, timestamp, ai_risk_score, ml_is_anomaly
FROM {with_placeholder_scores("payments")}
UNION ALL
SELECT id, amount, timestamp, NULL, NULL FROM payments WHERE isfinite(amount) IS NOT TRUE
"""

# Error message text is not part of the contract, so these two queries only report `has_error`.
SINGLE_RESPONSES = f"""
SELECT request_id, {BLENDED_SCORE} AS risk_score, risk_score >= 0.5 AS is_anomaly,
    {round_to_four_decimals("probability")} AS rf_fraud_probability,
    {round_to_four_decimals("isolation")} AS isolation_anomaly_score, probability IS NULL AS has_error
FROM {with_model_scores(f"(FROM {VALIDATED_INSTANCES} WHERE endpoint = 'single')")}
"""

BATCH_RESPONSES = f"""
SELECT request_id, coalesce(position, -1) AS position,
    if(valid IS NULL, NULL, coalesce({BLENDED_SCORE}, 0)) AS risk_score, risk_score >= 0.5 AS is_anomaly,
    probability IS NULL AS has_error
FROM (SELECT request_id FROM score_requests WHERE endpoint = 'batch')
LEFT JOIN {with_model_scores(f"(FROM {VALIDATED_INSTANCES} WHERE endpoint = 'batch')")}
    USING (request_id)
"""

FOREST_PROBABILITIES = f"""
SELECT row_id, probability AS rf_fraud_probability, (probability > 0.5)::INT AS prediction
FROM {with_model_scores(TRAINING_ROWS)}
"""

ISOLATION_SCORES = f"""
SELECT row_id, path_length AS mean_path_length, isolation AS isolation_anomaly_score
FROM {with_model_scores(TRAINING_ROWS)}
"""

NORMALIZED_ISOLATION_SCORES = f"""
SELECT row_id, -isolation AS raw_score,
    1 - (raw_score - min(raw_score) OVER ())
        / nullif(max(raw_score) OVER () - min(raw_score) OVER (), 0) AS normalized_score
FROM {with_model_scores(TRAINING_ROWS)} WHERE {all_finite("vector")}
"""

REPLY_SCORES = f"""
SELECT call_id, transaction_id,
    CASE WHEN risk_score IS NOT NULL THEN 'model' WHEN isfinite(amount) THEN 'rule' ELSE 'none' END
        AS score_source,
    CASE score_source WHEN 'model' THEN {round_to_two_decimals("risk_score")}
        WHEN 'rule' THEN {RULE_SCORE} END AS ai_risk_score,
    ai_risk_score >= 0.5 AS ml_is_anomaly
FROM {REPLIES}
"""

THRESHOLD_DISAGREEMENTS = f"""
SELECT call_id, transaction_id, risk_score, {round_to_two_decimals("risk_score")} AS ai_risk_score
FROM {REPLIES} WHERE (risk_score >= 0.5) <> (ai_risk_score >= 0.5)
"""

"""DuckDB reference queries used to test the jobs in `features`."""

from riskweir.plans.shared_sql import (
    EVENT_COLUMNS,
    EVENT_DATE,
    EVENT_HOUR,
    EVENT_WEEKDAY,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    FRAUD_TOPIC,
    LANDED_FEATURES,
    LATEST_RUN,
    TRAINING_ROWS,
    all_finite,
    round_to_cents,
    is_number,
    with_derived_features,
    with_history_features,
    with_json_fields,
)

TRAINING_FEATURES = f"""
SELECT row_id, {FEATURE_COLUMNS}, is_fraud,
    (is_fraud IN (0, 1) AND {all_finite("vector")}) IS TRUE AS usable
FROM {TRAINING_ROWS}
"""

REQUEST_BODIES = f"""
SELECT transaction_id, timestamp, concat(
    '{{"amount":', {round_to_cents("amount")}, ',"hour":', {EVENT_HOUR}, ',"day_of_week":', {EVENT_WEEKDAY},
    ',"tx_per_user_last_1h":1,"avg_amount_last_24h":', {round_to_cents("0.8::DOUBLE * amount")}, '}}'
) AS body
FROM fraud_events WHERE isfinite(amount) AND timestamp IS NOT NULL
"""


def _cast_json_field(name: str, sql_type: str, default: str) -> str:
    value = f"json_{name}"
    text = f"(json_{name} ->> '$')"
    number = f"try_cast({text} AS DOUBLE)"
    pattern = r"\d+" if sql_type == "INT" else r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    return rf"""CASE WHEN {value} IS NULL THEN {default}
        WHEN json_type({value}) = 'BOOLEAN' THEN ({text} = 'true')::{sql_type}
        WHEN {is_number(value)} THEN try_cast({"trunc" * (sql_type == "INT")}({number}) AS {sql_type})
        WHEN json_type({value}) = 'VARCHAR'
            THEN try_cast(regexp_extract({text}, '^\s*([+-]?{pattern})\s*$', 1) AS {sql_type})
        END AS {name}"""


_INSTANCES = f"""(
    SELECT request_id, endpoint, 0 AS position, body AS instance
    FROM score_requests WHERE endpoint = 'single'
    UNION ALL
    SELECT request_id, endpoint, generate_subscripts(elements, 1)::INT - 1,
        unnest(elements)::VARCHAR
    FROM (
        SELECT *, json_extract(json_instances, '$[*]') AS elements
        FROM {with_json_fields("score_requests", "body", "instances")}
        WHERE endpoint = 'batch'))"""

_INPUT_NAMES = "amount, hour, day_of_week, tx_per_user_last_1h, avg_amount_last_24h"
_INPUTS = f"""(
    SELECT request_id, endpoint, position, document,
        {_cast_json_field("amount", "DOUBLE", "0")},
        {_cast_json_field("hour", "INT", "12")},
        {_cast_json_field("day_of_week", "INT", "0")},
        {_cast_json_field("tx_per_user_last_1h", "INT", "1")},
        {_cast_json_field("avg_amount_last_24h", "DOUBLE", "amount")}
    FROM {with_json_fields(_INSTANCES, "instance", _INPUT_NAMES)})"""

VALIDATED_INSTANCES = f"""(
    SELECT * REPLACE (if(valid, vector, NULL) AS vector) FROM (
        SELECT *, (document IS NOT NULL AND {all_finite("vector")}
            AND (endpoint = 'batch' OR len(json_keys(document)) > 0)) AS valid
        FROM {with_derived_features(_INPUTS)}))"""

REQUEST_FEATURES = f"""
SELECT request_id, position, valid,
    {", ".join(f"if(valid, {name}, NULL) AS {name}" for name in FEATURE_COLUMNS.split(", "))}
FROM {VALIDATED_INSTANCES}
"""

HOURLY_COUNTS = f"SELECT {EVENT_COLUMNS}, tx_per_user_last_1h FROM {LANDED_FEATURES}"

DAILY_AVERAGES = f"SELECT {EVENT_COLUMNS}, avg_amount_last_24h FROM {LANDED_FEATURES}"

EVENT_FEATURES = f"SELECT * EXCLUDE (vector) FROM {LANDED_FEATURES}"

NEW_MESSAGE_FEATURES = f"""
SELECT message_id, user_id, amount, timestamp, tx_per_user_last_1h, avg_amount_last_24h
FROM {with_history_features(f"(FROM fraud_events UNION ALL BY NAME FROM {FRAUD_TOPIC})")}
WHERE message_id IS NOT NULL
"""

HIGH_FREQUENCY_EPISODES = f"""
WITH marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
    FROM {LANDED_FEATURES} WHERE high_frequency = 1
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3600000) OVER (PARTITION BY user_id ORDER BY timestamp)
        AS episode
    FROM marked
)
SELECT user_id, min(timestamp) AS started_ms, max(timestamp) AS ended_ms, count(*) AS n_events,
    sum(amount) AS total_amount, count(*) FILTER (is_fraud) AS n_fraud
FROM numbered GROUP BY user_id, episode
"""

FEATURE_DRIFT = f"""
SELECT *, (mean - trained_mean) / trained_scale AS shift
FROM (
    SELECT event_date, feature, count(*) AS n_events, avg(value) AS mean
    FROM (
        SELECT {EVENT_DATE} AS event_date, unnest({FEATURE_NAMES}) AS feature,
            unnest(vector) AS value
        FROM {LANDED_FEATURES} WHERE {all_finite("vector")})
    GROUP BY event_date, feature)
LEFT JOIN (
    SELECT unnest(features) AS feature, unnest(means) AS trained_mean,
        unnest(scales) AS trained_scale
    FROM model_scalers WHERE run_id = {LATEST_RUN}) USING (feature)
"""

"""Shared DuckDB SQL fragments for the reference queries that tests compare job output against.

The queries favour readability over scalability and share no code or constants with the jobs.
"""

EVENT_COLUMNS = "transaction_id, user_id, amount, timestamp, is_fraud"
PAYMENT_COLUMNS = "id, seq, timestamp, amount, category, user_id, currency, status"
FEATURE_COLUMNS = (
    "amount, hour, day_of_week, tx_per_user_last_1h, avg_amount_last_24h, "
    "amount_to_avg_ratio, is_night, high_frequency"
)
FEATURE_NAMES = f"string_split('{FEATURE_COLUMNS}', ', ')"
FEATURE_VECTOR = f"[{FEATURE_COLUMNS}]::DOUBLE[]"

EVENT_DATE = "epoch_ms(timestamp)::DATE"
EVENT_HOUR = "hour(epoch_ms(timestamp))::INT"
EVENT_WEEKDAY = "dayofweek(epoch_ms(timestamp))::INT"

RULE_SCORE = """(
    CASE WHEN amount > 5000 THEN 0.75 WHEN amount > 2000 THEN 0.45 ELSE 0.15 END)::DOUBLE"""

SERVED_VERSIONS = """(
    SELECT version::INT AS version, run_id, created_at FROM model_versions
    WHERE name = 'fraud-detector')"""
LATEST_RUN = f"(SELECT run_id FROM {SERVED_VERSIONS} ORDER BY version DESC LIMIT 1)"
PREVIOUS_RUN = (
    f"(SELECT run_id FROM {SERVED_VERSIONS} ORDER BY version DESC LIMIT 1 OFFSET 1)"
)


def all_finite(vector: str) -> str:
    """Build a predicate that checks whether all eight vector elements are finite."""
    return f"(len(list_filter({vector}, lambda x: isfinite(x))) = 8)"


def round_to_cents(amount: str) -> str:
    """Cast the amount to a two-place decimal via its shortest string representation."""
    return f"({amount})::VARCHAR::DECIMAL(38, 2)"


def round_to_four_decimals(score: str) -> str:
    """Round to four decimal places using half-even rounding."""
    return f"(round_even(({score}) * 10000, 0) / 10000)"


def round_to_two_decimals(score: str) -> str:
    """Round to two decimal places using half-up rounding in double precision."""
    return f"(floor(100 * {score} + 0.5) / 100)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is zero or either is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


BLENDED_SCORE = round_to_four_decimals(
    "0.7::DOUBLE * probability + 0.3::DOUBLE * isolation"
)


def json_object(text: str) -> str:
    """Return the text if it is a single valid JSON object, otherwise null.

    NaN and trailing commas are rejected explicitly because DuckDB's parser accepts them.
    """
    without_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""CASE WHEN try(json_type({text})) = 'OBJECT'
        AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN {text} END"""


def with_json_fields(
    relation: str, text: str, field_names: str, key: str = "field.key"
) -> str:
    """Add `document` and a `json_<name>` column per field, using a duplicate key's last value."""
    field_exprs = ", ".join(
        f"arg_max(field.value, (field.key = '{name}', field.id)) FILTER ({key} = '{name}')"
        f" AS json_{name}"
        for name in field_names.split(", ")
    )
    return f"""(
        SELECT * FROM (SELECT *, {json_object(text)} AS document FROM {relation}),
        LATERAL (SELECT {field_exprs} FROM json_each(document) AS field))"""


def is_number(value: str) -> str:
    """Build a predicate that checks whether a JSON value is numeric."""
    return f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def decoded_field(name: str) -> str:
    """Cast a payload field to its declared type."""
    value = f"json_{name}"
    text = f"(json_{name} ->> '$')"
    if name == "amount":
        is_valid = f"{is_number(value)} OR {text} IN ('NaN', 'Infinity', '-Infinity')"
        return f"CASE WHEN {is_valid} THEN try_cast({text} AS DOUBLE) END"
    if name in ("seq", "timestamp"):
        return f"CASE WHEN json_type({value}) LIKE '%BIGINT' THEN try_cast({text} AS BIGINT) END"
    if name == "is_fraud":
        return f"CASE WHEN json_type({value}) = 'BOOLEAN' THEN {text} = 'true' END"
    return text


PAYLOAD_TEXT = "try(decode(payload))"


def _decode_topic(topic: str, names: str) -> str:
    fields = ", ".join(f"{decoded_field(name)} AS {name}" for name in names.split(", "))
    return f"(SELECT *, {fields} FROM {with_json_fields(topic, PAYLOAD_TEXT, names)})"


FRAUD_TOPIC = _decode_topic("fraud_messages", EVENT_COLUMNS)
PAYMENT_TOPIC = _decode_topic("payment_messages", PAYMENT_COLUMNS)

REPLIES = f"""(
    SELECT *, CASE WHEN http_status = 200 AND {is_number("json_risk_score")}
        THEN try_cast(json_risk_score ->> '$' AS DOUBLE) END AS risk_score
    FROM {with_json_fields("score_replies", "body", "risk_score")})"""


def with_derived_features(relation: str, tolerance: str = "0") -> str:
    """Add the three derived features and `vector` to a relation with the five base features."""
    return f"""(
        SELECT *, {FEATURE_VECTOR} AS vector FROM (
            SELECT *,
                CASE WHEN isfinite(amount) AND isfinite(avg_amount_last_24h)
                    AND abs(avg_amount_last_24h + 1) > {tolerance}
                    THEN amount / (avg_amount_last_24h + 1) END AS amount_to_avg_ratio,
                (hour BETWEEN 0 AND 5 OR hour = 23)::INT AS is_night,
                (tx_per_user_last_1h > 5)::INT AS high_frequency
            FROM {relation}))"""


def with_history_features(events: str) -> str:
    """Compute all features for events with a finite amount, using each user's full history."""
    missing_keys = "user_id IS NULL OR timestamp IS NULL"
    window = "PARTITION BY user_id ORDER BY timestamp RANGE"
    base_features = f"""(
        SELECT *, {EVENT_HOUR} AS hour, {EVENT_WEEKDAY} AS day_of_week,
            if({missing_keys}, 1, count(*) OVER ({window} 3600000 PRECEDING)) AS tx_per_user_last_1h,
            if({missing_keys}, amount, avg(amount) OVER ({window} 86400000 PRECEDING))
                AS avg_amount_last_24h
        FROM {events} WHERE isfinite(amount))"""
    return with_derived_features(base_features, "1e-9")


TRAINING_ROWS = with_derived_features("training_rows")
USABLE_ROWS = (
    f"(FROM {TRAINING_ROWS} WHERE is_fraud IN (0, 1) AND {all_finite('vector')})"
)
LANDED_FEATURES = with_history_features("fraud_events")


def _average_path_length(n: str) -> str:
    return f"""CASE WHEN {n} <= 2 THEN {n} - 1
        ELSE 2 * (ln({n} - 1) + 0.5772156649) - 2 * ({n} - 1) / {n} END"""


def with_model_scores(relation: str, run_id: str = LATEST_RUN) -> str:
    """Traverse the trees for each `vector` to add `probability`, `path_length` and `isolation`."""
    positions = range(1, 9)
    scaled_exprs = ", ".join(
        f"(vector[{k}] - means[{k}]) / scales[{k}] AS x{k}" for k in positions
    )
    scaled_columns = ", ".join(f"x{k}" for k in positions)
    feature_value = (
        f"CASE feature {' '.join(f'WHEN {k - 1} THEN x{k}' for k in positions)} END"
    )
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (
            SELECT *, row_number() OVER () AS input_no, {run_id} AS scoring_run FROM {relation} AS input
        ), scaled AS MATERIALIZED (
            SELECT input_no, scoring_run, {scaled_exprs}
            FROM inputs JOIN model_scalers ON model_scalers.run_id = scoring_run
            WHERE {all_finite("vector")}
        ), tree_nodes AS MATERIALIZED (
            SELECT tree_id, forest = 'isolation_forest' AS isolates, nodes[1].n_samples AS n_root,
                generate_subscripts(nodes, 1)::INT - 1 AS node_no, unnest(nodes, recursive := true)
            FROM model_trees
        ), walk AS (
            SELECT input_no, {scaled_columns}, tree_id, 0 AS node_no, 0 AS edges
            FROM scaled JOIN model_trees ON run_id = scoring_run
            UNION ALL
            SELECT input_no, {scaled_columns}, tree_id,
                if({feature_value} <= threshold, left_child, right_child), edges + 1
            FROM walk JOIN tree_nodes USING (tree_id, node_no) WHERE feature >= 0
        ), scores AS (
            SELECT input_no, avg(fraud_share) FILTER (NOT isolates) AS probability,
                avg(edges + {_average_path_length("n_samples")}) FILTER (isolates) AS path_length,
                max({_average_path_length("n_root")}) FILTER (isolates) AS typical
            FROM walk JOIN tree_nodes USING (tree_id, node_no)
            WHERE feature = -1 GROUP BY input_no
        )
        SELECT inputs.* EXCLUDE (input_no, scoring_run), probability, path_length,
            pow(2, -path_length / typical) AS isolation
        FROM inputs LEFT JOIN scores USING (input_no))"""


def with_table_scores(relation: str, run_id: str = LATEST_RUN) -> str:
    """Score each `vector` to add `ai_risk_score`, `ml_is_anomaly` and `score_source`."""
    return f"""(
        SELECT * EXCLUDE (vector, probability, path_length, isolation),
            coalesce({round_to_two_decimals(BLENDED_SCORE)}, {RULE_SCORE}) AS ai_risk_score,
            ai_risk_score >= 0.5 AS ml_is_anomaly,
            if(probability IS NULL, 'rule', 'model') AS score_source
        FROM {with_model_scores(relation, run_id)})"""


PLACEHOLDER_AMOUNT = f"try({round_to_cents('amount')}::VARCHAR::DOUBLE)"
PLACEHOLDER_AVERAGE = f"try({round_to_cents('0.8::DOUBLE * amount')}::VARCHAR::DOUBLE)"


def with_placeholder_scores(events: str, run_id: str = LATEST_RUN) -> str:
    """Score events with a finite amount, using placeholders for the user history features."""
    amount = PLACEHOLDER_AMOUNT
    average = PLACEHOLDER_AVERAGE
    features = f"""(
        SELECT *, [{amount}, {EVENT_HOUR}, {EVENT_WEEKDAY}, 1, {average},
            {amount} / nullif({average} + 1, 0), ({EVENT_HOUR} NOT BETWEEN 6 AND 22)::INT, 0]
            AS vector
        FROM {events} WHERE isfinite(amount))"""
    return with_table_scores(features, run_id)


LANDED_SCORES = with_placeholder_scores("fraud_events")

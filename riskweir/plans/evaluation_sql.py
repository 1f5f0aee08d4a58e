"""DuckDB reference queries used to test the jobs in `evaluation`."""

from riskweir.plans.shared_sql import (
    BLENDED_SCORE,
    LANDED_SCORES,
    LATEST_RUN,
    REPLIES,
    RULE_SCORE,
    SERVED_VERSIONS,
    USABLE_ROWS,
    round_to_four_decimals,
    ratio_or_zero,
    with_derived_features,
    with_model_scores,
)

_SCORED_EXAMPLES = with_model_scores(USABLE_ROWS)
_F1 = ratio_or_zero("2 * tp", "2 * tp + fp + fn")
_METRICS = f"""{ratio_or_zero("tp", "tp + fp")} AS precision,
    {ratio_or_zero("tp", "tp + fn")} AS recall, {_F1} AS f1_score"""


def _confusion_counts(flagged: str, positive: str = "is_fraud::BOOLEAN") -> str:
    return f"""count(*) FILTER (({flagged}) AND ({positive})) AS tp,
        count(*) FILTER (({flagged}) AND NOT ({positive})) AS fp,
        count(*) FILTER (NOT ({flagged}) AND ({positive})) AS fn,
        count(*) FILTER (NOT ({flagged}) AND NOT ({positive})) AS tn"""


RULE_CONFUSION = """
SELECT cell.is_fraud, ml_is_anomaly, count(amount) AS n_events,
    coalesce(sum(amount), 0) AS total_amount
FROM (VALUES (false, false), (false, true), (true, false), (true, true))
    AS cell(is_fraud, ml_is_anomaly)
LEFT JOIN fraud_events AS event
    ON event.is_fraud = cell.is_fraud AND (amount > 5000) = ml_is_anomaly AND isfinite(amount)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS MATERIALIZED (
    SELECT class::VARCHAR AS label, tp, {_METRICS}, tp + fn AS support
    FROM (
        SELECT class, {_confusion_counts("(probability > 0.5)::INT = class", "is_fraud = class")}
        FROM range(2) AS classes(class) LEFT JOIN {_SCORED_EXAMPLES} ON true GROUP BY class)
)
FROM (
    SELECT label, precision, recall, f1_score, support FROM classes
    UNION ALL
    SELECT 'accuracy', {ratio_or_zero("sum(tp)", "sum(support)")} AS share, share, share,
        sum(support)::BIGINT
    FROM classes
    UNION ALL
    SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
    FROM classes
    UNION ALL
    SELECT 'weighted avg', {ratio_or_zero("sum(precision * support)", "sum(support)")},
        {ratio_or_zero("sum(recall * support)", "sum(support)")},
        {ratio_or_zero("sum(f1_score * support)", "sum(support)")}, sum(support)::BIGINT
    FROM classes)
WHERE {LATEST_RUN} IS NOT NULL
"""

THRESHOLD_SWEEP = f"""
SELECT *, {_METRICS}
FROM (
    SELECT pct::INT AS threshold_pct, {_confusion_counts("round(ai_risk_score * 100) >= pct")}
    FROM range(101) AS steps(pct) LEFT JOIN {LANDED_SCORES} ON true GROUP BY pct)
"""

# Compute ROC AUC with the rank-sum formula, assigning tied scores their mean rank.
RANKING_QUALITY = f"""
WITH scores AS (
    SELECT is_fraud, unnest(['rule', 'forest', 'isolation', 'blend']) AS scorer,
        unnest([{RULE_SCORE}, {round_to_four_decimals("probability")},
            {round_to_four_decimals("isolation")}, {BLENDED_SCORE}])
            AS score
    FROM {_SCORED_EXAMPLES}
), ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank,
        avg(is_fraud) OVER (PARTITION BY scorer ORDER BY score DESC) AS precision
    FROM scores WINDOW upward AS (PARTITION BY scorer ORDER BY score)
), totals AS (
    SELECT scorer, sum(is_fraud) AS frauds, nullif(frauds * sum(1 - is_fraud), 0) AS pairs,
        (sum(mean_rank * is_fraud) - frauds * (frauds + 1) / 2) / pairs AS roc_auc,
        if(pairs > 0, sum(precision * is_fraud) / frauds, NULL) AS average_precision
    FROM ranked GROUP BY scorer
)
SELECT scorer, roc_auc, average_precision
FROM unnest(['rule', 'forest', 'isolation', 'blend']) AS scorers(scorer)
LEFT JOIN totals USING (scorer)
WHERE scorer = 'rule' OR {LATEST_RUN} IS NOT NULL
"""

_WEIGHTED_SCORE = round_to_four_decimals(
    "pct / 100 * probability + (1 - pct / 100) * isolation"
)

BLEND_WEIGHT_SWEEP = f"""
SELECT *, {_F1} AS f1_score
FROM (
    SELECT pct::INT AS forest_weight_pct, {_confusion_counts(f"{_WEIGHTED_SCORE} >= 0.5")}
    FROM range(0, 101, 10) AS steps(pct) LEFT JOIN {_SCORED_EXAMPLES} ON true GROUP BY pct)
WHERE {LATEST_RUN} IS NOT NULL
"""

SCORE_CALIBRATION = f"""
SELECT least(floor(10 * risk_score), 9)::INT AS band, count(*) AS n_transactions,
    count(*) FILTER (is_fraud) AS n_fraud, avg(risk_score) AS mean_risk_score,
    n_fraud / n_transactions AS fraud_rate
FROM (
    SELECT DISTINCT ON (transaction_id) transaction_id, risk_score FROM {REPLIES}
    WHERE risk_score BETWEEN 0 AND 1 ORDER BY called_at DESC, call_id DESC)
JOIN (SELECT transaction_id, max(is_fraud) AS is_fraud FROM fraud_events GROUP BY transaction_id)
    USING (transaction_id)
WHERE is_fraud IS NOT NULL GROUP BY band
"""

_EXAMPLES_PER_RUN = f"""(
    SELECT *, unnest((SELECT list(DISTINCT run_id) FROM {SERVED_VERSIONS})) AS run
    FROM {USABLE_ROWS})"""

VERSION_LEADERBOARD = f"""
SELECT *, {_F1} AS f1_score, rank() OVER (ORDER BY f1_score DESC)::INT AS place
FROM (
    SELECT version, run_id, {_confusion_counts(f"{BLENDED_SCORE} >= 0.5")}
    FROM {SERVED_VERSIONS} LEFT JOIN {with_model_scores(_EXAMPLES_PER_RUN, "run")} ON run = run_id
    GROUP BY version, run_id)
"""

_INPUTS = [
    "amount",
    "hour",
    "day_of_week",
    "tx_per_user_last_1h",
    "avg_amount_last_24h",
]

_WITH_ONE_INPUT_SWAPPED = f"""(
    WITH numbered AS (
        SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS i, count(*) OVER () AS n
        FROM {USABLE_ROWS}
    )
    SELECT own.row_id, own.is_fraud, model_input,
        {", ".join(f"if(model_input = '{name}', other.{name}, own.{name}) AS {name}" for name in _INPUTS)}
    FROM (SELECT *, unnest({["none", *_INPUTS]}) AS model_input FROM numbered) AS own
    JOIN numbered AS other ON other.i = (own.i + own.n // 2) % own.n)"""

INPUT_IMPORTANCE = f"""
WITH flags AS (
    SELECT model_input, is_fraud, coalesce({BLENDED_SCORE} >= 0.5, false) AS flagged,
        bool_or(flagged AND model_input = 'none') OVER (PARTITION BY row_id) AS unchanged
    FROM {with_model_scores(with_derived_features(_WITH_ONE_INPUT_SWAPPED))}
    WHERE {LATEST_RUN} IS NOT NULL
), counts AS (
    SELECT model_input, {_confusion_counts("flagged")}, count(*) FILTER (flagged <> unchanged) AS n_changed
    FROM flags GROUP BY model_input
)
SELECT model_input, tp, fp, fn, n_changed, {_F1} AS f1_score,
    max(f1_score) FILTER (model_input = 'none') OVER () - f1_score AS f1_drop
FROM counts
"""

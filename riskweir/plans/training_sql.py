"""DuckDB reference queries for testing the deterministic jobs in `training`."""

from riskweir.plans.shared_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    LANDED_FEATURES,
    USABLE_ROWS,
    all_finite,
)

COMBINED_TRAINING_SET = f"""
SELECT 'training_rows' AS origin, row_id::VARCHAR AS source_id, {FEATURE_COLUMNS}, is_fraud
FROM {USABLE_ROWS}
UNION ALL
SELECT 'fraud_events', transaction_id, {FEATURE_COLUMNS}, is_fraud::INT
FROM {LANDED_FEATURES} WHERE is_fraud IS NOT NULL AND {all_finite("vector")}
"""

CLASS_WEIGHTS = f"""
SELECT is_fraud, n_rows, n_rows / sum(n_rows) OVER () AS share, train_size, test_size,
    sum(train_size) OVER () / (2 * train_size) AS weight
FROM (
    SELECT is_fraud, count(*) AS n_rows, round(n_rows / 5)::BIGINT AS test_size,
        n_rows - test_size AS train_size
    FROM {USABLE_ROWS} GROUP BY is_fraud)
"""

SCALER_STATISTICS = f"""
SELECT {FEATURE_NAMES}[position + 1] AS feature, position::INT AS position, count(value) AS n_rows,
    avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM range(8) AS features(position)
LEFT JOIN (SELECT unnest(range(8)) AS position, unnest(vector) AS value FROM {USABLE_ROWS})
    USING (position)
GROUP BY position
"""


def _gini(n_normal: str, n_fraud: str) -> str:
    normal_weight = f"({n_normal}) / (SELECT count(*) FROM level_0 WHERE is_fraud = 0)"
    fraud_weight = f"({n_fraud}) / (SELECT count(*) FROM level_0 WHERE is_fraud = 1)"
    return f"({normal_weight}) * ({fraud_weight}) / ({normal_weight} + {fraud_weight})"


def _split_level(level: int) -> str:
    return f"""splits_{level} AS MATERIALIZED (
        SELECT DISTINCT ON (node_no) node_no, position, value FROM (
            SELECT *, {_gini("n0", "n1")} + {_gini("all0 - n0", "all1 - n1")} AS impurity
            FROM (
                SELECT node_no, position, value,
                    sum(1 - is_fraud) OVER up_to AS n0, sum(is_fraud) OVER up_to AS n1,
                    sum(1 - is_fraud) OVER node AS all0, sum(is_fraud) OVER node AS all1
                FROM (SELECT *, unnest(range(1, 9)) AS position, unnest(vector) AS value
                    FROM level_{level})
                WINDOW node AS (PARTITION BY node_no, position),
                    up_to AS (PARTITION BY node_no, position ORDER BY value))
            WHERE all0 > 0 AND all1 > 0 AND n0 + n1 < all0 + all1
            QUALIFY impurity <= min(impurity) OVER (PARTITION BY node_no) + 1e-12)
        ORDER BY node_no, position, value
    ), level_{level + 1} AS MATERIALIZED (
        SELECT 2 * node_no + (vector[position] > value)::INT AS node_no, vector, is_fraud
        FROM level_{level} JOIN splits_{level} USING (node_no))"""


SHALLOW_TREE = f"""
WITH level_0 AS MATERIALIZED (SELECT 1 AS node_no, vector, is_fraud FROM {USABLE_ROWS}),
{", ".join(map(_split_level, range(3)))}
SELECT node_no, {FEATURE_NAMES}[position] AS feature, value AS threshold, n_rows, n_fraud
FROM (
    SELECT node_no, count(is_fraud) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud
    FROM (FROM level_0 UNION ALL FROM level_1 UNION ALL FROM level_2 UNION ALL FROM level_3
        UNION ALL SELECT 1, NULL, NULL)
    GROUP BY node_no)
LEFT JOIN (FROM splits_0 UNION ALL FROM splits_1 UNION ALL FROM splits_2) USING (node_no)
"""

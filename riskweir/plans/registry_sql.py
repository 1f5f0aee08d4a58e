"""DuckDB reference queries used to test the jobs in `registry`."""

from riskweir.plans.shared_sql import SERVED_VERSIONS

_SAVED_MODELS = """(
    SELECT run_id, count(*) FILTER (forest = 'random_forest') AS rf_trees,
        count(*) FILTER (forest = 'isolation_forest') AS iso_trees, sum(len(nodes)) AS n_nodes,
        rf_trees > 0 AND iso_trees > 0 AND run_id IN (SELECT run_id FROM model_scalers) AS loadable
    FROM model_trees GROUP BY run_id)"""

LATEST_VERSIONS = f"""
SELECT name, version::INT AS version, run_id, count(*) OVER (PARTITION BY name) AS n_versions,
    coalesce(rf_trees, 0) AS rf_trees, coalesce(iso_trees, 0) AS iso_trees,
    coalesce(n_nodes, 0)::BIGINT AS n_nodes, loadable IS TRUE AS loadable
FROM model_versions LEFT JOIN {_SAVED_MODELS} USING (run_id)
QUALIFY version::INT = max(version::INT) OVER (PARTITION BY name)
"""

EXTENDED_REGISTRY = f"""
SELECT name, version::INT AS version, run_id, false AS is_new FROM model_versions
UNION ALL
SELECT 'fraud-detector',
    ((SELECT coalesce(max(version), 0) FROM {SERVED_VERSIONS})
        + row_number() OVER (ORDER BY max(logged_at), run_id))::INT,
    run_id, true
FROM model_runs
WHERE run_id IN (SELECT run_id FROM {_SAVED_MODELS} WHERE loadable)
    AND run_id NOT IN (SELECT run_id FROM model_versions)
GROUP BY run_id HAVING bool_or(kind = 'metric' AND key = 'f1_score')
"""

RUN_SUMMARIES = rf"""
WITH latest AS (
    SELECT DISTINCT ON (run_id, kind, key) run_id, kind || ' ' || key AS entry, value,
        try_cast(regexp_extract(value, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS whole,
        try_cast(regexp_extract(value, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS parsed,
        if(isfinite(parsed), parsed, NULL) AS number
    FROM model_runs ORDER BY logged_at DESC, value DESC
)
SELECT run_id,
    (SELECT max(version) FROM {SERVED_VERSIONS} AS served WHERE served.run_id = latest.run_id)
        AS version,
    max(whole) FILTER (entry = 'param rf_n_estimators') AS rf_n_estimators,
    max(whole) FILTER (entry = 'param rf_max_depth') AS rf_max_depth,
    max(whole) FILTER (entry = 'param iso_n_estimators') AS iso_n_estimators,
    max(number) FILTER (entry = 'param iso_contamination') AS iso_contamination,
    max(whole) FILTER (entry = 'param n_features') AS n_features,
    max(value) FILTER (entry = 'param features') AS features,
    max(number) FILTER (entry = 'metric f1_score') AS f1_score,
    max(number) FILTER (entry = 'metric train_size') AS train_size,
    max(number) FILTER (entry = 'metric test_size') AS test_size,
    max(number) FILTER (entry = 'metric fraud_ratio') AS fraud_ratio
FROM latest GROUP BY run_id
"""

"""Small input tables covering many edge cases.

All ids, amounts, models and malformed payloads here are synthetic test data.
"""

import json
import math
import random

from riskweir import schemas
from tests.support import DAY_MS, HOUR_MS, MONDAY_MS, millis_to_datetime, message

NAN, INF = math.nan, math.inf

# Pairs that differ only in case, whitespace or Unicode normalization form.
USER_IDS = ("ann", "Ann", "ann ", "", "café", "café", "\U0001f600", "～", None)
AMOUNTS = (
    *(0.0, -0.001, 0.005, 0.285, 1.005, -1.005, -1.0, -1.25, 12.5),
    *(2000.0, 2000.01, 5000.0, 5000.01, 1e15, NAN, INF, -INF, None),
)
EDGE_CASE_TIMESTAMPS = (
    0,
    MONDAY_MS // 1000,
    MONDAY_MS - 1,
    MONDAY_MS + 365 * DAY_MS,
    None,
)

# Payloads for either topic that are deliberately truncated, wrongly typed or otherwise malformed.
MALFORMED_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "5",
    "plain text",
    '{"amount": 5',
    '[{"amount": 5}]',
    '{"amount": 5} trailing',
    '{"amount": 5}{"amount": 6}',
    '{"amount": 5},{"amount": 6}',
    '{"amount": 5},null]}',
    '{"amount": 5,}',
    "{'amount': 5}",
    "{amount: 5}",
    '{"amount": 05}',
    '{"amount": NaN}',
    '{"user_id": "line\nbreak", "amount": 5}',
    b'{"user_id": "\xff", "amount": 5}',
    '{"amount": 5}'.encode("utf-16"),
    "{}",
    '{"amount": null, "seq": null}',
    '{"AMOUNT": 5, "Id": "x"}',
    '{"amount":"NaN","AMOUNT":5}',
    '{"amount": "2.5", "AMOUNT": 5}',
    '{"TRANSACTION_ID": "shouted", "AMOUNT": 6000, "TIMESTAMP": 5}',
    '{"amount": "1.5", "seq": "7"}',
    '{"amount": "", "seq": "", "timestamp": ""}',
    '{"amount": "+Infinity"}',
    '{"amount": "nan"}',
    '{"amount": true, "seq": true}',
    '{"amount": 1e999}',
    '{"amount": " NaN", "user_id": ": null"}',
    '{"a:": ":", "user_id" : " x: ", "id": {"k:": " v", "l": [" w:", " y"]}, "amount": 3}',
    '{"amount": [5]}',
    '{"amount": {"value": 5}}',
    '{"amount": {"value": 5, "value": 6}, "user_id": "nested twice"}',
    '{"amount": 1, "amount": 6000}',
    '{"amount": "abc", "amount": 7}',
    '{"amount": 7, "amount": "abc"}',
    '{"amount": 7, "amount": null}',
    '{"\\u0061mount": 8, "extr\\u0061": null, "extra": 1, "": 2}',
    '{"device": {"amount": 9000, "seq": 90}, "amount": 9, "fault": "x", "items": []}',
    ' \t{ "amount" :\n1e3 , "user_id" : "a\\"b\\\\c\\u00e9" }\r\n',
    '{"amount": 10, "timestamp": 1.5, "seq": 2.0, "is_fraud": "true"}',
    '{"amount": 11, "timestamp": 1e3, "seq": 9223372036854775808, "is_fraud": 1}',
    '{"amount": 12, "transaction_id": 12, "id": 1.5, "user_id": true}',
    '{"amount": 13, "transaction_id": [1, "a"], "id": [], "user_id": {"a": {"b" : null}}}',
)

INSTANCES = (
    '{"amount": 8500, "hour": 3, "tx_per_user_last_1h": 9, "avg_amount_last_24h": 150}',
    '{"amount": 100}',
    '{"amount": " 1.5e3 ", "hour": " 7 ", "day_of_week": "+2"}',
    '{"amount": true, "hour": false}',
    '{"hour": 3.7, "day_of_week": -2.9, "tx_per_user_last_1h": 6e0}',
    '{"hour": 2147483647, "day_of_week": -2147483648}',
    '{"amount": "abc", "amount": 4}',
    '{"AMOUNT": 5, "note": "{not an object}"}',
    "{}",
    "{ }",
    '{"hour": 2147483648}',
    '{"hour": "3.5"}',
    '{"amount": null}',
    '{"amount": "NaN"}',
    '{"amount": "1d"}',
    '{"amount": ""}',
    '{"amount": [1]}',
    '{"amount": -1}',
    '{"amount": 5, "avg_amount_last_24h": -1}',
    '"{\\"amount\\": 5}"',
    '[{"amount": 5}]',
    "null",
    "7",
)
EMPTY_BATCHES = (None, "", "{}", "[{}]", '{"instances": []}', '{"instances": [{}')
RESPONSE_BODIES = (
    *(
        json.dumps({"risk_score": score})
        for score in (0, 0.285, 0.4949, 0.495, 0.4999, 0.5, 1, 1.5, -0.2)
    ),
    '{"risk_score": "0.9"}',
    '{"risk_score": null}',
    '{"risk_score": true}',
    '{"risk_score": [0.9]}',
    '{"risk_score": 0.9',
    '{"result": {"risk_score": 0.9}}',
    "<html>busy</html>",
    "",
    None,
)


def _generate_events(seed: int, count: int) -> list[dict]:
    """Generate rows with the fields of both feeds.

    One hot user has a third of the rows, and timestamps include ties and boundary values.
    """
    rng = random.Random(seed)

    def maybe_edge_case(default, edge_cases):
        return default if rng.random() < 0.7 else rng.choice(edge_cases)

    rows = []
    for i in range(count):
        is_fraud = rng.random() < 0.3
        amount = round(rng.lognormvariate(7.5 if is_fraud else 3.5, 1), 2)
        timestamp_ms = (
            MONDAY_MS
            + rng.choice((0, 1, 2, 14, 24, 25)) * HOUR_MS
            + rng.choice((0, 1, 600_000))
        )
        row_id = maybe_edge_case(f"t{seed}-{i}", (None, "", "t1-1", "T1-1", "t1-2"))
        rows.append(
            {
                "transaction_id": row_id,
                "id": row_id,
                "user_id": "busy" if i % 3 == 0 else rng.choice(USER_IDS),
                "amount": maybe_edge_case(amount, AMOUNTS),
                "timestamp": maybe_edge_case(timestamp_ms, EDGE_CASE_TIMESTAMPS),
                "is_fraud": maybe_edge_case(is_fraud, (None, is_fraud)),
                "seq": maybe_edge_case(i, (None, 0, -70, 2**45)),
                "category": maybe_edge_case("food", ("Food", "tech", None)),
                "currency": maybe_edge_case("USD", ("usd", None)),
                "status": maybe_edge_case("completed", ("failed", "failed ", None)),
            }
        )
    return [*rows, *rows[:9], dict.fromkeys(rows[0]), dict.fromkeys(rows[0])]


def _make_event_rows(schema) -> list[tuple]:
    return [
        tuple(row[name] for name in schema.names) for row in _generate_events(1, 240)
    ]


def _topic(schema) -> list[tuple]:
    def encode_non_finite(value):
        return (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    rows = [*_generate_events(2, 150), *_generate_events(1, 10)]
    payloads = [
        *({name: encode_non_finite(row[name]) for name in schema.names} for row in rows)
    ]
    payloads += MALFORMED_PAYLOADS
    rng = random.Random(3)
    ids = rng.sample(range(2 * len(payloads)), len(payloads))
    arrival_offsets = (0, HOUR_MS, DAY_MS, DAY_MS + 0.5, DAY_MS + 1, 2 * DAY_MS)
    return [
        message(*pair, MONDAY_MS + rng.choice(arrival_offsets))
        for pair in zip(ids, payloads)
    ]


def training_rows(count: int = 400) -> list[tuple]:
    """Build rows with overlapping classes, followed by invalid rows and duplicates with new ids."""
    rng = random.Random(4)
    rows = []
    for _ in range(count):
        label = int(rng.random() < 0.2)
        amount = round(rng.lognormvariate(3.5 + 3 * label, 1), 2)
        hourly_count = rng.randint(1, 5 + 5 * label)
        avg_amount = round(rng.lognormvariate(3.5, 0.7), 2)
        rows.append(
            (
                amount,
                rng.randrange(25),
                rng.randrange(7),
                hourly_count,
                avg_amount,
                label,
            )
        )
    rows += [(amount, 3, 1, 2, 10.0, 0) for amount in (NAN, INF, None, -5.0)]
    rows += [(5.0, 3, 1, 2, avg_amount, 1) for avg_amount in (NAN, -INF, None, -1.0)]
    rows += [
        (5.0, None, 1, 2, 9.0, 0),
        (5.0, 3, None, None, 9.0, 0),
        (5.0, 3, 1, 2, 9.0, None),
    ]
    return [(7 * i - 70, *row) for i, row in enumerate([*rows, *rows[:5]])]


def _make_requests() -> list[tuple]:
    single_bodies = [*INSTANCES, None, "", '{"amount": 5', '{"amount": 5} x']
    batch_bodies = [
        f'{{"instances": [{", ".join(INSTANCES)}]}}',
        '{"instances": [{}, {}]}',
    ]
    batch_bodies += [*EMPTY_BATCHES, '{"instances": null}', '{"instances": "x"}']
    batch_bodies += ['{"instances":5,"instances":[{"amount":1}]}']
    batch_bodies += ['{"instances":[{}],"instances":"[{}]"}']
    requests = [
        *(("single", body) for body in single_bodies),
        *(("batch", body) for body in batch_bodies),
    ]
    return [
        (i, endpoint, millis_to_datetime(MONDAY_MS), body)
        for i, (endpoint, body) in enumerate(requests)
    ]


def _make_responses() -> list[tuple]:
    rng = random.Random(5)
    responses = [
        (status, body) for status in (200, 200, 500, None) for body in RESPONSE_BODIES
    ]
    return [
        (
            i,
            row["id"],
            row["amount"],
            millis_to_datetime(MONDAY_MS + i % 3 * HOUR_MS),
            rng.randrange(50),
            *response,
        )
        for i, (row, response) in enumerate(zip(_generate_events(1, 240), responses))
    ]


def make_random_tree(
    rng: random.Random, forest_kind: str, max_depth: int
) -> list[tuple]:
    """Build a tree with random split thresholds, so some leaves may be unreachable."""
    nodes, pending = [], [(0, 2**max_depth + 9)]
    while len(nodes) < len(pending):
        depth, n_samples = pending[len(nodes)]
        if depth == max_depth or n_samples == 1 or rng.random() < 0.1:
            fraud_share = rng.random() if forest_kind == "random_forest" else None
            nodes.append((-1, None, -1, -1, n_samples, fraud_share))
        else:
            threshold = rng.choice((0.0, 1.0, rng.uniform(-1, 2)))
            nodes.append(
                (
                    rng.randrange(8),
                    threshold,
                    len(pending),
                    len(pending) + 1,
                    n_samples,
                    None,
                )
            )
            n_left = rng.choice((1, n_samples // 2, n_samples // 2, n_samples // 2))
            pending += [(depth + 1, n_left), (depth + 1, n_samples - n_left)]
    return nodes


def _registry() -> dict[str, list[tuple]]:
    rng = random.Random(6)
    complete_runs = (
        "old",
        "previous",
        "newest",
        "other",
        "unregistered b",
        "unregistered a",
    )
    kinds = ("random_forest", "isolation_forest")
    forests = [
        *((run, kind) for run in complete_runs for kind in kinds),
        ("half saved", kinds[0]),
    ]
    trees = [
        (run, kind, make_random_tree(rng, kind, 5))
        for run, kind in forests
        for _ in range(3)
    ]
    means = (50.0, 12.0, 3.0, 1.0, 40.0, 1.0, 0.0, 0.0)
    scales = (900.0, 6.0, 2.0, 3.0, 700.0)
    scaler = (schemas.FEATURES, means, (*scales, 1.0, 1.0, 1.0))
    run_log = [
        (run, "metric", "f1_score", "0.5", 0) for run in (*complete_runs, "half saved")
    ]
    run_log += [
        ("newest", "metric", "f1_score", "0.25", 1),
        ("newest", "metric", "f1_score", "0.125", 1),
        ("newest", "metric", "fraud_ratio", "NaN", 0),
        ("newest", "metric", "rf_max_depth", "3", 0),
        ("newest", "param", "rf_n_estimators", "3.5", 0),
        ("newest", "param", "n_features", "8", 0),
        ("stopped early", "param", "features", "amount,hour", 0),
    ]
    return {
        "model_trees": [(i, *tree) for i, tree in enumerate(trees)],
        "model_scalers": [(run, *scaler) for run in (*complete_runs, "half saved")],
        "model_runs": [
            (*entry, millis_to_datetime(MONDAY_MS + offset_ms))
            for *entry, offset_ms in run_log * 2
        ],
        "model_versions": [
            ("fraud-detector", "2", "old", millis_to_datetime(MONDAY_MS + HOUR_MS)),
            ("fraud-detector", "3", "old", millis_to_datetime(MONDAY_MS + DAY_MS)),
            (
                "fraud-detector",
                "9",
                "previous",
                millis_to_datetime(MONDAY_MS + 2 * DAY_MS),
            ),
            (
                "fraud-detector",
                "10",
                "newest",
                millis_to_datetime(MONDAY_MS + DAY_MS + 1),
            ),
            ("Fraud-Detector", "50", "other", millis_to_datetime(0)),
        ],
    }


REGISTRY = _registry()
INPUT_TABLES = {
    "fraud_events": _make_event_rows(schemas.FRAUD_EVENT),
    "payments": _make_event_rows(schemas.PAYMENT),
    "fraud_messages": _topic(schemas.FRAUD_EVENT),
    "payment_messages": _topic(schemas.PAYMENT),
    "training_rows": training_rows(),
    "score_requests": _make_requests(),
    "score_replies": _make_responses(),
}

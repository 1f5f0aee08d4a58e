"""Tests for trailing totals against a brute-force reference, covering each execution path."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from riskweir import schemas
from riskweir.kernels.range_sums import trailing_window_sums
from riskweir.operators import arrival_order, skew, trailing
from riskweir.operators.frames import create_local_df
from riskweir.session import session_settings
from tests.brute_force import trailing_totals
from tests.support import (
    DAY_MS,
    HOUR_MS,
    MONDAY_MS,
    assert_same_rows,
    millis_to_datetime,
    collect_tuples,
)

_ARRIVAL_SCHEMA = schemas.struct(
    schemas.USER_HISTORY, arrived_at=schemas.TIMESTAMP, message_id=schemas.LONG
)


def generate_history(n_rows: int, seed: int) -> list[tuple]:
    """Generate rows with tied timestamps, window-boundary timestamps and rare outlier amounts."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(
                ("busy", "busy", "busy", "Busy", "", f"user {rng.randrange(30)}")
            ),
            1e18 if rng.random() < 0.004 else round(rng.uniform(-5, 100), 2),
            MONDAY_MS
            + rng.randrange(75) * HOUR_MS
            + rng.choice((-1, 0, 0, 1, HOUR_MS // 2)),
        )
        for _ in range(n_rows)
    ]


def compute_user_trailing_totals(rows, user_id, timestamp):
    return trailing_totals(
        timestamp, [(ts, amount) for uid, amount, ts, *_ in rows if uid == user_id]
    )


@pytest.mark.parametrize(
    "busy_above, broadcast_keys",
    [(1000, 100), (10, 100), (0, 0)],
    ids=["no busy user", "some busy users", "too many to broadcast"],
)
def test_batch_totals(spark, monkeypatch, busy_above, broadcast_keys):
    monkeypatch.setattr(trailing, "BUSY_ROWS_PER_DAY", busy_above)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    complete_rows = [
        *generate_history(600, 1),
        *[("busy", 1.0, MONDAY_MS)] * 300,
        ("busy", 2.0, 0),
    ]
    rows_with_nulls = [
        (None, 3.0, MONDAY_MS),
        (None, 4.0, MONDAY_MS),
        ("busy", 5.0, None),
    ]

    expected = [
        (*row, *compute_user_trailing_totals(complete_rows, row[0], row[2]))
        for row in complete_rows
    ]
    expected += [(*row, 1, 1, row[1]) for row in rows_with_nulls]
    df = create_local_df(spark, complete_rows + rows_with_nulls, schemas.USER_HISTORY)
    assert_same_rows(trailing.with_trailing_totals(df), expected)


@pytest.mark.parametrize("rows_per_chunk", [1000, 30], ids=["by user", "by chunk"])
@pytest.mark.parametrize("n_history", [0, 200])
def test_totals_in_arrival_order(spark, monkeypatch, rows_per_chunk, n_history):
    monkeypatch.setattr(arrival_order, "ROWS_PER_CHUNK", rows_per_chunk)
    history = generate_history(n_history, 2)
    arrivals = [
        (*row, millis_to_datetime(i // 70), i)
        for i, row in enumerate(generate_history(500, 3))
    ]
    expected = [
        (
            i,
            *compute_user_trailing_totals(
                2 * history + arrivals[: i + 1], user_id, timestamp
            ),
        )
        for user_id, _, timestamp, _, i in arrivals
    ]

    messages_df = create_local_df(spark, arrivals[::-1], _ARRIVAL_SCHEMA)
    doubled_history = [
        (user_id, 2 * amount, timestamp, 2) for user_id, amount, timestamp in history
    ]
    history_df = (
        create_local_df(spark, doubled_history, schemas.USER_HOUR) if history else None
    )
    with (
        session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}),
        arrival_order.totals_in_arrival_order(messages_df, history_df) as totals_df,
    ):
        assert_same_rows(
            totals_df.select("message_id", *trailing.TOTAL_COLUMNS), expected
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 12), st.integers(-9, 9)), min_size=1
    )
)
def test_trailing_window_sums_match_brute_force(rows):
    user_ids, timestamps, amounts = np.array(rows).T
    widths = (0, 2, 20)
    counts, totals = trailing_window_sums(
        user_ids, timestamps, abs(amounts), amounts.astype(float), widths
    )
    for width, count, total in zip(widths, counts, totals):
        time_diffs = timestamps[:, None] - timestamps
        window_mask = np.tril(
            (user_ids[:, None] == user_ids) & (time_diffs >= 0) & (time_diffs <= width)
        )
        assert count.tolist() == (window_mask @ abs(amounts)).tolist()
        assert total.tolist() == (window_mask @ amounts).tolist()


def test_only_hot_key_is_routed_to_heavy_path(spark):
    skewed_df = spark.range(90_000).select(expr("if(id % 3 = 0, -1, id % 500) AS key"))

    def tag_route(name):
        return lambda df: df.withColumn("route", lit(name))

    routed_df = skew.route_by_key_skew(
        skewed_df, "key", 2000, light=tag_route("light"), heavy=tag_route("heavy")
    )
    route_counts_df = routed_df.groupBy("route").agg(
        F.count("*"), count_distinct("key")
    )
    assert_same_rows(route_counts_df, [("heavy", 30_000, 1), ("light", 60_000, 500)])


@pytest.mark.parametrize("broadcast_keys, strangers", [(100, []), (2, [4.0])])
def test_history_pruning_preserves_required_rows(
    spark, monkeypatch, broadcast_keys, strangers
):
    monkeypatch.setattr(trailing, "MAX_BROADCAST_KEYS", broadcast_keys)
    events = [
        ("ann", 0.0, MONDAY_MS),
        ("bob", 0.0, MONDAY_MS),
        ("ann", 0.0, MONDAY_MS - 9 * DAY_MS),
    ]
    required_rows = [
        ("ann", 1.0, MONDAY_MS - DAY_MS),
        ("bob", 2.0, MONDAY_MS),
        ("ann", 3.0, MONDAY_MS - 10 * DAY_MS),
    ]
    unrelated_rows = [
        ("cat", 4.0, MONDAY_MS),
        ("bob", 5.0, MONDAY_MS - 9 * DAY_MS),
        ("ann", 6.0, MONDAY_MS - 2 * DAY_MS),
    ]
    input_dfs = (
        create_local_df(spark, rows, schemas.USER_HISTORY)
        for rows in (required_rows + unrelated_rows, events)
    )
    retained_amounts = sorted(
        amount for _, amount, _ in collect_tuples(trailing.history_near(*input_dfs))
    )
    assert retained_amounts == [1.0, 2.0, 3.0, *strangers]

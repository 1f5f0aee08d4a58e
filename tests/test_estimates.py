"""Check that approximate reports stay within their stated error bounds."""

from collections import defaultdict
from datetime import timedelta

import pytest

from riskweir.plans import reports, scoring
from riskweir.plans.shared_sql import FRAUD_TOPIC
from tests.support import DAY_MS, column, millis_to_datetime, run_sql, collect_tuples


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir, sql) -> dict:
    groups = defaultdict(list)
    for key, value in collect_tuples(run_sql(data_dir, sql)):
        groups[key].append(value)
    return groups


def assert_is_quantile(estimate, quantile, values):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.001) * len(values) - 1
    )


def test_amount_quantiles(spark, data_dir):
    amounts = query_grouped_values(
        data_dir, "SELECT is_fraud, amount FROM fraud_events WHERE isfinite(amount)"
    )
    rows = collect_tuples(reports.approx_amount_quantiles(spark, data_dir))
    assert len(rows) == 6 * len(amounts)
    for label, percentile, n_events, amount in rows:
        values = amounts[{"fraud": True, "normal": False, "unknown": None}[label]]
        assert n_events == len(values)
        assert_is_quantile(amount, percentile / 100, values)


def test_arrival_delays(spark, data_dir):
    arrived_ms = "epoch_us(arrived_at) // 1000"
    delays = query_grouped_values(
        data_dir,
        f"""SELECT epoch_ms({arrived_ms})::DATE, {arrived_ms} - timestamp
        FROM {FRAUD_TOPIC} WHERE timestamp IS NOT NULL""",
    )
    rows = collect_tuples(reports.approx_arrival_delay(spark, data_dir))
    assert len(rows) == len(delays)
    for date, n_messages, n_late, p50, p99 in rows:
        assert (n_messages, n_late) == (
            len(delays[date]),
            sum(d > DAY_MS for d in delays[date]),
        )
        assert_is_quantile(p50, 0.5, delays[date])
        assert_is_quantile(p99, 0.99, delays[date])


def test_daily_users(spark, data_dir):
    activity_sql = """SELECT timestamp, user_id
        FROM (FROM fraud_events UNION ALL BY NAME FROM payments)
        WHERE timestamp IS NOT NULL AND user_id IS NOT NULL"""
    users_by_date = defaultdict(list)
    for timestamp_ms, user in collect_tuples(run_sql(data_dir, activity_sql)):
        users_by_date[millis_to_datetime(timestamp_ms).date()].append(user)
    rows = collect_tuples(reports.approx_daily_users(spark, data_dir))
    assert len(rows) == len(users_by_date)
    for date, n_rows, users_1d, users_7d in rows:
        weekly_users = {
            user for lag in range(7) for user in users_by_date[date - timedelta(lag)]
        }
        assert n_rows == len(users_by_date[date])
        assert users_1d == pytest.approx(len(set(users_by_date[date])), rel=0.05, abs=3)
        assert users_7d == pytest.approx(len(weekly_users), rel=0.05, abs=3)


def test_contamination_cutoff(spark, data_dir):
    scores = column(
        scoring.isolation_score(spark, data_dir).dropna(), "isolation_anomaly_score"
    )
    [(_, n_rows, cutoff, n_outliers)] = collect_tuples(
        scoring.contamination_cutoff(spark, data_dir)
    )
    assert (n_rows, n_outliers) == (
        len(scores),
        sum(score > cutoff for score in scores),
    )
    assert_is_quantile(cutoff, 0.95, scores)


def test_contamination_cutoff_is_empty_without_model_or_rows(
    spark, no_model_dir, no_rows_dir
):
    assert scoring.contamination_cutoff(spark, no_model_dir).isEmpty()
    assert scoring.contamination_cutoff(spark, no_rows_dir).isEmpty()

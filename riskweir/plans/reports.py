"""Ad hoc SQL and predefined reports over the scored table and the fraud and payment feeds."""

from pyspark.sql import DataFrame, SparkSession

from riskweir import schemas
from riskweir.operators import replies, reports
from riskweir.operators.decoding import decode
from riskweir.operators.frames import union_all
from riskweir.operators.scoring import register_sql_score
from riskweir.plans.common import (
    backfill_scored_table,
    score_landed_events,
    load_latest_model,
    read_for_parsing,
)
from riskweir.sources.inputs import read_input
from riskweir.sources.warehouse import Warehouse

TOP_ANOMALIES_STATEMENT = """
SELECT transaction_id, amount, ai_risk_score, ml_is_anomaly
FROM {scored_table}
WHERE ml_is_anomaly = true
ORDER BY ai_risk_score DESC, transaction_id NULLS LAST, amount
LIMIT 10
"""

FAILURES_BY_RISK_STATEMENT = """
WITH risk AS (
    SELECT user_id, floor(max(ai_risk_score) * 10) / 10 AS peak_risk
    FROM scored_events GROUP BY user_id
), spending AS (
    SELECT user_id, count(*) AS n_payments, count_if(status = 'failed') AS n_failed
    FROM payments GROUP BY user_id
)
SELECT peak_risk, count(*) AS n_users, sum(n_payments) AS n_payments, sum(n_failed) AS n_failed,
    sum(n_failed) / sum(n_payments) AS failure_rate
FROM risk JOIN spending USING (user_id)
GROUP BY peak_risk
"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the scored table for the ten flagged transactions with the highest risk scores.

    Ties are broken by ascending transaction ID, then amount, so the result is deterministic.
    """
    scored_table = backfill_scored_table(
        Warehouse.scratch(spark), data_dir, load_latest_model(spark, data_dir)
    )
    return spark.sql(TOP_ANOMALIES_STATEMENT.format(scored_table=scored_table.name))


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = FAILURES_BY_RISK_STATEMENT
) -> DataFrame:
    """Run SQL against `scored_events` and `payments`, with the `risk_score` function registered.

    The default statement reports payment failure rates by users' peak risk score.
    """
    model = load_latest_model(spark, data_dir)
    scored_table = backfill_scored_table(Warehouse.scratch(spark), data_dir, model)
    scored_table.read().createOrReplaceTempView("scored_events")
    read_input(spark, data_dir, "payments").createOrReplaceTempView("payments")
    register_sql_score(spark, model)
    return spark.sql(statement)


def daily_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily event volume, flagged count and amount, mean risk score and detected fraud.

    Dates are in UTC. Events without a timestamp are grouped under a null date.
    """
    return reports.daily_summary(score_landed_events(spark, data_dir))


def riskiest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten users by flagged events, with same-day failed payment counts."""
    payments = read_input(spark, data_dir, "payments")
    return reports.most_flagged_users(score_landed_events(spark, data_dir), payments)


def fraud_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled fraud rate by weekday and hour, to validate the `is_night` feature."""
    return reports.weekly_fraud_pattern(read_input(spark, data_dir, "fraud_events"))


def payment_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payment, user and failure counts and completed amounts by currency and category.

    There is no cross-currency total. `level` distinguishes a subtotal from a null category.
    """
    return reports.category_rollup(read_input(spark, data_dir, "payments"))


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly failure rate and latency of calls to the remote scorer.

    Any call that didn't return a parseable score counts as a fallback to the rule.
    """
    return replies.hourly_health(read_for_parsing(spark, data_dir, "score_replies"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per label, for tuning the amount rule's thresholds."""
    return reports.amount_quantiles(read_input(spark, data_dir, "fraud_events"))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users across both feeds, per day and over the trailing week."""
    feeds = (
        read_input(spark, data_dir, table) for table in ("fraud_events", "payments")
    )
    return reports.active_users(
        union_all(feed.select("user_id", "timestamp") for feed in feeds)
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delays on the fraud topic, for choosing a history retention period."""
    messages = read_for_parsing(spark, data_dir, "fraud_messages")
    return reports.arrival_delays(
        decode(messages, schemas.struct(timestamp=schemas.LONG))
    )

"""Scores, health metrics and calibration from the logged replies of a remote scoring service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from riskweir.functions.event_time import hour_start
from riskweir.functions.json_values import parse_strict_number
from riskweir.functions.numbers import is_finite, to_two_decimals
from riskweir.functions.risk import is_anomaly, rule_score
from riskweir.operators.decoding import with_json_values
from riskweir.operators.frames import with_pushdown_barrier

HTTP_OK = 200
CALIBRATION_BANDS = 10


def with_reply_score(replies: DataFrame) -> DataFrame:
    """Add `risk_score` parsed from the reply body, or null for failed or malformed replies."""
    body = when(col("http_status") == HTTP_OK, col("body"))
    parsed = with_json_values(replies, body, ["risk_score"])
    scored = parsed.withColumn(
        "risk_score", parse_strict_number(col("fields.risk_score"))
    )
    return with_pushdown_barrier(scored.drop("fields"), "risk_score")


def score_replies(replies: DataFrame) -> DataFrame:
    """Add each call's two-decimal score and flag from its reply, falling back to the amount rule."""
    reply_score = col("risk_score")
    source = when(reply_score.isNotNull(), "model").when(is_finite("amount"), "rule")
    score = coalesce(to_two_decimals(reply_score), rule_score(col("amount")))
    return (
        with_reply_score(replies)
        .withColumns({"score_source": source.otherwise("none"), "ai_risk_score": score})
        .withColumn("ml_is_anomaly", is_anomaly(col("ai_risk_score")))
    )


def hourly_health(replies: DataFrame) -> DataFrame:
    """Compute hourly call counts by outcome, fallback rate and exact p95 latency.

    Calls are pre-aggregated into a per-millisecond latency histogram, so the size of each hour's
    window is bounded by its maximum latency, regardless of call volume.
    """
    status = col("http_status")
    has_score = col("risk_score").isNotNull()
    outcomes = {
        "n_calls": lit(True),
        "n_good": has_score,
        "n_no_reply": status.isNull(),
        "n_error": status != HTTP_OK,
        "n_unreadable": (status == HTTP_OK) & ~has_score,
    }
    histogram = (
        with_reply_score(replies)
        .groupBy(
            hour_start(unix_millis("called_at")).alias("hour_start_ms"), "elapsed_ms"
        )
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
    )
    hour_window = Window.partitionBy("hour_start_ms")
    cumulative_calls, total_calls = (
        F.sum("n_calls").over(w)
        for w in (hour_window.orderBy("elapsed_ms"), hour_window)
    )
    return (
        histogram.withColumn("covers", cumulative_calls * 100 >= total_calls * 95)
        .groupBy("hour_start_ms")
        .agg(
            *(F.sum(name).alias(name) for name in outcomes),
            ((F.sum("n_calls") - F.sum("n_good")) / F.sum("n_calls")).alias(
                "fallback_rate"
            ),
            F.min(when(col("covers"), col("elapsed_ms"))).alias("p95_elapsed_ms"),
        )
    )


def calibration(replies: DataFrame, events: DataFrame) -> DataFrame:
    """Compare predicted risk with the observed fraud rate in ten equal-width score bands.

    Both sides are deduplicated by `transaction_id` before the join to avoid fan-out.
    """
    has_id = col("transaction_id").isNotNull()
    latest_scores = (
        with_reply_score(replies.filter(has_id))
        .filter(col("risk_score").between(0.0, 1.0))
        .groupBy("transaction_id")
        .agg(max_by("risk_score", struct("called_at", "call_id")).alias("risk_score"))
    )
    labels = (
        events.filter(has_id & col("is_fraud").isNotNull())
        .groupBy("transaction_id")
        .agg(bool_or("is_fraud").alias("is_fraud"))
    )
    band = least(
        floor(col("risk_score") * CALIBRATION_BANDS), lit(CALIBRATION_BANDS - 1)
    )
    return (
        latest_scores.join(labels, "transaction_id")
        .groupBy(band.cast("int").alias("band"))
        .agg(
            count("*").alias("n_transactions"),
            count_if("is_fraud").alias("n_fraud"),
            avg("risk_score").alias("mean_risk_score"),
        )
        .withColumn("fraud_rate", col("n_fraud") / col("n_transactions"))
    )

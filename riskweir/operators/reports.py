"""Reports on the scored table and the two feeds. All data is pre-aggregated before shuffling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    sequence,
    try_divide,
    try_subtract,
    unix_millis,
    when,
    xxhash64,
)

from riskweir.functions.event_time import DAY_MS, day_of_week, hour_of_day, utc_date
from riskweir.functions.features import is_night
from riskweir.functions.numbers import QUANTILE_ACCURACY, is_finite, sum_where

AMOUNT_PERCENTILES = (25, 50, 75, 90, 95, 99)
# 2^14 registers estimate a distinct count with a standard error below 1%.
HLL_LG_CONFIG_K = 14


def daily_summary(scored: DataFrame) -> DataFrame:
    """Aggregate daily event and flag counts, flagged amount, mean risk, and fraud labelled and caught."""
    is_flagged = col("ml_is_anomaly")
    return scored.groupBy(utc_date("timestamp").alias("event_date")).agg(
        count("*").alias("n_events"),
        count_if(is_flagged).alias("n_flagged"),
        sum_where(is_flagged, "amount").alias("flagged_amount"),
        avg("ai_risk_score").alias("mean_risk_score"),
        count_if("is_fraud").alias("n_fraud"),
        count_if(is_flagged & col("is_fraud")).alias("n_caught"),
    )


def most_flagged_users(
    scored: DataFrame, payments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's top users by flagged events, with their failed payment count for that day.

    Spark limits each partition to its `top_n` rows per day before the ranking shuffle.
    """
    group_keys = (utc_date("timestamp").alias("event_date"), "user_id")
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("n_flagged"), desc("max_risk_score"), "user_id"
    )
    top_users = (
        scored.filter("ml_is_anomaly AND user_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_flagged"),
            F.max("ai_risk_score").alias("max_risk_score"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    failure_counts = (
        payments.filter(col("status") == "failed").groupBy(*group_keys).count()
    )
    return top_users.join(failure_counts, ["event_date", "user_id"], "left").select(
        "event_date",
        "place",
        "user_id",
        "n_flagged",
        "max_risk_score",
        coalesce("count", lit(0)).alias("n_failed_payments"),
    )


def weekly_fraud_pattern(events: DataFrame) -> DataFrame:
    """Compute the fraud rate of labelled events by event-time weekday and hour."""
    hour = hour_of_day("timestamp")
    return (
        events.filter(col("timestamp").isNotNull())
        .groupBy(
            day_of_week("timestamp").alias("day_of_week"),
            hour.alias("hour"),
            is_night(hour).alias("is_night"),
        )
        .agg(
            count("*").alias("n_events"),
            count("is_fraud").alias("n_labelled"),
            count_if("is_fraud").alias("n_fraud"),
        )
        .withColumn("fraud_rate", try_divide("n_fraud", "n_labelled"))
    )


def category_rollup(payments: DataFrame) -> DataFrame:
    """Aggregate payments, users, failures and completed amount by currency and category.

    The result also includes a subtotal row for each currency.
    """
    status = col("status")
    per_user = payments.groupBy("currency", "category", "user_id").agg(
        count("*").alias("n_payments"),
        count_if(status == "failed").alias("n_failed"),
        sum_where((status == "completed") & is_finite("amount"), "amount").alias(
            "completed"
        ),
    )
    grouping_sets = [("currency", "category"), ("currency",)]
    totals = per_user.groupingSets(grouping_sets, "currency", "category").agg(
        when(grouping("category") == 1, "currency")
        .otherwise("category")
        .alias("level"),
        F.sum("n_payments").alias("n_payments"),
        count_distinct("user_id").alias("n_users"),
        F.sum("n_failed").alias("n_failed"),
        (F.sum("n_failed") / F.sum("n_payments")).alias("failure_rate"),
        F.sum("completed").alias("completed_amount"),
    )
    return totals.select("level", *totals.drop("level").columns)


def amount_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate amount percentiles for fraud, normal and unlabelled events."""
    label = when(col("is_fraud"), "fraud").when(~col("is_fraud"), "normal")
    probabilities = [pct / 100 for pct in AMOUNT_PERCENTILES]
    quantiles = arrays_zip(
        lit(list(AMOUNT_PERCENTILES)).alias("pct"),
        percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias("amount"),
    )
    return (
        events.filter(is_finite("amount"))
        .groupBy(label.otherwise("unknown").alias("label"))
        .agg(count("*").alias("n_events"), quantiles.alias("quantiles"))
        .select("label", "n_events", inline("quantiles"))
        .select("label", "pct", "n_events", "amount")
    )


def active_users(activity: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users from one HyperLogLog sketch per day."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K)
    is_same_day = col("age") == 0
    return (
        activity.dropna(subset=["user_id", "timestamp"])
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(count("*").alias("n_rows"), sketch.alias("users"))
        .withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            F.max(when(is_same_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_same_day, hll_sketch_estimate("users"))).alias("users_1d"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_7d"),
        )
        .filter(col("n_rows").isNotNull())
        .withColumn("users_7d", greatest("users_1d", "users_7d"))
    )


def arrival_delays(decoded: DataFrame) -> DataFrame:
    """Summarise the delay between event time and topic arrival time, by arrival date."""
    arrived_ms = unix_millis("arrived_at")
    delay_ms = try_subtract(arrived_ms, col("timestamp"))
    quantiles = percentile_approx(delay_ms, [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        decoded.filter(col("timestamp").isNotNull())
        .groupBy(utc_date(arrived_ms).alias("arrival_date"))
        .agg(
            count("*").alias("n_messages"),
            count_if(delay_ms > DAY_MS).alias("n_late"),
            quantiles[0].alias("p50_delay_ms"),
            quantiles[1].alias("p99_delay_ms"),
        )
    )

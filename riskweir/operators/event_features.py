"""Model features for real events, derived from event time and user history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    try_divide,
)

from riskweir import schemas
from riskweir.functions.event_time import HOUR_MS, epoch_hour, utc_date
from riskweir.functions.features import (
    COMPUTED_AVERAGE_TOLERANCE,
    HIGH_FREQUENCY_ABOVE,
    calendar_inputs,
    derived_features,
    has_finite_features,
)
from riskweir.functions.numbers import is_finite
from riskweir.models.scaler import Scaler
from riskweir.operators.trailing import TOTAL_COLUMNS, with_trailing_totals


def features_from_totals(events: DataFrame) -> DataFrame:
    """Derive the model features from the events' trailing totals, then drop the totals."""
    history_features = {
        "tx_per_user_last_1h": col("count_1h"),
        "avg_amount_last_24h": try_divide("amount_24h", "count_24h"),
    }
    return (
        events.withColumns(calendar_inputs() | history_features)
        .withColumns(derived_features(tolerance=COMPUTED_AVERAGE_TOLERANCE))
        .drop(*TOTAL_COLUMNS)
    )


def event_features(events: DataFrame) -> DataFrame:
    """Filter to events with a finite amount and add all eight features."""
    return features_from_totals(
        with_trailing_totals(events.filter(is_finite("amount")))
    )


def sessionize_bursts(events: DataFrame) -> DataFrame:
    """Group each user's high-frequency events into sessions, using a one-hour inactivity gap.

    Events in the same clock hour always share a session, so they are pre-aggregated by hour and
    the per-user window runs over hourly rows instead of individual events.
    """
    events = events.filter(is_finite("amount")).dropna(subset=["user_id", "timestamp"])
    hourly_totals = (
        with_trailing_totals(events)
        .filter(col("count_1h") > HIGH_FREQUENCY_ABOVE)
        .groupBy("user_id", epoch_hour("timestamp"))
        .agg(
            F.min("timestamp").alias("started_ms"),
            F.max("timestamp").alias("ended_ms"),
            count("*").alias("n_events"),
            F.sum("amount").alias("total_amount"),
            count_if("is_fraud").alias("n_fraud"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("started_ms")
    gap_ms = col("started_ms") - lag("ended_ms").over(user_window)
    return (
        hourly_totals.withColumn("opens", gap_ms > HOUR_MS)
        .withColumn("episode", count_if("opens").over(user_window))
        .groupBy("user_id", "episode")
        .agg(
            F.min("started_ms").alias("started_ms"),
            F.max("ended_ms").alias("ended_ms"),
            *(
                F.sum(name).alias(name)
                for name in ("n_events", "total_amount", "n_fraud")
            ),
        )
        .drop("episode")
    )


def daily_drift(features: DataFrame, scaler: Scaler | None) -> DataFrame:
    """Compare each feature's daily mean with its training mean, in training standard deviations."""
    null_stats = [None] * len(schemas.FEATURES)
    means, scales = (
        (scaler.means, scaler.scales) if scaler else (null_stats, null_stats)
    )
    comparisons = [
        struct(
            lit(name).alias("feature"),
            "n_events",
            col(name).alias("mean"),
            lit(mean).cast("double").alias("trained_mean"),
            lit(scale).cast("double").alias("trained_scale"),
        )
        for name, mean, scale in zip(schemas.FEATURES, means, scales)
    ]
    daily_means = (avg(name).alias(name) for name in schemas.FEATURES)
    return (
        features.filter(has_finite_features())
        .groupBy(utc_date("timestamp").alias("event_date"))
        .agg(count("*").alias("n_events"), *daily_means)
        .select("event_date", inline(array(*comparisons)))
        .withColumn("shift", (col("mean") - col("trained_mean")) / col("trained_scale"))
    )

"""Match payments to their user's alerts without materializing every payment-alert pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from riskweir.functions.event_time import DAY_MS, epoch_hour
from riskweir.operators.skew import salted_join


def payments_after_alerts(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return payments whose `user_id` had alerts in the 24 hours up to the payment's `timestamp`.

    Adds `n_alerts` and `last_alert_ms`, the time of the latest alert. Both bounds are inclusive.
    The count is the difference between the running totals at the two bounds. Running totals are
    bucketed by hour, so no window partition holds more than one clock hour of a user's events,
    with at most three rows per millisecond.
    """
    paid_at = col("paid_at")
    bounds = (
        struct((paid_at - offset_ms).alias("timestamp"), lit(sign).alias("sign"))
        for offset_ms, sign in ((0, 1), (DAY_MS + 1, -1))
    )
    payment_times = payments.select(
        "user_id", col("timestamp").alias("paid_at")
    ).distinct()
    alert_counts = alerts.groupBy("user_id", "timestamp").agg(count("*").alias("n"))
    timeline = (
        payment_times.select("*", inline(array(*bounds)))
        .unionByName(
            alert_counts.withColumn("latest", col("timestamp")),
            allowMissingColumns=True,
        )
        .withColumn("hour_no", epoch_hour("timestamp"))
    )

    agg_exprs = {"n": F.sum("n"), "latest": F.max("latest")}
    user_window = Window.partitionBy("user_id").orderBy("hour_no")
    prior_hours_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = (
        timeline.groupBy("user_id", "hour_no")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(prior_hours_window) for name, expr in agg_exprs.items()}
        )
    )
    # Rows from prior_totals have a null timestamp, so they sort first within their hour.
    running_window = Window.partitionBy("user_id", "hour_no").orderBy("timestamp")
    matches = (
        timeline.unionByName(prior_totals, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(paid_at.isNotNull())
        .groupBy("user_id", paid_at.alias("timestamp"))
        .agg(
            F.sum(F.expr("sign * n")).alias("n_alerts"),
            F.max("latest").alias("last_alert_ms"),
        )
        .filter("n_alerts > 0")
    )
    return salted_join(payments, matches, ["user_id", "timestamp"], "message_id")

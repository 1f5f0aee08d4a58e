"""Consistent scoring of events and feature rows across batch, streaming and SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from riskweir.functions import features, risk
from riskweir.functions.event_time import DAY_MS, EPOCH_WEEKDAY, HOUR_MS
from riskweir.functions.numbers import is_finite, to_two_decimals
from riskweir.models.forests import RiskModel
from riskweir.operators.frames import with_pushdown_barrier


def with_component_scores(
    df: DataFrame, model: RiskModel | None, vector: Column
) -> DataFrame:
    """Add both forests' unrounded scores, or nulls if there is no model or a feature isn't finite."""
    null_score = lit(None).cast("double")
    return df.withColumns(
        {
            "rf_fraud_probability": (
                model.random_forest.probability(vector) if model else null_score
            ),
            "isolation_anomaly_score": (
                model.isolation_forest.score(vector) if model else null_score
            ),
        }
    )


def model_score(model: RiskModel | None, vector: Column) -> Column:
    """Return the model score rounded to the table's two decimals, or null if unavailable."""
    return (
        to_two_decimals(model.risk_score(vector)) if model else lit(None).cast("double")
    )


def with_table_score(events: DataFrame, score: Column, version: Column) -> DataFrame:
    """Add `ai_risk_score`, `ml_is_anomaly` and `model_version`.

    If the model's `score` is null, fall back to the amount rule and set the version to null.
    """
    score_col = col("model_score")
    scored = with_pushdown_barrier(
        events.withColumn("model_score", score), "model_score"
    ).withColumns(
        {
            "ai_risk_score": coalesce(score_col, risk.rule_score(col("amount"))),
            "model_version": when(score_col.isNotNull(), version).cast("int"),
        }
    )
    is_flagged = risk.is_anomaly(col("ai_risk_score"))
    return scored.withColumn("ml_is_anomaly", is_flagged).drop("model_score")


def score_events(
    events: DataFrame, model: RiskModel | None, vector: Column | None = None
) -> DataFrame:
    """Score events with a finite amount, using placeholder history inputs by default."""
    vector = features.placeholder_feature_vector() if vector is None else vector
    version = lit(model.version if model else None)
    return with_table_score(
        events.filter(is_finite("amount")), model_score(model, vector), version
    )


def register_sql_score(
    spark: SparkSession, model: RiskModel | None, name: str = "risk_score"
) -> None:
    """Register a temporary SQL function `name(amount, epoch_millis)` that matches `score_events`.

    `epoch_millis` defaults to the current time. Because this is a SQL function, everything except
    the two forest UDFs is inlined into the caller's query plan.
    """
    *upper_bands, lowest_band = risk.RISK_BANDS
    when_clauses = " ".join(
        f"WHEN amount > {band.above} THEN {band.score}D" for band in upper_bands
    )
    score = f"CASE {when_clauses} ELSE {lowest_band.score}D END"
    if model:
        spark.udf.register(f"{name}_forest", model.random_forest.probability)
        spark.udf.register(f"{name}_path_length", model.isolation_forest.path_length)
        hour = f"pmod(floor(epoch_millis / {HOUR_MS}), 24)"
        average = f"round(amount * {features.PLACEHOLDER_AVERAGE_FACTOR}D, 2)"
        vector = f"""array(
            round(amount, 2),
            {hour},
            pmod(floor(epoch_millis / {DAY_MS}) + {EPOCH_WEEKDAY}, 7),
            {features.PLACEHOLDER_HOURLY_COUNT},
            {average},
            try_divide(round(amount, 2), {average} + 1),
            int({hour} IN {features.NIGHT_HOURS}),
            int({features.PLACEHOLDER_HOURLY_COUNT} > {features.HIGH_FREQUENCY_ABOVE}))"""
        typical_path_length = model.isolation_forest.typical_path_length
        forest = f"{name}_forest({vector})"
        isolation = f"power(2, -{name}_path_length({vector}) / {typical_path_length}D)"
        blend = (
            f"{forest} * {risk.FOREST_WEIGHT}D + {isolation} * {risk.ISOLATION_WEIGHT}D"
        )
        score = (
            f"coalesce(floor(rint(({blend}) * 1e4) / 1e4 * 100 + 0.5) / 100, {score})"
        )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(amount DOUBLE, epoch_millis BIGINT DEFAULT unix_millis(current_timestamp())) "
        f"RETURNS DOUBLE RETURN if(abs(amount) < double('Infinity'), {score}, NULL)"
    )

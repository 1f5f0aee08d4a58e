"""Explain flagged events by feature ablation: rescore with one input group at a time set to baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, struct, when

from riskweir.functions.features import placeholder_inputs, build_feature_vector
from riskweir.models.forests import RiskModel
from riskweir.models.scaler import IDENTITY_SCALER
from riskweir.operators.scoring import model_score
from riskweir.schemas import FEATURES

AMOUNT_RULE_REASON = "amount_rule"

NOON = 12
WEDNESDAY = 3


def _baseline_inputs(model: RiskModel | None) -> dict[str, dict[str, float]]:
    """Map each reason to its model inputs and their baseline values."""
    means = dict(
        zip(FEATURES, (model.random_forest.scaler if model else IDENTITY_SCALER).means)
    )
    return {
        "amount": {name: means[name] for name in ("amount", "avg_amount_last_24h")},
        "hour": {"hour": NOON},
        "weekday": {"day_of_week": WEDNESDAY},
    }


def flagged_with_reasons(scored: DataFrame, model: RiskModel | None) -> DataFrame:
    """Return flagged rows with `main_reason`. Assumes `model` scored them on placeholder inputs.

    Rows flagged by the model get a `score_without_<reason>` for each reason. The main reason is the
    first whose ablation lowers the score most, or null if none lowers it. Rows flagged by the amount
    rule get null for these scores and the reason `amount_rule`. Only flagged rows are rescored.
    """

    def build_candidate(score_col: str, reason: str | None) -> Column:
        return struct(col(score_col).alias("score"), lit(reason).alias("reason"))

    is_model_scored = col("model_version").isNotNull()
    scores = {}
    candidates = [build_candidate("ai_risk_score", None)]
    for reason, baseline in _baseline_inputs(model).items():
        inputs = placeholder_inputs() | {
            name: lit(value) for name, value in baseline.items()
        }
        scores[f"score_without_{reason}"] = when(
            is_model_scored, model_score(model, build_feature_vector(inputs))
        )
        candidates.append(build_candidate(f"score_without_{reason}", reason))
    main_reason = when(is_model_scored, least(*candidates)["reason"]).otherwise(
        AMOUNT_RULE_REASON
    )
    return (
        scored.filter("ml_is_anomaly")
        .withColumns(scores)
        .withColumn("main_reason", main_reason)
    )

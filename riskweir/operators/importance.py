"""Permutation feature importance for model inputs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from riskweir.functions.features import build_feature_vector
from riskweir.functions.risk import is_anomaly
from riskweir.models.forests import RiskModel
from riskweir.operators.evaluation import class_metrics, confusion_counts
from riskweir.operators.ranks import with_sorted_position
from riskweir.schemas import MODEL_INPUT

BASELINE_INPUT = "none"


def input_importance(examples: DataFrame, model: RiskModel | None) -> DataFrame:
    """Compute the model's confusion counts and F1 with each `model_input` permuted in turn.

    Values are rotated by half the row count in `row_id` order. `n_changed` and `f1_drop` are
    relative to the unpermuted baseline. The result is empty without a model or examples.
    """
    inputs = MODEL_INPUT.names
    examples = examples.select("row_id", "is_fraud", *inputs).filter(
        lit(model is not None)
    )
    indexed = with_sorted_position(examples, "row_id")
    n_rows = max(indexed.count(), 1)
    target_position = pmod(col("position") - n_rows // 2, lit(n_rows)).alias("position")
    paired = indexed.join(
        indexed.select(target_position, struct(*inputs).alias("other")), "position"
    )

    original = {name: col(name) for name in inputs}
    variants = {BASELINE_INPUT: original} | {
        name: original | {name: col("other")[name]} for name in inputs
    }
    scores = (
        model.risk_score(build_feature_vector(variant)) if model else lit(0)
        for variant in variants.values()
    )
    flags = array(*(coalesce(is_anomaly(score), lit(False)) for score in scores))
    predictions = paired.select("is_fraud", flags.alias("flags")).select(
        "*", posexplode("flags")
    )

    flagged = col("col")
    f1_score = col("f1_score")
    baseline_f1 = F.max(when(col("model_input") == BASELINE_INPUT, f1_score)).over(
        Window.partitionBy()
    )
    return (
        predictions.groupBy(get(lit(list(variants)), "pos").alias("model_input"))
        .agg(
            *confusion_counts(flagged),
            count_if(flagged != get("flags", 0)).alias("n_changed")
        )
        .withColumn("f1_score", class_metrics()["f1_score"])
        .withColumn("f1_drop", baseline_f1 - f1_score)
        .drop("tn")
    )

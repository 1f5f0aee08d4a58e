"""Evaluation metrics for scores and flags against the `is_fraud` label.

Each metric first aggregates the rows to counts per flag or per rounded score. Later steps operate
on those aggregates, whose size is independent of the input size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from riskweir.functions.numbers import safe_ratio, sum_where, round_score

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def _is_fraud() -> Column:
    return col("is_fraud").cast("boolean")


def confusion_counts(flagged: Column) -> list[Column]:
    """Return aggregates for the four `CONFUSION_COLUMNS`, comparing `flagged` with the label."""
    fraud = _is_fraud()
    conditions = (
        flagged & fraud,
        flagged & ~fraud,
        ~flagged & fraud,
        ~flagged & ~fraud,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def class_metrics(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> dict[str, Column]:
    """Compute precision, recall and F1 from confusion counts, for the fraud class by default."""
    tp, fp, fn = col(tp), col(fp), col(fn)
    return {
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1_score": safe_ratio(tp * 2, tp * 2 + fp + fn),
    }


def compare_flags(
    df: DataFrame, key_col: str, flags: Mapping[object, Column]
) -> DataFrame:
    """Compute confusion counts and F1 for several flag expressions in a single pass.

    Returns one row per key of `flags`, with the key in `key_col`, even if `df` is empty.
    """
    flags_df = df.select(
        "is_fraud",
        *(flag.alias(f"flag_{index}") for index, flag in enumerate(flags.values())),
    )
    counts = [
        struct(lit(key).alias(key_col), *confusion_counts(col(f"flag_{index}")))
        for index, key in enumerate(flags)
    ]
    comparison = flags_df.agg(array(*counts).alias("counts")).select(inline("counts"))
    return comparison.withColumn("f1_score", class_metrics()["f1_score"])


def f1_by(df: DataFrame, group_col: str, flagged: Column) -> DataFrame:
    """Compute the F1 score of the fraud class for each group."""
    counts = df.groupBy(group_col).agg(*confusion_counts(flagged))
    return counts.select(group_col, class_metrics()["f1_score"].alias("f1_score"))


def build_classification_report(df: DataFrame, flagged: Column) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    n_normal = tn + fp
    n_fraud = tp + fn
    n_rows = tp + fp + fn + tn
    normal = class_metrics("tn", "fn", "fp")
    fraud = class_metrics()
    report_rows = {
        "0": (normal, n_normal),
        "1": (fraud, n_fraud),
        "accuracy": (dict.fromkeys(fraud, safe_ratio(tp + tn, n_rows)), n_rows),
        "macro avg": ({m: (normal[m] + fraud[m]) / 2 for m in fraud}, n_rows),
        "weighted avg": (
            {
                m: safe_ratio(normal[m] * n_normal + fraud[m] * n_fraud, n_rows)
                for m in fraud
            },
            n_rows,
        ),
    }
    report = [
        struct(
            lit(label).alias("label"),
            *(value.alias(metric) for metric, value in metrics.items()),
            support.alias("support"),
        )
        for label, (metrics, support) in report_rows.items()
    ]
    counts = df.withColumn("flagged", flagged).agg(*confusion_counts(col("flagged")))
    return counts.select(inline(array(*report)))


def amounts_by_outcome(scored: DataFrame) -> DataFrame:
    """Return the event count and total amount per confusion matrix cell, including empty cells."""
    cells = []
    for label in (False, True):
        for flag in (False, True):
            in_cell = (col("is_fraud") == label) & (col("ml_is_anomaly") == flag)
            cells.append(
                struct(
                    lit(label).alias("is_fraud"),
                    lit(flag).alias("ml_is_anomaly"),
                    count_if(in_cell).alias("n_events"),
                    sum_where(in_cell, "amount").alias("total_amount"),
                )
            )
    return scored.agg(array(*cells).alias("cells")).select(inline("cells"))


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per `ai_risk_score` threshold, 0 to 1 in steps of 0.01."""
    score_pct = rint(col("ai_risk_score") * 100).cast("int").alias("threshold_pct")
    all_thresholds = scored.sparkSession.range(101, numPartitions=1).select(
        col("id").cast("int").alias("threshold_pct")
    )
    histogram = (
        scored.select(score_pct, "is_fraud")
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            count_if(_is_fraud()).alias("frauds"),
            count_if(~_is_fraud()).alias("others"),
        )
    )
    cumulative_window = Window.orderBy(desc("threshold_pct"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("frauds").over(cumulative_window)
    fp = F.sum("others").over(cumulative_window)
    return histogram.select(
        "threshold_pct",
        tp.alias("tp"),
        fp.alias("fp"),
        (F.sum("frauds").over(full_window) - tp).alias("fn"),
        (F.sum("others").over(full_window) - fp).alias("tn"),
    ).withColumns(class_metrics())


def ranking_metrics(df: DataFrame, scorers: Mapping[str, Column]) -> DataFrame:
    """Compute exact ROC AUC and average precision per scorer, on 0-1 scores rounded to four decimals."""
    scores = [
        struct(lit(name).alias("scorer"), round_score(score).alias("score"))
        for name, score in scorers.items()
    ]
    all_scorers = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(scorers))).alias("scorer")
    )
    histogram = (
        df.select("is_fraud", inline(array(*scores)))
        .unionByName(all_scorers, allowMissingColumns=True)
        .groupBy("scorer", "score")
        .agg(
            count_if(_is_fraud()).cast("double").alias("frauds"),
            count_if(~_is_fraud()).cast("double").alias("others"),
        )
    )
    cumulative_window = Window.partitionBy("scorer").orderBy(desc("score"))
    positives, negatives, tp, fp = map(col, ("frauds", "others", "tp", "fp"))
    n_pairs = F.sum(positives) * F.sum(negatives)
    average_precision = try_divide(
        F.sum(positives * safe_ratio(tp, tp + fp)), F.sum(positives)
    )
    return (
        histogram.withColumn("tp", F.sum(positives).over(cumulative_window))
        .withColumn("fp", F.sum(negatives).over(cumulative_window))
        .groupBy("scorer")
        .agg(
            try_divide(F.sum(negatives * (tp - positives / 2)), n_pairs).alias(
                "roc_auc"
            ),
            when(n_pairs > 0, average_precision).alias("average_precision"),
        )
    )

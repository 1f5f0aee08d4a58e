"""Brute-force Python reference implementations used to verify the library's results."""

import math
from collections.abc import Iterable, Sequence
from statistics import fmean

import numpy as np

from tests.support import DAY_MS, HOUR_MS


def trailing_totals(
    end_ms: int, history: Iterable[tuple[int, float]]
) -> tuple[int, int, float]:
    """Return the trailing 1h count, 24h count and 24h sum over (timestamp, amount) pairs."""
    last_24h = [
        (ts, amount) for ts, amount in history if end_ms - DAY_MS <= ts <= end_ms
    ]
    return (
        sum(ts >= end_ms - HOUR_MS for ts, _ in last_24h),
        len(last_24h),
        math.fsum(a for _, a in last_24h),
    )


def find_leaf(nodes: Sequence[dict], features: Sequence[float]) -> tuple[dict, int]:
    """Return the leaf that the feature vector reaches, and its depth."""
    node, depth = nodes[0], 0
    while node["feature"] >= 0:
        child_key = (
            "left_child"
            if features[node["feature"]] <= node["threshold"]
            else "right_child"
        )
        node, depth = nodes[node[child_key]], depth + 1
    return node, depth


def forest_probability(
    trees: Iterable[Sequence[dict]], features: Sequence[float]
) -> float:
    return fmean(find_leaf(nodes, features)[0]["fraud_share"] for nodes in trees)


def _average_path_length(n: int) -> float:
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def isolation_score(
    trees: Sequence[Sequence[dict]], features: Sequence[float]
) -> float:
    leaves = (find_leaf(nodes, features) for nodes in trees)
    mean_path_length = fmean(
        depth + _average_path_length(leaf["n_samples"]) for leaf, depth in leaves
    )
    return 2 ** (-mean_path_length / _average_path_length(trees[0][0]["n_samples"]))


def roc_auc(labels: Sequence, scores: Sequence[float]) -> float:
    """Return the fraction of (fraud, non-fraud) pairs ranked correctly, counting ties as half."""
    is_fraud = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return (np.sign(scores[is_fraud, None] - scores[~is_fraud]).mean() + 1) / 2


def f1_score(labels: Sequence, predictions: Sequence) -> float:
    is_fraud = np.asarray(labels, bool)
    is_flagged = np.asarray(predictions, bool)
    return 2 * (is_fraud & is_flagged).sum() / (is_fraud.sum() + is_flagged.sum())

"""Quantile bins of the features, by which the tree learners count rows instead of sorting them."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from riskweir.operators.frames import collect_arrow_at_most
from riskweir.operators.ranks import key_to_fraction, random_key
from riskweir.schemas import FEATURES, LABELS

BIN_COLUMNS = tuple(f"{name}_bin" for name in FEATURES)

_SAMPLES_PER_BIN = 2
_MIN_SAMPLE_SIZE = 100


def bin_edges(
    df: DataFrame,
    class_sizes: Sequence[int],
    n_bins: int,
    samples_per_class: int,
    seed: int,
) -> list[np.ndarray]:
    """Return ascending bin edges for each feature, defining at most `n_bins` bins.

    Each class contributes half the edges as quantiles of about `samples_per_class` rows, so the
    minority class is represented. Edges depend on the unique `row_id`, but not on partitioning.
    """
    sample_size = max(samples_per_class, _SAMPLES_PER_BIN * n_bins, _MIN_SAMPLE_SIZE)
    fraction = get(lit([sample_size / size for size in class_sizes]), "is_fraud")
    sampled_df = df.filter(
        key_to_fraction(random_key("row_id", seed, "edges")) <= fraction
    )
    sample = collect_arrow_at_most(
        sampled_df.select("is_fraud", *FEATURES), 4 * sample_size, "rows in the sample"
    )
    labels = np.array(sample["is_fraud"])
    features = np.column_stack(sample.columns[1:])
    probs = np.linspace(0, 1, n_bins // len(LABELS), endpoint=False)[1:]
    quantiles = (
        np.quantile(features[labels == k], probs, axis=0, method="lower")
        for k in LABELS
    )
    return [
        np.unique(edges) for edges in np.vstack([features.min(axis=0), *quantiles]).T
    ]


def with_bins(df: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    """Add `BIN_COLUMNS` with each feature's zero-based bin index. Bins are right-inclusive."""
    splits = [
        [-math.inf, *np.nextafter(values, math.inf), math.inf] for values in edges
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=FEATURES, outputCols=BIN_COLUMNS
    )
    return bucketizer.transform(df)

"""Training set preparation: example filtering, class weights and exact random splits.

Splits depend only on the row IDs and the seed. Rows are compared with a few precomputed cutoffs,
so the examples themselves are never shuffled or sorted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskweir.functions.features import derived_features, has_finite_features
from riskweir.operators.ranks import random_key, values_at_ranks, with_random_position
from riskweir.schemas import LABELS

SEED = 42
# The train/test split and each cross-validation fold hold out one fifth of the examples.
N_FOLDS = 5

COPIES_PER_TASK = 1_000_000


def with_training_features(rows: DataFrame) -> DataFrame:
    """Add derived features and a `usable` flag requiring a 0/1 label and eight finite features."""
    has_valid_label = col("is_fraud").isNotNull() & col("is_fraud").isin(*LABELS)
    features = rows.withColumns(derived_features())
    return features.withColumn("usable", has_valid_label & has_finite_features())


def filter_usable_examples(rows: DataFrame) -> DataFrame:
    """Add derived features and keep the rows with a valid label and eight finite features."""
    return with_training_features(rows).filter("usable").drop("usable")


def labelled_events(features: DataFrame) -> DataFrame:
    """Return the event feature rows that have a label and finite features."""
    return features.filter(col("is_fraud").isNotNull() & has_finite_features())


def with_content_ids(rows: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Add a `row_id` hashed from `content_cols` and a duplicate index, independent of other rows.

    Rows that match on `content_cols` must also match on the other columns. Duplicates are collapsed
    to a count and expanded again in chunks, so no single task processes a large duplicate group.
    """
    other_aggs = [
        F.min(name).alias(name) for name in rows.columns if name not in content_cols
    ]
    counts = rows.groupBy(*content_cols).agg(count("*").alias("copies"), *other_aggs)
    last_index = col("copies") - 1
    chunk_starts = explode(sequence(lit(0), last_index, lit(COPIES_PER_TASK)))
    chunks = counts.withColumn("first", chunk_starts).repartition(
        *content_cols, "first"
    )
    copy_index = explode(
        sequence("first", least(chunks["first"] + COPIES_PER_TASK - 1, last_index))
    )
    row_id = xxhash64(to_json(struct(*content_cols)), "copy")
    return chunks.withColumn("copy", copy_index).select(
        *rows.columns, row_id.alias("row_id")
    )


def class_sizes(examples: DataFrame) -> tuple[int, int]:
    """Return the counts of normal and fraud examples."""
    counts = (count_if(col("is_fraud") == label) for label in LABELS)
    return tuple(examples.agg(*counts).first())


def shuffled(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `position`, a zero-based row index in a reproducible random order."""
    return with_random_position(rows, random_key("row_id", seed, "shuffle"))


def _stratified_part(
    examples: DataFrame, key: Column, cutoff_ranks: Callable[[int], Sequence[int]]
) -> Column:
    """Return the zero-based split index, splitting each class of n rows after `cutoff_ranks(n)`."""
    class_filters = [col("is_fraud") == label for label in LABELS]
    split_indices = []
    for in_class, cutoffs in zip(
        class_filters, values_at_ranks(examples, key, cutoff_ranks, class_filters)
    ):
        exceeded = (
            lit(1) if cutoff is None else (key > cutoff).cast("int")
            for cutoff in cutoffs
        )
        split_indices.append(when(in_class, sum(exceeded)))
    return coalesce(*split_indices)


def with_split(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `split`: 'test' for a random 20% of each class (to the nearest row), otherwise 'train'."""
    key = random_key("row_id", seed, "split")
    split_index = _stratified_part(
        examples, key, lambda n: [(n + N_FOLDS // 2) // N_FOLDS]
    )
    return examples.withColumn(
        "split", when(split_index == 0, "test").otherwise("train")
    )


def with_folds(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a zero-based stratified `fold`. Within a class, fold sizes differ by at most one."""
    key = random_key("row_id", seed, "folds")
    fold = _stratified_part(
        examples, key, lambda n: [n * k // N_FOLDS for k in range(1, N_FOLDS)]
    )
    return examples.withColumn("fold", fold)


def time_cutoff(events: DataFrame) -> int | None:
    """Return the earliest timestamp with at most 20% of the events after it."""
    cutoffs = values_at_ranks(
        events, col("timestamp"), lambda n: [n - n // N_FOLDS], [lit(True)]
    )
    return cutoffs[0][0]


def class_balance(examples: DataFrame) -> DataFrame:
    """Return each class's row count, proportion, train and test sizes, and balanced class weight."""
    global_window = Window.partitionBy()
    n_rows = col("n_rows")
    train_size = col("train_size")
    return (
        examples.groupBy("is_fraud")
        .agg(count("*").alias("n_rows"))
        .withColumn("test_size", F.round(n_rows / N_FOLDS).cast("long"))
        .withColumn("train_size", n_rows - col("test_size"))
        .select(
            "is_fraud",
            "n_rows",
            (n_rows / F.sum(n_rows).over(global_window)).alias("share"),
            "train_size",
            "test_size",
            (F.sum(train_size).over(global_window) / (train_size * len(LABELS))).alias(
                "weight"
            ),
        )
    )

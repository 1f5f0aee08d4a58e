"""Tests for shuffles, splits, folds and scaling: exact sizes, determinism and no ID correlation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit

from riskweir import schemas
from riskweir.models.scaler import Scaler
from riskweir.operators import training_sets
from riskweir.operators.frames import create_local_df
from riskweir.operators.ranks import with_sorted_position, values_at_ranks
from riskweir.plans import training
from riskweir.plans.common import read_usable_rows
from riskweir.session import session_settings
from tests import awkward
from tests.support import assert_same_rows, column, collect_tuples


def make_labelled_df(spark, n_normal, n_fraud, n_partitions=3):
    ids_df = spark.range(n_normal + n_fraud, numPartitions=n_partitions)
    return ids_df.selectExpr("id AS row_id", f"int(id >= {n_normal}) AS is_fraud")


@pytest.mark.parametrize("n_normal, n_fraud", [(20_003, 502), (3, 2), (7, 0)])
def test_split_holds_out_20_percent_per_class_rounded_to_nearest_row(
    spark, n_normal, n_fraud
):
    split_df = training_sets.with_split(make_labelled_df(spark, n_normal, n_fraud))
    sizes = Counter(collect_tuples(split_df.select("is_fraud", "split")))
    for label, n in enumerate((n_normal, n_fraud)):
        assert (sizes[label, "test"], sizes[label, "train"]) == (
            round(n / 5),
            n - round(n / 5),
        )


def test_fold_sizes_differ_by_at_most_one_row_per_class(spark):
    folds_df = training_sets.with_folds(make_labelled_df(spark, 1003, 3))
    sizes = Counter(collect_tuples(folds_df.select("is_fraud", "fold")))
    assert sorted(sizes[0, fold] for fold in range(5)) == [200, 200, 201, 201, 201]
    assert sorted(sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


@pytest.mark.parametrize(
    "assign",
    [training_sets.with_split, training_sets.with_folds, training_sets.shuffled],
)
def test_assignments_depend_on_seed_but_not_partitioning_or_row_order(spark, assign):
    df = make_labelled_df(spark, 400, 50)
    baseline = sorted(collect_tuples(assign(df)))
    repartitioned_df = df.repartition(7).sortWithinPartitions(desc("row_id"))
    assert sorted(collect_tuples(assign(repartitioned_df))) == baseline
    assert sorted(collect_tuples(assign(df, seed=7))) != baseline


def test_split_job_covers_exactly_the_usable_rows(spark, awkward_dir):
    split_df = training.stratified_split(spark, awkward_dir)
    usable_df = read_usable_rows(spark, awkward_dir).select("row_id", "is_fraud")
    assert_same_rows(split_df.drop("split"), collect_tuples(usable_df))


def test_shuffle_assigns_unique_positions_uncorrelated_with_row_ids(spark, awkward_dir):
    shuffled_df = training.training_shuffle(spark, awkward_dir)
    assert_same_rows(
        shuffled_df.drop("position"),
        [(row[0], row[-1]) for row in awkward.training_rows()],
    )
    positions = [position for *_, position in sorted(collect_tuples(shuffled_df))]
    assert sorted(positions) == list(range(len(positions)))
    assert abs(np.corrcoef(positions, sorted(positions))[0, 1]) < 5 / math.sqrt(
        len(positions)
    )


def test_scaler_is_fit_on_training_split_only(spark, awkward_dir):
    columns = training.scaled_feature_rows(spark, awkward_dir).toArrow().to_pydict()
    features = np.array(columns["features"])
    train_features = features[np.array(columns["split"]) == "train"]
    expected = (features - train_features.mean(axis=0)) / train_features.std(axis=0)
    np.testing.assert_allclose(columns["scaled"], expected, rtol=1e-9, atol=1e-12)


def test_constant_feature_has_unit_scale(spark):
    df = spark.range(7).select(*(lit(0.1).alias(name) for name in schemas.FEATURES))
    assert Scaler.fit(df).scales == (1.0,) * 8


def test_values_at_ranks_are_exact_with_ties_and_extremes(spark):
    rng = random.Random(1)
    values = [*(rng.randrange(-(10**k), 10**k) for k in range(19) for _ in range(20))]
    values += [5] * 200 + [-(2**63), 2**63 - 1]
    df = create_local_df(
        spark, [(value,) for value in values], schemas.struct(x=schemas.LONG)
    )
    ranks = [1, 2, 170, 300, 420, len(values)]
    [actual] = values_at_ranks(df, col("x"), lambda n: ranks, [lit(True)])
    assert actual == [sorted(values)[rank - 1] for rank in ranks]


def test_positions_follow_sort_order_with_many_ties(spark):
    df = spark.range(3000).select(expr("if(id % 3 = 0, 7, -id * id) AS value"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_sorted_position(df, "value").select("position", "value")
    assert sorted(collect_tuples(numbered_df)) == list(enumerate(column(df, "value")))


def test_content_ids_are_unique_and_independent_of_other_rows(spark, monkeypatch):
    monkeypatch.setattr(training_sets, "COPIES_PER_TASK", 4)
    schema = schemas.struct(a=schemas.STRING, b=schemas.STRING, derived=schemas.INT)
    rows = [("x", None, 1)] * 10 + [(None, "x", 2), (None, None, None)]
    baseline_rows, extended_rows = (
        collect_tuples(
            training_sets.with_content_ids(
                create_local_df(spark, input_rows, schema), ["a", "b"]
            )
        )
        for input_rows in (rows, [("new", "row", 3), *reversed(rows)])
    )
    assert Counter(row[:3] for row in baseline_rows) == Counter(rows)
    assert len({row[3] for row in baseline_rows}) == len(rows) and set(
        baseline_rows
    ) < set(extended_rows)

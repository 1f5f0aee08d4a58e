"""Test forest training and scoring using reference tree traversals and held-out metrics."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from riskweir import schemas
from riskweir.functions.features import feature_vector
from riskweir.kernels.forest_levels import BootstrapSampler
from riskweir.models import decision_tree, isolation_forest, random_forest
from riskweir.models.forests import IsolationForest, RandomForest
from riskweir.models.registry import ModelRegistry
from riskweir.models.settings import TrainingSettings
from riskweir.operators.frames import create_local_df
from riskweir.plans import features, training, training_sql
from riskweir.plans.common import read_usable_rows
from riskweir.session import session_settings
from riskweir.sources.inputs import read_input
from tests import awkward, brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    write_data_folder,
)

SMALL_TRAINING_SETTINGS = TrainingSettings(
    rf_n_estimators=12, rf_max_depth=5, iso_n_estimators=12
)

_FEATURE_SCHEMA = schemas.struct(**dict.fromkeys(schemas.FEATURES, schemas.DOUBLE))


def to_numpy_columns(df):
    return {name: np.array(values) for name, values in df.toArrow().to_pydict().items()}


@pytest.mark.parametrize("depth", [0, 3, 10])
def test_forest_scores_match_reference_tree_traversal(spark, depth):
    rng = random.Random(depth)
    rows = [
        {
            "forest": forest_type,
            "nodes": awkward.make_random_tree(rng, forest_type, depth),
        }
        for forest_type in ("random_forest", "isolation_forest")
        for _ in range(40)
    ]
    trees = pa.Table.from_pylist(rows, to_arrow_schema(schemas.MODEL_TREE))
    nodes = trees["nodes"].to_pylist()
    points = [
        [rng.choice((0.0, 1.0, rng.uniform(-2, 3))) for _ in range(8)]
        for _ in range(300)
    ]
    expected = [
        (
            brute_force.forest_probability(nodes[:40], p),
            brute_force.isolation_score(nodes[40:], p),
        )
        for p in points
    ]
    invalid_points = [[value] + [0.0] * 7 for value in (None, math.nan, math.inf)]

    features_df = create_local_df(
        spark, points + invalid_points, _FEATURE_SCHEMA
    ).coalesce(1)
    scores_df = features_df.select(
        RandomForest(spark, trees).probability(feature_vector()),
        IsolationForest(spark, trees).score(feature_vector()),
    )
    assert_same_rows(
        [(i, *pair) for i, pair in enumerate(collect_tuples(scores_df))],
        [(i, *pair) for i, pair in enumerate(expected + [(None, None)] * 3)],
    )
    # Identical features must get identical scores regardless of the other rows in the batch.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        unbatched_scores = collect_tuples(scores_df.select("*"))
    assert unbatched_scores == collect_tuples(scores_df)


def test_random_forest_is_independent_of_block_count_and_generalises(
    spark, larger_sample_dir, monkeypatch
):
    train_df, test_df = read_usable_rows(spark, larger_sample_dir).randomSplit(
        [0.7, 0.3], seed=1
    )
    monkeypatch.setattr(random_forest, "_block_count", Mock(side_effect=[1, 3, 8]))
    forests = (
        random_forest.fit_random_forest(train_df, SMALL_TRAINING_SETTINGS)
        for _ in range(3)
    )
    trees, *other_forests = (forest["nodes"].to_pylist() for forest in forests)
    assert other_forests == [trees, trees]

    n_train = train_df.count()
    assert len(trees) == SMALL_TRAINING_SETTINGS.rf_n_estimators
    for nodes in trees:
        assert nodes[0]["n_samples"] == pytest.approx(
            n_train, abs=5 * math.sqrt(n_train)
        )
        for node in (node for node in nodes if node["feature"] >= 0):
            child_sizes = (
                nodes[node[side]]["n_samples"] for side in ("left_child", "right_child")
            )
            assert sum(child_sizes) == node["n_samples"]
    labels, points = zip(*collect_tuples(test_df.select("is_fraud", feature_vector())))
    assert (
        max(brute_force.find_leaf(trees[0], point)[1] for point in points)
        == SMALL_TRAINING_SETTINGS.rf_max_depth
    )
    scores = [brute_force.forest_probability(trees, point) for point in points]
    assert brute_force.roc_auc(labels, scores) >= 0.85


def test_class_weights_give_equal_probabilities_for_constant_features(spark):
    constant_features = (lit(1.0).alias(name) for name in schemas.FEATURES)
    labels_df = spark.range(21_000).selectExpr(
        "id AS row_id", "int(id < 1000) AS is_fraud"
    )
    train_df = labels_df.select("*", *constant_features)
    trees = random_forest.fit_random_forest(train_df, SMALL_TRAINING_SETTINGS)[
        "nodes"
    ].to_pylist()
    assert brute_force.forest_probability(trees, [1.0] * 8) == pytest.approx(
        0.5, abs=0.02
    )


def test_random_forest_is_independent_of_partitioning(spark, awkward_dir):
    df = read_usable_rows(spark, awkward_dir)
    settings = replace(SMALL_TRAINING_SETTINGS, rf_edge_sample=100)
    first, second = (
        random_forest.fit_random_forest(df.repartition(n), settings) for n in (1, 5)
    )
    assert first.equals(second)


@pytest.mark.parametrize("count", [1, 5, 63, 64, 10**10])
def test_bootstrap_counts_are_poisson_and_independent_across_trees(count):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 100_000)
    sampler = BootstrapSampler(
        pa.table({"hash": hashes, "count": np.full(len(hashes), count)})
    )
    first, second = sampler.draws(0), sampler.draws(1)
    assert first.min() >= 0 and first.mean() == pytest.approx(
        count, abs=0.02 * math.sqrt(count)
    )
    assert first.var() == pytest.approx(count, rel=0.03)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_rejects_forests_too_large_to_broadcast():
    with pytest.raises(ValueError, match="broadcast"):
        TrainingSettings(rf_max_depth=20)


def test_production_forest_detects_fraud_in_test_split(spark, larger_sample_dir):
    cols = to_numpy_columns(
        training.random_forest_fit(spark, larger_sample_dir).where("split = 'test'")
    )
    assert brute_force.roc_auc(cols["is_fraud"], cols["rf_fraud_probability"]) >= 0.85
    assert brute_force.f1_score(cols["is_fraud"], cols["prediction"]) >= 0.4
    assert (cols["prediction"] == (cols["rf_fraud_probability"] > 0.5)).all()


def test_random_forest_fit_is_deterministic_on_edge_cases(spark, awkward_dir):
    first_df, second_df = (
        training.random_forest_fit(spark, awkward_dir, SMALL_TRAINING_SETTINGS)
        for _ in range(2)
    )
    assert_same_rows(first_df, collect_tuples(second_df))
    assert first_df.dropna().count() == read_usable_rows(spark, awkward_dir).count()


@pytest.mark.parametrize(
    "job, kind, score",
    [
        (training.random_forest_fit, RandomForest, "probability"),
        (training.isolation_forest_fit, IsolationForest, "score"),
    ],
)
def test_individually_saved_forest_loads_and_detects_fraud(
    spark, awkward_dir, job, kind, score
):
    registry = ModelRegistry.scratch(spark)
    job(spark, awkward_dir, SMALL_TRAINING_SETTINGS, registry)
    forest = registry.load_forest(registry.saved_pieces().first().run_id, kind)
    scored_df = read_usable_rows(spark, awkward_dir)[
        "is_fraud", getattr(forest, score)(feature_vector())
    ]
    assert brute_force.roc_auc(*zip(*collect_tuples(scored_df))) >= 0.8


def test_cross_validation_predicts_every_usable_row_once(spark, awkward_dir, caplog):
    caplog.set_level("INFO", "riskweir")
    predictions_df = training.forest_cross_validation(
        spark, awkward_dir, SMALL_TRAINING_SETTINGS
    )
    usable_df = read_usable_rows(spark, awkward_dir).select("row_id", "is_fraud")
    assert_same_rows(
        predictions_df.select(usable_df.columns), collect_tuples(usable_df)
    )

    cols = to_numpy_columns(predictions_df)
    assert brute_force.roc_auc(cols["is_fraud"], cols["rf_fraud_probability"]) >= 0.85
    for fold in range(5):
        fold_mask = cols["fold"] == fold
        f1_score = brute_force.f1_score(
            cols["is_fraud"][fold_mask], cols["prediction"][fold_mask]
        )
        assert f"fold {fold}: fraud F1 {f1_score:.4f}" in caplog.messages


@pytest.mark.parametrize("n_rows", [10, 300, 50_000])
def test_every_isolation_tree_draws_its_own_uniform_sample(spark, n_rows):
    df = spark.range(n_rows).toDF("row_id")
    samples_df = isolation_forest.draw_samples(
        df, replace(SMALL_TRAINING_SETTINGS, iso_n_estimators=50)
    )
    pairs = collect_tuples(samples_df.select("tree_no", "row_id"))
    assert Counter(tree for tree, _ in set(pairs)) == dict.fromkeys(
        range(50), min(n_rows, 256)
    )
    decile_counts = Counter(row_id * 10 // n_rows for _, row_id in pairs)
    assert list(decile_counts.values()) == pytest.approx(
        [len(pairs) / 10] * 10, rel=0.15
    )


def test_isolation_trees_are_well_formed_and_deterministic(spark, awkward_dir):
    nodes_df = training.isolation_forest_fit(spark, awkward_dir)
    assert_same_rows(
        nodes_df, collect_tuples(training.isolation_forest_fit(spark, awkward_dir))
    )
    trees = defaultdict(dict)
    for node in nodes_df.collect():
        trees[node.tree_no][node.node_no] = node

    assert sorted(trees) == list(range(200))
    for nodes in trees.values():
        assert (nodes[0].depth, nodes[0].n_samples) == (0, 256)
        for node in nodes.values():
            if node.feature is None:
                # No row appears more than twice in the edge-case dataset.
                assert node.depth == 8 or 1 <= node.n_samples <= 2
            else:
                left = nodes[node.left_child]
                right = nodes[node.right_child]
                assert left.depth == right.depth == node.depth + 1 <= 8
                assert left.n_samples + right.n_samples == node.n_samples


def test_outlier_detection_flags_five_percent_and_ranks_fraud_high(
    spark, larger_sample_dir
):
    events_df = training.isolation_outlier_events(spark, larger_sample_dir)
    cols = to_numpy_columns(events_df)
    labelled = to_numpy_columns(events_df.dropna(subset="is_fraud"))
    scores = cols["isolation_anomaly_score"]
    is_outlier = cols["is_outlier"]
    assert is_outlier.mean() == pytest.approx(0.05, abs=0.005)
    assert 0 < scores.min() <= scores[~is_outlier].max() < scores[is_outlier].min() <= 1
    assert (
        brute_force.roc_auc(labelled["is_fraud"], labelled["isolation_anomaly_score"])
        >= 0.8
    )


def test_outlier_detection_covers_all_edge_case_events_with_finite_features(
    spark, awkward_dir
):
    events_df = training.isolation_outlier_events(
        spark, awkward_dir, SMALL_TRAINING_SETTINGS
    )
    expected_df = features.event_feature_rows(spark, awkward_dir).dropna(
        subset=schemas.FEATURES
    )
    columns = schemas.FRAUD_EVENT.names
    assert_same_rows(
        events_df.dropna(subset="is_outlier").select(columns),
        collect_tuples(expected_df[columns]),
    )


def test_backtest_ranks_out_of_time_fraud_high(spark, larger_sample_dir):
    cols = to_numpy_columns(training.event_history_backtest(spark, larger_sample_dir))
    blended_scores = (
        0.7 * cols["rf_fraud_probability"] + 0.3 * cols["isolation_anomaly_score"]
    )
    np.testing.assert_allclose(cols["risk_score"], blended_scores.round(4))
    assert brute_force.roc_auc(cols["is_fraud"], cols["risk_score"]) >= 0.8


def test_backtest_scores_exactly_the_events_after_cutoff(spark, awkward_dir):
    columns = schemas.FRAUD_EVENT.names
    events = features.event_feature_rows(spark, awkward_dir)
    events = (
        events.dropna(subset=[*schemas.FEATURES, "is_fraud"]).select(columns).collect()
    )
    cutoff = sorted(event.timestamp for event in events)[
        math.ceil(len(events) * 4 / 5) - 1
    ]
    scored_df = training.event_history_backtest(
        spark, awkward_dir, SMALL_TRAINING_SETTINGS
    )
    assert_same_rows(
        scored_df.select(columns), [e for e in events if e.timestamp > cutoff]
    )


def test_held_out_event_does_not_affect_other_users_backtest_scores(
    spark, sample_dir, tmp_path
):
    before = collect_tuples(
        training.event_history_backtest(spark, sample_dir, SMALL_TRAINING_SETTINGS)
    )
    target_event = min(row[:5] for row in before if None not in row)
    events = collect_tuples(read_input(spark, sample_dir, "fraud_events"))
    events = [
        (row[0], "someone new", *row[2:]) if row == target_event else row
        for row in events
    ]
    modified_dir = write_data_folder(tmp_path, {"fraud_events": events})
    after = collect_tuples(
        training.event_history_backtest(spark, modified_dir, SMALL_TRAINING_SETTINGS)
    )
    affected_users = (target_event[1], "someone new")
    assert_same_rows(
        *(
            [row for row in rows if row[1] not in affected_users]
            for rows in (after, before)
        )
    )


def test_outliers_are_independent_of_shuffle_partition_count(spark, sample_dir):
    def detect_outliers(n_partitions):
        settings = {"spark.sql.shuffle.partitions": n_partitions}
        with session_settings(
            spark, settings | {"spark.sql.adaptive.enabled": "false"}
        ):
            return collect_tuples(
                training.isolation_outlier_events(
                    spark, sample_dir, SMALL_TRAINING_SETTINGS
                )
            )

    assert_same_rows(detect_outliers("4"), detect_outliers("7"))


@pytest.mark.parametrize(
    "job, unseen",
    [
        (training.random_forest_fit, "split = 'test'"),
        (training.forest_cross_validation, "fold = 0"),
    ],
)
def test_held_out_rows_do_not_leak_into_training(
    spark, sample_dir, tmp_path, job, unseen
):
    before = sorted(
        collect_tuples(job(spark, sample_dir, SMALL_TRAINING_SETTINGS).where(unseen))
    )
    modified_ids = {row[0] for row in before[::2]}
    rows = collect_tuples(read_input(spark, sample_dir, "training_rows"))
    rows = [
        (row[0], 50 * row[1] + 1, *row[2:]) if row[0] in modified_ids else row
        for row in rows
    ]
    after = job(
        spark,
        write_data_folder(tmp_path, {"training_rows": rows}),
        SMALL_TRAINING_SETTINGS,
    ).where(unseen)
    after = sorted(collect_tuples(after))
    assert after[1::2] == before[1::2] and after[::2] != before[::2]


@pytest.mark.parametrize(
    "job",
    [
        training.training_shuffle,
        training.scaled_feature_rows,
        training.random_forest_fit,
        training.forest_cross_validation,
        training.isolation_forest_fit,
        training.isolation_outlier_events,
        training.event_history_backtest,
    ],
)
def test_empty_input_returns_empty_result(spark, no_rows_dir, job):
    assert collect_tuples(job(spark, no_rows_dir)) == []


@pytest.mark.parametrize("label", schemas.LABELS)
def test_forest_trained_on_single_class_predicts_that_class(spark, awkward_dir, label):
    train_df = read_usable_rows(spark, awkward_dir).where(col("is_fraud") == label)
    trees = random_forest.fit_random_forest(train_df, SMALL_TRAINING_SETTINGS)[
        "nodes"
    ].to_pylist()
    assert brute_force.forest_probability(trees, [1.0] * 8) == label


def test_coarse_bins_do_not_change_the_shallow_tree(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(decision_tree, "MIN_BINS", 3)
    tree_df = training.fallback_tree_fit(spark, awkward_dir)
    assert_matches_sql(tree_df, awkward_dir, training_sql.SHALLOW_TREE)

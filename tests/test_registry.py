"""Tests for training models on labelled data, registering them and scoring with them."""

import pytest

from riskweir import schemas
from riskweir.functions.features import feature_vector
from riskweir.models import registry as registry_module
from riskweir.models import training
from riskweir.models.forests import IsolationForest, RandomForest, RiskModel
from riskweir.models.registry import ModelRegistry
from riskweir.models.scaler import Scaler
from riskweir.models.settings import TrainingSettings
from riskweir.operators.scoring import register_sql_score
from riskweir.operators.training_sets import with_split
from riskweir.plans.common import read_usable_rows
from riskweir.plans.streams import train_then_score_stream
from riskweir.plans.streams_sql import RULE_SCORED_MESSAGES
from riskweir.plans.training import train_and_register
from riskweir.sources.inputs import read_input
from tests import brute_force
from tests.support import assert_same_rows, column, run_sql, collect_tuples

SMALL_TRAINING_SETTINGS = TrainingSettings(
    rf_n_estimators=8, rf_max_depth=4, iso_n_estimators=6
)


@pytest.fixture
def rows(spark, awkward_dir):
    return read_input(spark, awkward_dir, "training_rows")


def test_run_is_registered_as_next_version_with_params_and_metrics(spark, awkward_dir):
    [run] = train_and_register(spark, awkward_dir).collect()
    labels = column(read_usable_rows(spark, awkward_dir), "is_fraud")
    test_size = round(labels.count(0) / 5) + round(labels.count(1) / 5)
    assert (run.name, run.version) == ("fraud-detector", 11)
    assert run[3:9] == (200, 10, 200, 0.05, 8, ",".join(schemas.FEATURES))
    assert (run.train_size, run.test_size) == (len(labels) - test_size, test_size)
    assert run.fraud_ratio == sum(labels) / len(labels)
    assert run.f1_score >= 0.4


def test_training_logs_served_model_f1_and_preserves_versions_and_unusable_rows(
    spark, awkward_dir, rows
):
    registry = ModelRegistry(spark, awkward_dir).scratch_copy()
    version = training.train(rows, registry, SMALL_TRAINING_SETTINGS)

    usable_df = read_usable_rows(spark, awkward_dir)
    test_df = with_split(usable_df).filter("split = 'test'")
    predictions_df = training.with_prediction(
        test_df, registry.load_newest().random_forest
    )
    f1_score = brute_force.f1_score(
        *zip(*collect_tuples(predictions_df.select("is_fraud", "prediction")))
    )
    assert column(
        registry.run_summaries().filter(f"version = {version}"), "f1_score"
    ) == [f1_score]
    assert column(registry.versions(), "version") == [2, 3, 9, 10, 11, 50]
    unusable_df = spark.read.parquet(f"{registry.folder}/unusable_rows")
    assert unusable_df.count() == rows.count() - usable_df.count() > 0


def test_loaded_model_scores_match_fitted_model(spark, awkward_dir):
    training_df = read_usable_rows(spark, awkward_dir)
    registry = ModelRegistry.scratch(spark)
    scaler = Scaler.fit(training_df)
    forests = training.fit_both_forests(training_df, SMALL_TRAINING_SETTINGS, scaler)
    registry.save_scaler("run", scaler)
    registry.save_forests("run", *forests)
    assert registry.register("run") == 1

    forest_classes = (RandomForest, IsolationForest)
    fitted_model = RiskModel(
        *(cls(spark, trees, scaler) for cls, trees in zip(forest_classes, forests))
    )
    score_cols = (
        model.risk_score(feature_vector())
        for model in (fitted_model, registry.load_newest())
    )
    fitted_scores, loaded_scores = zip(
        *collect_tuples(training_df.select(*score_cols).toDF("before", "after"))
    )
    assert fitted_scores == loaded_scores


def test_sql_score_defaults_to_current_timestamp(spark, awkward_dir):
    register_sql_score(
        spark, ModelRegistry(spark, awkward_dir).load_newest(), "risk_of"
    )
    amounts_sql = "SELECT explode(array(12.5, 7000, NULL)) AS amount"
    score_exprs = (
        "risk_of(amount) AS bare, risk_of(amount, unix_millis(now())) AS dated"
    )
    default_scores, explicit_scores = zip(
        *collect_tuples(spark.sql(f"SELECT {score_exprs} FROM ({amounts_sql})"))
    )
    assert default_scores == explicit_scores and default_scores.count(None) == 1


def test_training_fails_and_writes_nothing_if_a_class_is_missing(spark, rows, tmp_path):
    with pytest.raises(ValueError, match="both classes"):
        training.train(
            rows.filter("is_fraud = 0"),
            ModelRegistry(spark, str(tmp_path)),
            SMALL_TRAINING_SETTINGS,
        )
    assert not list(tmp_path.iterdir())


def test_partially_saved_run_is_never_served(spark, rows, monkeypatch):
    def fail(*_):
        raise OSError("made-up outage")

    registry = ModelRegistry.scratch(spark)
    monkeypatch.setattr(registry, "save_forests", fail)
    with pytest.raises(OSError, match="made-up outage"):
        training.train(rows, registry, SMALL_TRAINING_SETTINGS)

    [run_id] = column(registry.run_summaries(), "run_id")
    with pytest.raises(LookupError):
        registry.register(run_id)
    assert registry.register_finished_runs() == []
    assert registry.load_newest() is None


def test_finished_runs_are_registered_once(spark, awkward_dir):
    registry = ModelRegistry(spark, awkward_dir).scratch_copy()
    assert [registry.register_finished_runs() for _ in range(2)] == [[11, 12], []]


def test_load_rejects_model_too_large_to_broadcast(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(registry_module, "MAX_MODEL_NODES", 20)
    with pytest.raises(ValueError, match="too large"):
        ModelRegistry(spark, awkward_dir).load_newest()


def test_model_trained_from_empty_registry_meets_auc_threshold(
    spark, larger_sample_dir
):
    scored_df = train_then_score_stream(spark, larger_sample_dir).dropna(
        subset="is_fraud"
    )
    assert set(column(scored_df, "model_version")) == {1, None}
    assert (
        brute_force.roc_auc(
            *zip(*collect_tuples(scored_df.select("is_fraud", "ai_risk_score")))
        )
        >= 0.75
    )


def test_new_model_scores_all_edge_case_messages_with_an_amount(spark, no_model_dir):
    scored_df = train_then_score_stream(spark, no_model_dir, SMALL_TRAINING_SETTINGS)
    in_range_df = scored_df.filter("ai_risk_score BETWEEN 0 AND 1").select(
        schemas.FRAUD_EVENT.names
    )
    expected_df = run_sql(no_model_dir, RULE_SCORED_MESSAGES).select(
        in_range_df.columns
    )
    assert_same_rows(in_range_df, collect_tuples(expected_df))

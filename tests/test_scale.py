"""Tests for physical plan and shared storage properties that only matter at scale."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from riskweir import schemas
from riskweir.operators.frames import collect_at_most, create_local_df
from riskweir.operators.skew import salted_join
from riskweir.operators.trailing import history_near, with_trailing_totals
from riskweir.plans import (
    evaluation,
    features,
    messages,
    reports,
    scoring,
    training,
    upkeep,
)
from riskweir.session import session_settings
from riskweir.sources import files, scratch
from riskweir.sources.inputs import read_input
from tests.support import DAY_MS, MONDAY_MS, collect_tuples


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job, mode="simple"):
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with session_settings(
            spark, settings | {"spark.sql.adaptive.enabled": "false"}
        ):
            job(spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        messages.decode_fraud_messages,
        features.training_feature_rows,
        scoring.predict_single_requests,
        scoring.reply_score_or_rule,
        training.stratified_split,
        training.scaled_feature_rows,
    ],
)
def test_row_wise_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.logged_score_calibration,
        reports.riskiest_users,
        upkeep.repeated_transaction_ids,
    ],
)
def test_large_inputs_use_partial_aggregation_and_are_not_broadcast(plan_of, job):
    plan = plan_of(job)
    assert "partial_" in plan
    assert not any(
        node in plan for node in ("Broadcast", "Cartesian", "SinglePartition")
    )


def test_both_forests_share_one_arrow_eval_node_below_a_filter(plan_of):
    plan = plan_of(reports.riskiest_users)
    assert (plan.count("ArrowEvalPython"), plan.count("BatchEvalPython")) == (1, 0)
    assert "WindowGroupLimit" in plan


def test_filter_does_not_duplicate_json_parsing(plan_of):
    assert plan_of(scoring.threshold_disagreements).count("from_json(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(reports.fraud_by_hour_and_weekday, "formatted")
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan
    assert "ReadSchema: struct<timestamp:bigint,is_fraud:boolean>" in plan
    assert "payload" not in plan_of(messages.topic_offset_gaps, "formatted")


@pytest.mark.parametrize(
    "job", [features.request_feature_rows, messages.payment_field_quality]
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, job):
    method_sizes = [
        part.partition(";")[0]
        for part in plan_of(job, "codegen").split("maxMethodCodeSize:")
    ]
    assert 0 < max(map(int, method_sizes[1:])) < 8000


_NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def count_rows_per_partition(df):
    return Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())


def test_trailing_totals_spread_skewed_duplicates_across_partitions(spark):
    skewed_df = spark.range(90_000, numPartitions=32).selectExpr(
        "if(id < 3000, string(id), 'busy') AS user_id",
        "if(id % 3 = 0, 0, id) AS timestamp",
        "1.0D AS amount",
    )
    with session_settings(spark, _NO_AQE_CONF):
        partition_sizes = count_rows_per_partition(with_trailing_totals(skewed_df))
    assert partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 15_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_spreads_hot_key(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 4, nullif(id % 500, 7)) AS key", "id"
    )
    lookup_df = spark.range(0, 600, 2).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    with session_settings(spark, _NO_AQE_CONF):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
        partition_sizes = count_rows_per_partition(joined_df)
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(skewed_df.join(lookup_df, "key", how))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 6


def test_history_time_range_filters_are_pushed_down(spark, sample_dir, capsys):
    events_df = create_local_df(spark, [("ann", 1.0, MONDAY_MS)], schemas.USER_HISTORY)
    history_near(read_input(spark, sample_dir, "fraud_events"), events_df).explain(
        "formatted"
    )
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )
    assert f"GreaterThanOrEqual(timestamp,{MONDAY_MS - DAY_MS})" in pushed_filters
    assert f"LessThan(timestamp,{MONDAY_MS + DAY_MS})" in pushed_filters


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_scratch_data_is_stored_in_checkpoint_dir_and_cleaned_up(spark):
    with scratch.stored(spark.range(3), "numbers") as stored_df:
        path = stored_df.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert not files.exists(spark, path)


def test_cluster_requires_checkpoint_dir():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))

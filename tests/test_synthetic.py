"""Tests that synthetic data has the expected schema and distributions, regardless of partitioning."""

import uuid

import numpy as np
import pytest

from riskweir import schemas
from riskweir.operators.decoding import decode
from riskweir.plans import generators
from riskweir.sources import synthetic
from riskweir.sources.inputs import read_input
from riskweir.sources.topics import FolderTopic
from tests.support import MONDAY_MS, assert_same_rows, column, collect_tuples

ROW_COUNT = 40_000


@pytest.fixture
def ticks(spark):
    return synthetic.generate_ticks(spark, ROW_COUNT, start_ms=MONDAY_MS)


def test_fraud_events(ticks):
    generated_df = synthetic.fraud_events(ticks)
    assert generated_df.schema.simpleString() == schemas.FRAUD_EVENT.simpleString()
    events = generated_df.toArrow().to_pandas()
    assert events.transaction_id.map(uuid.UUID).is_unique
    assert set(events.user_id) == {f"user_{i}" for i in range(1000)}
    assert (
        events.amount.between(0, 100).all()
        and (events.amount == events.amount.round(2)).all()
    )
    assert events.is_fraud.mean() == pytest.approx(0.05, abs=0.005)
    assert list(events.timestamp[:2]) == [MONDAY_MS, MONDAY_MS + 500]


def test_payments(ticks):
    generated_df = synthetic.payments(ticks)
    assert generated_df.schema.simpleString() == schemas.PAYMENT.simpleString()
    payments = generated_df.toArrow().to_pandas()
    assert list(payments.seq) == list(range(ROW_COUNT))
    assert payments.amount.mean() == pytest.approx(5000, rel=0.02)
    assert list(payments.category.value_counts()) == pytest.approx(
        [ROW_COUNT / 7] * 7, rel=0.06
    )
    assert (payments.status == "failed").mean() == pytest.approx(0.05, abs=0.005)


def test_rows_depend_only_on_sequence_number_and_seed(spark):
    ticks_df = synthetic.generate_ticks(spark, 50, start_ms=MONDAY_MS)
    rows = collect_tuples(synthetic.payments(ticks_df))
    assert_same_rows(synthetic.payments(ticks_df.repartition(3)), rows)
    assert not set(collect_tuples(synthetic.payments(ticks_df, seed=1))) & set(rows)


@pytest.mark.parametrize(
    "behaviour",
    [synthetic.NORMAL_PROFILE, synthetic.FRAUD_PROFILE],
    ids=["normal", "fraud"],
)
def test_training_data_matches_profile(spark, behaviour):
    samples = synthetic.training_rows(spark, ROW_COUNT, ROW_COUNT).toArrow().to_pandas()
    assert samples.row_id.is_unique
    samples = samples[samples.is_fraud == behaviour.is_fraud]
    assert set(samples.hour) == set(behaviour.hours) and set(
        samples.day_of_week
    ) == set(range(7))
    counts = samples.tx_per_user_last_1h
    assert [counts.mean(), counts.var()] == pytest.approx(
        [behaviour.mean_hourly_count] * 2, 0.04
    )
    for amounts, (mean, stddev) in (
        (samples.amount, behaviour.amount),
        (samples.avg_amount_last_24h, behaviour.daily_average),
    ):
        log_amounts = np.log(amounts)
        assert (log_amounts.mean(), log_amounts.std()) == pytest.approx(
            (mean, stddev), abs=0.03
        )


@pytest.mark.parametrize(
    "job, table, number",
    [
        (generators.generate_fraud_events, "fraud_events", "event_no"),
        (generators.generate_payments, "payments", "seq"),
    ],
)
def test_generator_publishes_one_message_per_input_row(
    spark, sample_dir, no_rows_dir, tmp_path, job, table, number
):
    input_df = read_input(spark, sample_dir, table)
    topic = FolderTopic(str(tmp_path / "topic"))
    generated_df = job(spark, sample_dir, topic)
    columns = input_df.columns
    assert column(generated_df, number) == list(range(input_df.count()))
    assert generated_df.where(
        f"timestamp != {generators.START_MS} + 500 * {number}"
    ).isEmpty()
    assert {
        uuid.UUID(record_id).version for record_id in column(generated_df, columns[0])
    } == {4}
    assert_same_rows(
        decode(topic.read(spark), input_df.schema)[columns],
        collect_tuples(generated_df[columns]),
    )
    assert job(spark, no_rows_dir).isEmpty()


def test_training_set_is_shuffled_with_20_to_1_class_ratio(spark, larger_sample_dir):
    n_rows = read_input(spark, larger_sample_dir, "training_rows").count()
    samples = (
        generators.generate_training_rows(spark, larger_sample_dir)
        .toArrow()
        .to_pandas()
    )
    assert list(samples) == [
        "row_id",
        *schemas.FEATURES,
        "is_fraud",
    ] and samples.notna().all(axis=None)
    assert sorted(samples.row_id) == list(
        range(n_rows)
    ) and samples.is_fraud.sum() == round(n_rows / 21)
    assert abs(samples.row_id.corr(samples.is_fraud)) < 0.05

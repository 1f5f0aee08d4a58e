"""Tests for streaming queries across micro-batches, failures and restarts. All messages are synthetic."""

import os
import time
from collections import Counter
from itertools import count, starmap
from pathlib import Path
from statistics import mean
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from riskweir import schemas
from riskweir.models import registry as registry_module
from riskweir.models.registry import ModelRegistry
from riskweir.plans import shared_sql, streams_sql
from riskweir.plans.streams import stream_ingest_payments, stream_score_rule_fallback
from riskweir.sources import tables
from riskweir.sources.inputs import input_path, read_input
from riskweir.sources.tables import Table
from riskweir.sources.topics import FolderTopic
from riskweir.streaming import history, ingest, totals
from riskweir.streaming.events import start_event_stream
from riskweir.streaming.ordering import (
    ArrivalOrderBuffer,
    PartitionWatermark,
    FolderWatermark,
)
from riskweir.streaming.replay import replay_in_batches
from riskweir.streaming.reviews import ReviewTables, start_reviews
from riskweir.streaming.runner import StreamSettings, process_available
from riskweir.streaming.scoring import PointInTimeModelScorer, LatestModelScorer
from tests import awkward
from tests.support import (
    DAY_MS,
    HOUR_MS,
    MONDAY_MS,
    assert_matches_sql,
    assert_same_rows,
    column,
    message,
    collect_tuples,
    write_rows,
)


class GrowingTopic:
    """A FolderTopic wrapper that lets tests append events one file at a time."""

    def __init__(self, folder):
        folder.mkdir()
        self._folder, self._ids = folder, count()
        self.topic = FolderTopic(str(folder))
        self.read_stream = self.topic.read_stream

    def send(self, amount, time_ms, number=None, timestamp=None):
        """Publish one event, to partition 0 if `number` is even or partition 1 if it is odd."""
        number = next(self._ids) if number is None else number
        event = {"user_id": "ann", "amount": amount, "timestamp": timestamp or time_ms}
        staging_path = self._folder / f"_{number}"
        write_rows(staging_path, schemas.MESSAGE, [message(number, event, time_ms)])
        staging_path.rename(self._folder / f"{number}.parquet")


@pytest.fixture
def topic(tmp_path):
    return GrowingTopic(tmp_path / "topic")


@pytest.fixture
def once(warehouse):
    return StreamSettings(warehouse.checkpoint("job"), trigger_seconds=None)


class LiveFeaturesJob:
    """A restartable live features query that processes all available messages on each run."""

    STATE = ("held_messages", "user_history", "user_hours")
    KINDS = ("message_features", "quarantined_messages", *STATE)

    def __init__(self, warehouse):
        self.tables = {
            table_name: warehouse.table(table_name) for table_name in self.KINDS
        }
        self._once = StreamSettings(warehouse.checkpoint("job"), trigger_seconds=None)

    def run(self, topic, watermark=None):
        output_table, quarantine_table, buffer_table, *state_tables = (
            self.tables.values()
        )
        messages_df = topic.read_stream(buffer_table.spark)
        features = history.LiveFeatures(*state_tables)
        buffer = ArrivalOrderBuffer(buffer_table, watermark or FolderWatermark(topic))
        query = start_event_stream(
            messages_df, features, output_table, quarantine_table, self._once, buffer
        )
        query.awaitTermination()
        return output_table.read()


def fail_once(table: Table, after_the_write: bool, at_call: int = 0):
    original_append = table.append
    call_counter = count()

    def failing_append(rows, commit_id):
        if next(call_counter) != at_call:
            return original_append(rows, commit_id)
        if after_the_write:
            original_append(rows, commit_id)
        raise OSError("made-up outage")

    table.append = failing_append


def run_with_write_failure(
    messages_df, start_query, failing_table: Table, after_the_write: bool
):
    """Replay three out-of-order batches, injecting a write failure in the second and restarting."""
    for batch_index, replay_topic in enumerate(replay_in_batches(messages_df, count=3)):
        stream_df = replay_topic.read_stream(messages_df.sparkSession)
        if batch_index == 1:
            fail_once(failing_table, after_the_write)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()


@pytest.mark.parametrize("after_the_write", [False, True], ids=["before", "after"])
@pytest.mark.parametrize(
    "start, feed, kind, sql",
    [
        (ingest.start_ingest, "payment", "payments", streams_sql.INGESTED_PAYMENTS),
        (
            ingest.start_first_copies,
            "payment",
            "first_payments",
            streams_sql.DEDUPLICATED_PAYMENTS,
        ),
        (
            ingest.start_progress_log,
            "payment",
            "ingest_progress",
            streams_sql.PARTITION_TOTALS,
        ),
        (totals.start_hourly_risk, "fraud", "hourly_risk", streams_sql.HOURLY_RISK),
        (totals.start_user_risk, "fraud", "user_risk", streams_sql.USER_RISK),
    ],
    ids=["ingest", "first copies", "progress", "hourly risk", "user risk"],
)
def test_batch_retry_is_idempotent(
    spark, warehouse, awkward_dir, once, start, feed, kind, sql, after_the_write
):
    table = warehouse.table(kind)
    messages_df = read_input(spark, awkward_dir, f"{feed}_messages")
    run_with_write_failure(
        messages_df,
        lambda stream_df: start(stream_df, table, once),
        table,
        after_the_write,
    )
    result_df = (
        ingest.get_cumulative_progress(table)
        if kind == "ingest_progress"
        else table.read()
    )
    assert_matches_sql(result_df.drop("arrived_at"), awkward_dir, sql)


@pytest.mark.parametrize("failing", LiveFeaturesJob.KINDS[:4])
def test_live_history_handles_interleaved_files_and_recovers_from_post_write_failure(
    warehouse, awkward_dir, tmp_path, failing
):
    records = sorted(
        awkward.INPUT_TABLES["fraud_messages"],
        key=lambda record: (record[3], record[0]),
    )
    early = records[: len(records) // 2]
    late = records[len(records) // 2 :]
    for file_index, file_records in enumerate(
        (early[::2], early[1::2] + late[::2], late[1::2])
    ):
        write_rows(tmp_path / f"{file_index}.parquet", schemas.MESSAGE, file_records)
        os.utime(tmp_path / f"{file_index}.parquet", (time.time() + file_index,) * 2)
    job = LiveFeaturesJob(warehouse)
    rate_limited_topic = FolderTopic(str(tmp_path), max_bytes_per_batch=1)

    fail_once(job.tables[failing], after_the_write=True, at_call=1)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.run(rate_limited_topic)
    output_df = job.run(rate_limited_topic)
    quarantined_df = job.tables["quarantined_messages"].read()
    assert_matches_sql(output_df, awkward_dir, streams_sql.LIVE_HISTORY_FEATURES)
    processed_ids = column(output_df, "message_id") + column(
        quarantined_df, "message_id"
    )
    assert sorted(processed_ids) == sorted(record[0] for record in records)


def test_lagging_partition_preserves_order_and_full_lookback_window(warehouse, topic):
    # Partition 1 lags by three hours. One of its events is a day late, so the lookback spans two days.
    job = LiveFeaturesJob(warehouse)
    arrival_ms = MONDAY_MS + 2 * DAY_MS
    topic.send(1, MONDAY_MS, number=0)
    topic.send(None, MONDAY_MS + 1, number=1)
    topic.send(20, arrival_ms + 1000, number=2, timestamp=arrival_ms)
    topic.send(40, arrival_ms + 3 * HOUR_MS, number=4)
    assert column(job.run(topic.topic, PartitionWatermark(2)), "message_id") == [0]
    topic.send(3, arrival_ms, number=3, timestamp=MONDAY_MS + DAY_MS)
    topic.send(7, arrival_ms, number=5)
    topic.send(None, arrival_ms + 3 * HOUR_MS, number=7)
    output_df = job.run(topic.topic, PartitionWatermark(2))
    features_df = output_df.select(
        "message_id", "tx_per_user_last_1h", "avg_amount_last_24h"
    )
    assert_same_rows(features_df, [(0, 1, 1.0), (3, 1, 2.0), (5, 1, 5.0), (2, 2, 10.0)])


def test_small_batch_reads_only_boundary_hours_and_hourly_aggregates(
    warehouse, topic, monkeypatch
):
    job = LiveFeaturesJob(warehouse)
    history_spy = Mock(wraps=history.history_near)
    for step in range(60):
        topic.send(step, MONDAY_MS + step * HOUR_MS // 2)
    job.run(topic.topic)
    monkeypatch.setattr(history, "history_near", history_spy)
    topic.send(60, MONDAY_MS + 59 * HOUR_MS // 2 + 1)
    latest_row = job.run(topic.topic).filter("message_id = 60").first()

    assert (latest_row.tx_per_user_last_1h, latest_row.avg_amount_last_24h) == (
        3,
        mean(range(12, 61)),
    )
    history_df = history_spy.call_args.args[0].filter(
        "n_events IS NOT NULL OR amount < 60"
    )
    rows = collect_tuples(history_df.select("timestamp", "n_events"))
    row_counts = Counter(
        ((timestamp - MONDAY_MS) // HOUR_MS, n_events) for timestamp, n_events in rows
    )
    assert row_counts == {(hour, None): 2 for hour in (5, 28, 29)} | {
        (hour, 2): 1 for hour in range(6, 28)
    }


def test_history_is_compacted_and_expired_rows_are_evicted(
    warehouse, topic, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER_COMMITS", 2)
    job = LiveFeaturesJob(warehouse)
    for amount, day in ((1, 0), (3, 0), (8, 1), (5, 4)):
        topic.send(amount, MONDAY_MS + day * DAY_MS + (amount == 3))
        output_df = job.run(topic.topic)
        if day == 1:
            assert column(job.tables["user_hours"].read(), "n_events") == [1, 2]
    assert column(output_df, "avg_amount_last_24h") == [1.0, 2.0, 4.0, 5.0]
    for table_name in ("user_history", "user_hours"):
        assert column(job.tables[table_name].read(), "amount") == [5.0]
        assert (
            len(
                [
                    *Path(urlparse(job.tables[table_name].location).path).rglob(
                        "*.parquet"
                    )
                ]
            )
            == 1
        )


def test_deduplication_state_excludes_non_key_payment_fields(
    spark, warehouse, awkward_dir, once
):
    messages_df = FolderTopic(input_path(awkward_dir, "payment_messages")).read_stream(
        spark
    )
    ingest.start_first_copies(
        messages_df, warehouse.table("first_payments"), once
    ).awaitTermination()
    state_schema = (
        spark.read.format("statestore").load(once.checkpoint).schema.simpleString()
    )
    assert not any(f"{name}:" in state_schema for name in schemas.PAYMENT.names[1:])


def test_reviews_are_unaffected_by_topic_lag_and_batch_retry(
    spark, warehouse, sample_dir, once
):
    review_tables = ReviewTables(
        *map(warehouse.table, ("payment_reviews", "alerts", "watched_payments"))
    )
    scorer = LatestModelScorer(ModelRegistry(spark, sample_dir))
    events_df = read_input(spark, sample_dir, "fraud_messages")
    payments_df = read_input(spark, sample_dir, "payment_messages")
    fail_once(review_tables.reviews, after_the_write=False, at_call=1)
    for batch_index, topics in enumerate(
        zip(replay_in_batches(events_df, 2), replay_in_batches(payments_df, 2))
    ):
        streams = [topic.read_stream(spark) for topic in topics]
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                start_reviews(*streams, scorer, review_tables, once).awaitTermination()
        start_reviews(*streams, scorer, review_tables, once).awaitTermination()
    assert review_tables.reviews.read().agg(F.max("n_alerts")).first()[0] > 1
    assert_matches_sql(
        review_tables.reviews.read(), sample_dir, streams_sql.PAYMENTS_AFTER_ALERTS
    )


def test_stream_started_with_empty_registry_loads_first_available_model(
    spark, warehouse, topic, once, awkward_dir, caplog
):
    caplog.set_level("INFO", "riskweir")
    registry = ModelRegistry.scratch(spark)
    sinks = warehouse.table("scored_events"), warehouse.table("quarantined_messages")
    scorer = LatestModelScorer(registry)
    for batch_index in range(2):
        topic.send(50, MONDAY_MS)
        start_event_stream(
            topic.read_stream(spark), scorer, *sinks, once
        ).awaitTermination()
        if not batch_index:
            ModelRegistry(spark, awkward_dir).copy_to(registry.folder)
    assert_same_rows(
        sinks[0].read()["message_id", "model_version"], [(0, None), (1, 10)]
    )
    assert f"version 10 from run {registry.newest().run_id}" in caplog.text


@pytest.mark.parametrize("scorer", [LatestModelScorer, PointInTimeModelScorer])
def test_stream_fails_on_oversized_model(
    spark, warehouse, topic, once, awkward_dir, monkeypatch, scorer
):
    monkeypatch.setattr(registry_module, "MAX_MODEL_NODES", 20)
    registry = ModelRegistry.scratch(spark)
    sinks = warehouse.table("scored_events"), warehouse.table("quarantined_messages")
    enrich = scorer(registry)
    ModelRegistry(spark, awkward_dir).copy_to(registry.folder)
    topic.send(50, time.time_ns() // 10**6)
    with pytest.raises(StreamingQueryException, match="too large"):
        start_event_stream(
            topic.read_stream(spark), enrich, *sinks, once
        ).awaitTermination()


def test_running_stream_loads_new_model_version(spark, warehouse, topic, awkward_dir):
    registry = ModelRegistry(spark, awkward_dir).scratch_copy()
    scored_table = warehouse.table("scored_events")
    quarantine_table = warehouse.table("quarantined_messages")
    settings = StreamSettings(warehouse.checkpoint("job"), trigger_seconds=0)
    tomorrow_ms = time.time_ns() // 10**6 + DAY_MS
    messages_df = topic.read_stream(spark)
    query = start_event_stream(
        messages_df,
        PointInTimeModelScorer(registry),
        scored_table,
        quarantine_table,
        settings,
    )
    try:
        topic.send(50, tomorrow_ms)
        process_available(query)
        registry.register("old")
        topic.send(50, tomorrow_ms)
        process_available(query)
    finally:
        query.stop()
    assert_same_rows(
        scored_table.read().select("message_id", "model_version"), [(0, 10), (1, 11)]
    )


@pytest.mark.parametrize("scorer", [LatestModelScorer, PointInTimeModelScorer])
def test_unreadable_registry_is_logged_and_scoring_falls_back_to_rule(
    spark, warehouse, topic, once, tmp_path, caplog, scorer
):
    # Deliberately write a corrupt registry file.
    with open(input_path(str(tmp_path), "model_versions"), "w") as versions_file:
        versions_file.write("this is not Parquet")
    topic.send(5000.01, MONDAY_MS)
    scored_table = warehouse.table("scored_events")
    quarantine_table = warehouse.table("quarantined_messages")
    messages_df = topic.read_stream(spark)
    enrich = scorer(ModelRegistry(spark, str(tmp_path)))
    start_event_stream(
        messages_df, enrich, scored_table, quarantine_table, once
    ).awaitTermination()

    assert "could not load" in caplog.text
    assert_same_rows(
        scored_table.read().select("ai_risk_score", "model_version"), [(0.75, None)]
    )


def test_hourly_totals_handle_extreme_timestamps(spark, warehouse, once, tmp_path):
    events = [
        {"amount": 1, "timestamp": timestamp}
        for timestamp in (-(2**63), MONDAY_MS, 2**63 - 1)
    ]
    write_rows(
        tmp_path / "0.parquet", schemas.MESSAGE, starmap(message, enumerate(events))
    )
    hourly_table = warehouse.table("hourly_risk")
    messages_df = FolderTopic(str(tmp_path)).read_stream(spark)
    totals.start_hourly_risk(messages_df, hourly_table, once).awaitTermination()
    assert column(hourly_table.read(), "n_events") == [1, 1, 1]


@pytest.mark.parametrize("job", [stream_ingest_payments, stream_score_rule_fallback])
def test_small_batch_writes_one_file_per_date_partition(spark, awkward_dir, job):
    partition_dirs = [
        path.rpartition("/")[0] for path in job(spark, awkward_dir).inputFiles()
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) and all(
        "event_date=" in path for path in partition_dirs
    )


def test_date_filter_prunes_partitions_of_newly_streamed_table(
    spark, warehouse, topic, once, capsys
):
    payments_table = warehouse.table("payments")
    for day in range(3):
        topic.send(day, MONDAY_MS + day * DAY_MS)
    ingest.start_ingest(
        topic.read_stream(spark), payments_table, once
    ).awaitTermination()
    single_day_df = spark.sql(
        f"SELECT amount FROM {payments_table.name} WHERE event_date = '2024-03-05'"
    )
    single_day_df.explain("formatted")
    assert (
        "2024-03-05"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )
    assert collect_tuples(single_day_df) == [(1.0,)]


def test_payments_without_id_are_quarantined_with_original_payload(
    spark, warehouse, awkward_dir, once
):
    quarantine_table = warehouse.table("quarantined_messages")
    messages_df = FolderTopic(input_path(awkward_dir, "payment_messages")).read_stream(
        spark
    )
    ingest.start_id_quarantine(messages_df, quarantine_table, once).awaitTermination()
    missing_id_sql = (
        f"SELECT message_id, payload FROM {shared_sql.PAYMENT_TOPIC} WHERE id IS NULL"
    )
    assert_matches_sql(
        quarantine_table.read().select("message_id", "payload"),
        awkward_dir,
        missing_id_sql,
    )


def test_replay_batches_cover_all_messages_without_shuffle(spark, awkward_dir):
    messages_df = read_input(spark, awkward_dir, "fraud_messages")
    sc = spark.sparkContext
    sc.setJobGroup("deliveries", "cutting a topic")
    replay = replay_in_batches(messages_df, 3, pmod("message_id", lit(2)))
    topic = next(replay)
    [job_id] = sc.statusTracker().getJobIdsForGroup("deliveries")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1

    ids = column(messages_df, "message_id")
    assert column(topic.read(spark), "message_id") == [
        message_id for message_id in ids if message_id % 2 == 0
    ]
    assert [
        column(replay_topic.read(spark), "message_id") for replay_topic in replay
    ] == [ids, ids]

"""Tests that stored tables stay consistent when jobs are interrupted, retried or rerun."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from riskweir import schemas
from riskweir.models.registry import ModelRegistry
from riskweir.operators import maintenance
from riskweir.operators.frames import create_local_df
from riskweir.plans import upkeep
from riskweir.plans.common import backfill_scored_table
from riskweir.sources import files, tables
from riskweir.sources.catalog import CatalogNamespace
from riskweir.sources.inputs import read_input
from riskweir.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    DAY_MS,
    HOUR_MS,
    MONDAY_MS,
    assert_same_rows,
    column,
    message,
    run_sql,
    collect_tuples,
)


def history(spark, *rows):
    return create_local_df(spark, rows, schemas.USER_HISTORY)


def assert_idempotent(operation, *output_tables):
    operation()
    snapshots = [collect_tuples(table.read()) for table in output_tables]
    operation()
    for table, rows in zip(output_tables, snapshots):
        assert rows
        assert_same_rows(table.read(), rows)


@pytest.fixture(params=["folder", "catalog"])
def store(request, spark, warehouse):
    if request.param == "folder":
        return warehouse
    return CatalogNamespace(spark, f"spark_catalog.{warehouse.namespace}", "parquet")


def test_append_skips_duplicate_commits_even_after_replace(spark, store):
    table = store.table("user_history")
    df = history(spark, ("ann", 1.0, MONDAY_MS))
    assert [table.append(df, "first"), table.append(df, "first")] == [True, False]
    table.replace(table.read())
    table = store.stored_table("user_history")
    assert [table.append(df, "first"), table.append(df, "second")] == [False, True]
    assert spark.table(table.name).count() == 2


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    table = store.table("user_history")
    table.append(history(spark, ("ann", 1.0, MONDAY_MS), ("bob", 2.0, MONDAY_MS)))
    failing_expr = when(col("user_id") == "bob", raise_error("stopped")).otherwise(9.0)
    with pytest.raises(PySparkException):
        getattr(table, write)(table.read().withColumn("amount", failing_expr))
    assert column(store.table("user_history").read(), "amount") == [1.0, 2.0]


@pytest.mark.parametrize("n_moves", [1, 2, 3])
def test_next_writer_completes_interrupted_commit(spark, warehouse, n_moves):
    table = warehouse.table("user_history")
    moves = iter([files.move] * n_moves)
    table.append(history(spark, ("ann", 1.0, MONDAY_MS)))
    df = history(spark, ("ann", 2.0, MONDAY_MS), ("ann", 3.0, MONDAY_MS + DAY_MS))
    with patch.object(files, "move", lambda *args: next(moves)(*args)), pytest.raises(
        StopIteration
    ):
        table.append(df, "second")
    reopened_table = warehouse.table("user_history")
    assert not reopened_table.append(df, "second")
    assert column(reopened_table.read(), "amount") == [1.0, 2.0, 3.0]


def test_appends_share_partition_and_empty_append_adds_no_files(spark, store):
    table = store.table("user_history")
    df = history(spark, ("ann", 1.0, MONDAY_MS))
    for batch_df in (df, df.filter("amount < 0"), df):
        table.append(batch_df)
    assert [len(sizes) for sizes in table.file_sizes().values()] == [2]
    assert len(table.read().inputFiles()) == 2


def test_replace_does_not_overwrite_concurrent_append(spark, warehouse):
    table = warehouse.table("user_history")
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(
            table.read(), check=lambda _: table.append(history(spark, ("ann", 1.0, 0)))
        )
    assert table.read().count() == 1


def test_new_namespace_discovers_existing_tables(spark, warehouse):
    warehouse.table("user_history", "recent").append(
        history(spark, ("ann", 1.0, MONDAY_MS))
    )
    reopened_warehouse = Warehouse(
        spark, f"{warehouse.namespace}_again", warehouse.location
    )
    assert list(reopened_warehouse.stored_tables()) == ["recent"]
    rows = collect_tuples(spark.table(f"{reopened_warehouse.namespace}.recent"))
    assert rows == [("ann", 1.0, MONDAY_MS, MONDAY_MS // HOUR_MS)]


def test_warehouse_path_supports_special_characters(spark, warehouse, tmp_path):
    special_warehouse = Warehouse(
        spark, f"{warehouse.namespace}_odd", f"{tmp_path}/the team's café/"
    )
    table = special_warehouse.table("user_history")
    for _ in range(2):
        table.append(history(spark, ("ann", 1.0, MONDAY_MS)))
    maintenance.compact(table)
    assert table.read().count() == 2


def test_rejects_invalid_or_conflicting_names(spark, warehouse, tmp_path):
    warehouse.table("user_history", "recent")
    with pytest.raises(ValueError, match="holds user_history"):
        warehouse.table("payments", "recent")
    with pytest.raises(ValueError, match="letters"):
        warehouse.table("payments", "../payments")
    with pytest.raises(ValueError, match="already lies in"):
        Warehouse(spark, warehouse.namespace, str(tmp_path))


def test_keyed_table_returns_latest_row_per_key_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER_COMMITS", 2)
    table = warehouse.table("hourly_risk")
    for revision, band in enumerate(("high", "low", "medium", "low", "low")):
        table.append(
            create_local_df(spark, [(0, band, revision, 0, 0.0)], schemas.HOURLY_RISK)
        )
    latest_df = table.read().select("band", "n_events")
    assert_same_rows(latest_df, [("high", 0), ("medium", 2), ("low", 4)])
    assert len(table.read().inputFiles()) == 1


def test_compaction_preserves_rows_and_skips_unchanged_partitions(
    spark, store, awkward_dir
):
    table = store.table("payments")
    payments_df = read_input(spark, awkward_dir, "payments")
    for _ in range(2):
        table.append(payments_df.repartition(20))
    assert_idempotent(lambda: maintenance.compact(table), table)
    files_before = set(table.read().inputFiles())
    assert (
        len(files_before) == len(set(column(spark.table(table.name), "event_date"))) > 1
    )

    null_timestamp_df = payments_df.filter("timestamp IS NULL")
    table.append(null_timestamp_df)
    maintenance.compact(table)
    changed_files = files_before ^ set(table.read().inputFiles())
    assert len(changed_files) == 2 and all(
        tables.NULL_PARTITION in path for path in changed_files
    )
    assert_same_rows(
        table.read(),
        awkward.INPUT_TABLES["payments"] * 2 + collect_tuples(null_timestamp_df),
    )


def test_compaction_splits_partition_exceeding_target_file_size(spark, warehouse):
    table = warehouse.table("user_history")
    single_day_exprs = (
        "md5(string(id)) AS user_id",
        "double(id) AS amount",
        "id AS timestamp",
    )
    table.append(spark.range(20_000).selectExpr(*single_day_exprs))
    maintenance.compact(table, target_file_bytes=sum(table.file_sizes()["0"]) // 6)
    assert 3 <= len(table.read().inputFiles()) <= 12


def test_compaction_distributes_date_partitions_across_tasks(spark, store):
    table, n_days = store.table("payments"), 24
    timestamp = (MONDAY_MS + col("id") % n_days * DAY_MS).alias("timestamp")
    for _ in range(2):
        table.append(spark.range(4 * n_days).select(timestamp).to(table.schema))
    maintenance.compact(table)
    files_per_task = Counter(
        path.rpartition("/")[2].split("-")[1] for path in table.read().inputFiles()
    )
    assert (
        files_per_task.total() == n_days and max(files_per_task.values()) <= n_days // 4
    )
    assert table.read().count() == 8 * n_days


def test_compaction_job_reports_stats_per_date(spark, awkward_dir):
    expected_sql = """SELECT epoch_ms(timestamp)::DATE, count(*), count(DISTINCT id),
        coalesce(sum(amount) FILTER (isfinite(amount)), 0), 1 FROM payments GROUP BY ALL"""
    report_df = upkeep.compact_payments_table(spark, awkward_dir)
    assert_same_rows(report_df, collect_tuples(run_sql(awkward_dir, expected_sql)))


def test_backfill_writes_each_event_exactly_once(warehouse, awkward_dir):
    output_tables = warehouse.table("scored_events"), warehouse.table(
        "quarantined_events"
    )
    assert_idempotent(
        lambda: backfill_scored_table(warehouse, awkward_dir, None), *output_tables
    )
    scored_df, quarantined_df = (
        table.read().select(schemas.FRAUD_EVENT.names) for table in output_tables
    )
    assert_same_rows(
        scored_df.union(quarantined_df), awkward.INPUT_TABLES["fraud_events"]
    )


def test_replay_is_idempotent(spark, store, awkward_dir):
    output_tables = store.table("scored_events"), store.table("quarantined_messages")
    messages_df = read_input(spark, awkward_dir, "fraud_messages")
    assert_idempotent(
        lambda: maintenance.replay(messages_df, None, *output_tables), *output_tables
    )


def test_merge_is_idempotent(spark, warehouse, awkward_dir):
    output_tables = warehouse.table("current_payments"), warehouse.table(
        "unmerged_payments"
    )
    maintenance.load_initial_payments(
        read_input(spark, awkward_dir, "payments"), *output_tables
    )
    messages_df = read_input(spark, awkward_dir, "payment_messages")
    assert_idempotent(
        lambda: maintenance.merge_payments(messages_df, *output_tables), *output_tables
    )


def test_small_merge_writes_only_latest_record_and_preserves_existing_files(
    spark, warehouse, awkward_dir
):
    payments = warehouse.table("current_payments")
    quarantine = warehouse.table("unmerged_payments")
    maintenance.load_initial_payments(
        read_input(spark, awkward_dir, "payments"), payments, quarantine
    )
    files_before = set(payments.read().inputFiles())
    existing_ids = column(payments.read(), "id")
    updates = [
        message(seq, {"id": existing_ids[-1], "seq": seq, "timestamp": 2 * MONDAY_MS})
        for seq in range(3)
    ]
    maintenance.merge_payments(
        create_local_df(spark, updates, schemas.MESSAGE), payments, quarantine
    )

    files_after = set(payments.read().inputFiles())
    assert files_before < files_after and column(
        spark.read.parquet(*files_after - files_before), "seq"
    ) == [2]
    assert collect_tuples(payments.read(col("origin") == "topic")["id", "seq"]) == [
        (existing_ids[-1], 2)
    ]
    assert column(payments.read(), "id") == existing_ids


def test_rescore_is_idempotent(spark, store, awkward_dir):
    scored_table = backfill_scored_table(store, awkward_dir, None)
    model = ModelRegistry(spark, awkward_dir).load_newest()
    assert_idempotent(lambda: maintenance.rescore(scored_table, model), scored_table)


def test_features_are_appended_incrementally_without_duplicates(spark, warehouse):
    table = warehouse.table("message_features")
    history_df = history(spark, ("ann", 1.0, MONDAY_MS - DAY_MS))
    first, second = (
        message(
            message_id, {"user_id": "ann", "amount": amount, "timestamp": MONDAY_MS}
        )
        for message_id, amount in enumerate((3, 8))
    )
    for batch in ([first], [second], [first, second]):
        maintenance.append_new_features(
            create_local_df(spark, batch, schemas.MESSAGE), history_df, table
        )
    features_df = table.read().select(
        "message_id", "tx_per_user_last_1h", "avg_amount_last_24h"
    )
    assert_same_rows(features_df, [(0, 1, 2.0), (1, 2, 4.0)])

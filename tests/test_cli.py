"""End-to-end tests for CLI commands and multi-command workflows."""

import shlex
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from riskweir import schemas
from riskweir.cli import COMMANDS, build_parser, main, options
from riskweir.plans import features_sql, streams_sql, upkeep_sql
from riskweir.sources.topics import KafkaTopic
from tests import awkward
from tests.support import assert_matches_sql, assert_same_rows, column, run_sql

SMALL_FOREST_ARGS = "--trees 8 --max-depth 3 --isolation-trees 4"


class CliRunner:
    """Run CLI commands, substituting per-test values for {data}, {out} and {warehouse}."""

    def __init__(self, spark, data_dir, output_dir):
        self._spark, self._folder = spark, output_dir
        warehouse_args = (
            f"--warehouse {output_dir}/tables --namespace test_{uuid.uuid4().hex}"
        )
        self._places = {
            "data": data_dir,
            "out": output_dir,
            "warehouse": warehouse_args,
        }

    def __call__(self, *args):
        main(shlex.split(" ".join(args).format(**self._places)), self._spark)

    def result_of(self, *args):
        output_path = self._folder / uuid.uuid4().hex
        self(*args, f"--output {output_path}")
        return self._spark.read.parquet(str(output_path))

    def sql(self, statement, extra_args=""):
        return self.result_of("sql {warehouse}", shlex.quote(statement), extra_args)


@pytest.fixture
def shell(spark, awkward_dir, tmp_path):
    return CliRunner(spark, awkward_dir, tmp_path)


def test_produce_train_score_and_query(shell):
    score_cmd = "score --once --topic {out}/topic --registry {out}/models {warehouse} --table scores"
    shell("produce events --count 30 --topic {out}/topic")
    shell(score_cmd)
    shell("train --synthetic --registry {out}/models", SMALL_FOREST_ARGS)
    shell("produce events --count 20 --topic {out}/topic")
    shell(score_cmd)
    shell("produce events --count 10 --topic {out}/topic")
    shell(score_cmd, "--train-on {data}/training_rows.parquet", SMALL_FOREST_ARGS)
    counts_sql = "SELECT model_version, count(DISTINCT transaction_id) AS n FROM scores GROUP BY 1"
    assert_same_rows(shell.sql(counts_sql), [(None, 30), (1, 20), (2, 10)])

    shell(score_cmd.replace("scores", "as_of_arrival"), "--history --refresh")
    version_counts_df = shell.sql(counts_sql.replace("scores", "as_of_arrival"))
    assert_same_rows(version_counts_df, [(None, 30), (1, 30)])

    shell("compact scores {warehouse}")
    shell("register-finished --registry {out}/models")
    shell("rescore --registry {out}/models {warehouse} --table scores")
    matching_sql = (
        "SELECT * FROM scores WHERE ai_risk_score = risk_score(amount, timestamp)"
    )
    assert (
        column(shell.sql(matching_sql, "--registry {out}/models"), "model_version")
        == [2] * 60
    )


def test_published_payments_are_ingested_unchanged(shell, awkward_dir, tmp_path):
    shell("publish payments --input {data}/payments.parquet --topic {out}/topic")
    for _ in range(2):
        shell(
            "ingest --once --topic {out}/topic {warehouse} --table raw --checkpoint {out}/state"
        )
    assert_matches_sql(
        shell.sql("TABLE raw").drop("event_date"), awkward_dir, "FROM payments"
    )
    assert (tmp_path / "state" / "offsets").is_dir()


_EVENTS = "{data}/fraud_messages.parquet"
_PAYMENTS = "{data}/payment_messages.parquet"
_TABLE_COMMANDS = {
    "first_payments": (
        f"deduplicate --once --topic {_PAYMENTS}",
        streams_sql.DEDUPLICATED_PAYMENTS,
    ),
    "hourly_risk": (
        f"track hourly_risk --once --topic {_EVENTS}",
        streams_sql.HOURLY_RISK,
    ),
    "payment_reviews": (
        f"review --once --topic {_EVENTS} --payment-topic {_PAYMENTS} --registry {{data}}",
        streams_sql.PAYMENTS_AFTER_ALERTS,
    ),
    "live": (
        f"track message_features --once --topic {_EVENTS} --table live",
        streams_sql.LIVE_HISTORY_FEATURES,
    ),
    "message_features": (
        f"features --input {{data}}/fraud_events.parquet --messages {_EVENTS}",
        features_sql.NEW_MESSAGE_FEATURES,
    ),
    "event_features": (
        "features --input {data}/fraud_events.parquet",
        features_sql.EVENT_FEATURES,
    ),
    "current_payments": (
        f"merge --landed {{data}}/payments.parquet --topic {_PAYMENTS}",
        upkeep_sql.MERGED_PAYMENTS,
    ),
}


@pytest.mark.parametrize("table", _TABLE_COMMANDS)
def test_command_populates_target_table(shell, awkward_dir, table):
    command, sql = _TABLE_COMMANDS[table]
    shell(command, "{warehouse}")
    columns = run_sql(awkward_dir, sql).column_names
    assert_matches_sql(shell.sql(f"TABLE {table}")[columns], awkward_dir, sql)


_CATALOG_ARGS = "--catalog spark_catalog --format parquet"


def test_streams_to_catalog_tables_resume_without_duplicates(spark, shell, awkward_dir):
    namespace = f"test_{uuid.uuid4().hex}"
    commands = {
        "raw": f"ingest --topic {_PAYMENTS}",
        "scores": f"score --topic {_EVENTS} --registry {{data}}",
    }
    for table, command in [*commands.items()] * 2:
        target_args = (
            f"--namespace {namespace} --table {table} --checkpoint {{out}}/{table}"
        )
        shell(command, target_args, _CATALOG_ARGS, "--once")

    raw_df, scores_df = (spark.table(f"{namespace}.{table}") for table in commands)
    assert_matches_sql(
        raw_df[schemas.PAYMENT.names], awkward_dir, streams_sql.INGESTED_PAYMENTS
    )
    assert_matches_sql(
        scores_df[schemas.SCORED_EVENT.names], awkward_dir, streams_sql.SCORED_MESSAGES
    )
    n_quarantined = spark.table(f"{namespace}.scores_quarantine").count()
    assert scores_df.count() + n_quarantined == len(
        awkward.INPUT_TABLES["fraud_messages"]
    )


@pytest.mark.parametrize(
    "store", ["--warehouse {out}", _CATALOG_ARGS], ids=["folder", "catalog"]
)
def test_backfill_replay_compact_and_repair(spark, shell, awkward_dir, store):
    namespace = f"test_{uuid.uuid4().hex}"
    store += f" --namespace {namespace}"
    common_args = f"--registry {{out}}/no_models {store}"
    statement = (
        f"SELECT {', '.join(schemas.SCORED_EVENT.names)} FROM {namespace}.scored_events"
    )
    shell(
        "backfill --input {data}/fraud_events.parquet --load-id february", common_args
    )
    shell(f"replay --topic {_EVENTS}", common_args)
    shell("compact scored_events", store)
    scored_df = shell.sql(statement)
    assert_matches_sql(scored_df, awkward_dir, upkeep_sql.REPLAYED_SCORED_TABLE)

    for _ in range(2):
        shell("repair", common_args)
    added_df = shell.sql(statement).exceptAll(scored_df)
    assert_same_rows(added_df, [("shouted", None, 6000.0, 5, None, 0.75, True)])


def test_predict_command_matches_batch_job(shell):
    input_args = "--input {data}/score_requests.parquet"
    responses_df = shell.result_of("predict batch --registry {data}", input_args)
    assert_same_rows(
        responses_df,
        shell.result_of("run predict_batch_requests --data {data}").collect(),
    )


def test_exported_request_bodies_match_job_result(spark, shell, tmp_path):
    result_df = shell.result_of(
        "run model_request_bodies --data {data} --target {out}/bodies"
    )
    assert (
        column(spark.read.text(f"{tmp_path}/bodies"), "value")
        == column(result_df, "body")
        != []
    )


def test_saved_scaler_matches_job_result(spark, shell, tmp_path):
    result_df = shell.result_of("run scaler_fit --data {data} --target {out}/models")
    [scaler] = spark.read.parquet(f"{tmp_path}/models/model_scalers.parquet").collect()
    rows = zip(
        scaler.features, range(len(schemas.FEATURES)), scaler.means, scaler.scales
    )
    assert_same_rows(result_df["feature", "position", "mean", "scale"], rows)


def test_prints_result_when_no_output_path_is_given(shell, capsys):
    shell("run latest_model_versions --data {data}")
    assert "fraud-detector" in capsys.readouterr().out


def test_rejects_input_with_missing_columns(shell):
    with pytest.raises(ValueError, match="lacks the columns is_fraud, transaction_id"):
        shell("publish events --input {data}/payments.parquet --topic {out}/topic")


def test_stream_failure_propagates_and_leaves_no_active_queries(spark, shell, tmp_path):
    # Write a deliberately corrupt topic file.
    (tmp_path / "topic.parquet").write_text("this is not Parquet")
    with pytest.raises(StreamingQueryException):
        shell("deduplicate --topic {out}/topic.parquet {warehouse}")
    assert not spark.streams.active


def test_stream_defaults_to_ten_second_trigger_and_per_table_checkpoint(
    spark, warehouse
):
    command = "ingest --topic payments --servers broker.invalid:9092"
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    args = build_parser().parse_args(command.split() + warehouse_args)
    settings = options.get_stream_settings(spark, args, args.table)
    assert (settings.checkpoint, settings.trigger_seconds) == (
        warehouse.checkpoint("payments"),
        10,
    )
    assert options.get_topic(args) == KafkaTopic("broker.invalid:9092", "payments")


def test_every_command_has_help(capsys):
    for handler, _ in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([handler.__name__.replace("_", "-"), "--help"])
        assert "usage: riskweir" in capsys.readouterr().out

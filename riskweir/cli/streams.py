"""Commands that produce to or consume from a topic."""

import logging
import time
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from riskweir import schemas
from riskweir.cli import options
from riskweir.cli.options import command, option
from riskweir.models import training
from riskweir.operators.decoding import encode
from riskweir.sources import synthetic
from riskweir.sources.scratch import scratch_folder
from riskweir.streaming import totals
from riskweir.streaming.events import start_event_stream
from riskweir.streaming.history import LiveFeatures
from riskweir.streaming.ingest import (
    start_first_copies,
    start_id_quarantine,
    start_ingest,
    start_progress_log,
)
from riskweir.streaming.ordering import ArrivalOrderBuffer
from riskweir.streaming.reviews import ReviewTables, start_reviews
from riskweir.streaming.runner import StreamSettings, await_streams, start_foreach_batch
from riskweir.streaming.scoring import PointInTimeModelScorer, LatestModelScorer

logger = logging.getLogger(__name__)

_FEED_SCHEMAS = {"events": schemas.FRAUD_EVENT, "payments": schemas.PAYMENT}
_GENERATORS = {"events": synthetic.fraud_events, "payments": synthetic.payments}
_TRACKERS = {
    "hourly_risk": totals.start_hourly_risk,
    "user_risk": totals.start_user_risk,
    "ingest_progress": start_progress_log,
}

_feed_option = option("feed", choices=list(_FEED_SCHEMAS))
_consumer_options = (
    options.topic_options,
    options.warehouse_options,
    options.stream_options,
)
_sink_options = (options.topic_options, options.store_options, options.stream_options)


def _volume_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval-ms",
        type=float,
        default=synthetic.INTERVAL_MS,
        metavar="MS",
        help="between two messages (default: %(default)s)",
    )
    parser.add_argument("--count", type=int, metavar="N", help="send N at once and end")
    parser.add_argument(
        "--start-ms", type=int, metavar="MS", help="default: so that they end now"
    )
    parser.add_argument("--seed", type=int, help="default: another one for every run")


def _history(
    spark: SparkSession, args: Namespace, table_name: str
) -> tuple[LiveFeatures, ArrivalOrderBuffer]:
    """Build the live features and arrival-order buffer for the stream that writes `table_name`."""
    watermark_fn = options.get_horizon(args)
    warehouse = options.get_warehouse(spark, args)
    history_table = warehouse.table("user_history", f"{table_name}_history")
    hourly_table = warehouse.table("user_hours", f"{table_name}_hours")
    buffer_table = warehouse.table("held_messages", f"{table_name}_held")
    return LiveFeatures(history_table, hourly_table), ArrivalOrderBuffer(
        buffer_table, watermark_fn
    )


def _send_to_topic(df: DataFrame, args: Namespace) -> None:
    n_sent = options.get_topic(args).publish(encode(df, _FEED_SCHEMAS[args.feed]))
    logger.info("sent %d messages to %s", n_sent, args.topic)


@command(_feed_option, options.topic_options, _volume_options)
def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic messages to a topic until stopped, or a fixed number with --count."""
    generate = _GENERATORS[args.feed]
    now_ms = time.time_ns() // 1_000_000
    seed = now_ms if args.seed is None else args.seed
    if args.count is not None:
        default_start_ms = now_ms - int((args.count - 1) * args.interval_ms)
        start_ms = default_start_ms if args.start_ms is None else args.start_ms
        _send_to_topic(
            generate(
                synthetic.generate_ticks(spark, args.count, start_ms, args.interval_ms),
                seed,
            ),
            args,
        )
        return
    stream_df = generate(synthetic.stream_ticks(spark, args.interval_ms), seed)
    with scratch_folder(spark, "producer") as checkpoint:
        settings = StreamSettings(checkpoint.uri, trigger_seconds=1)
        await_streams(
            start_foreach_batch(
                stream_df, settings, lambda batch_df, _: _send_to_topic(batch_df, args)
            )
        )


@command(_feed_option, options.input_option("rows of that feed"), options.topic_options)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish Parquet rows to a topic as unkeyed JSON messages, e.g. to replay historical data."""
    _send_to_topic(
        options.read_parquet(spark, args.input, _FEED_SCHEMAS[args.feed]), args
    )


@command(*_sink_options, options.table_option("payments"))
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode the payment topic and append every message to the raw table."""
    query = start_ingest(
        options.get_topic(args).read_stream(spark),
        options.get_table_store(spark, args).table("payments", args.table),
        options.get_stream_settings(spark, args, args.table),
    )
    await_streams(query)


@command(*_consumer_options, options.table_option("first_payments"))
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the payment topic, appending only the first message for each payment.

    Messages without an id go to TABLE_quarantine.
    """
    warehouse = options.get_warehouse(spark, args)
    messages_df = options.get_topic(args).read_stream(spark)
    payments_table = warehouse.table("first_payments", args.table)
    quarantine_table = warehouse.table(
        "quarantined_messages", f"{args.table}_quarantine"
    )
    settings = options.get_stream_settings(spark, args, args.table)
    await_streams(
        start_first_copies(
            messages_df, payments_table, settings.for_part("first_copies")
        ),
        start_id_quarantine(
            messages_df, quarantine_table, settings.for_part("quarantine")
        ),
    )


def _scoring_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history", action="store_true", help="score on each user's live history"
    )
    parser.add_argument(
        "--refresh", action="store_true", help="take up new versions while running"
    )
    parser.add_argument(
        "--train-on", metavar="PATH", help="first train a version on these rows"
    )


@command(
    *_sink_options,
    options.table_option("scored_events"),
    options.order_options,
    options.registry_options,
    _scoring_options,
    options.training_options,
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the fraud topic with the latest model, falling back to the amount rule until one loads.

    Messages without a finite amount go to TABLE_quarantine.
    """
    registry = options.get_model_registry(spark, args)
    if args.train_on:
        training_df = options.read_parquet(spark, args.train_on, schemas.TRAINING_ROW)
        training.train(training_df, registry, options.get_training_settings(args))
    settings = options.get_stream_settings(spark, args, args.table)
    live_features, order_buffer = (
        _history(spark, args, args.table) if args.history else (None, None)
    )
    store = options.get_table_store(spark, args)
    query = start_event_stream(
        options.get_topic(args).read_stream(spark),
        (PointInTimeModelScorer if args.refresh else LatestModelScorer)(
            registry, live_features
        ),
        store.table("scored_events", args.table),
        store.table("quarantined_messages", f"{args.table}_quarantine"),
        settings,
        order_buffer,
    )
    await_streams(query)


@command(
    option("kind", choices=[*_TRACKERS, "message_features"]),
    *_consumer_options,
    option("--table", help="the table to write (default: named after the kind)"),
    options.order_options,
)
def track(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a table from a topic.

    hourly_risk, user_risk and message_features (each message's trailing count and average) consume
    the fraud topic. ingest_progress logs what each micro-batch reads from either topic.
    """
    warehouse = options.get_warehouse(spark, args)
    table_name = args.table or args.kind
    messages_df = options.get_topic(args).read_stream(spark)
    table = warehouse.table(args.kind, table_name)
    settings = options.get_stream_settings(spark, args, table_name)
    if args.kind in _TRACKERS:
        query = _TRACKERS[args.kind](messages_df, table, settings)
    else:
        live_features, order_buffer = _history(spark, args, table_name)
        quarantine_table = warehouse.table(
            "quarantined_messages", f"{table_name}_quarantine"
        )
        query = start_event_stream(
            messages_df, live_features, table, quarantine_table, settings, order_buffer
        )
    await_streams(query)


@command(
    *_consumer_options,
    option(
        "--payment-topic", required=True, help="the second topic, on the same servers"
    ),
    options.table_option("payment_reviews"),
    options.registry_options,
)
def review(spark: SparkSession, args: Namespace) -> None:
    """Record payments that occur within 24 hours after a flagged event for the same user."""
    warehouse = options.get_warehouse(spark, args)
    tables = ReviewTables(
        warehouse.table("payment_reviews", args.table),
        warehouse.table("alerts", f"{args.table}_alerts"),
        warehouse.table("watched_payments", f"{args.table}_payments"),
    )
    query = start_reviews(
        options.get_topic(args).read_stream(spark),
        options.get_topic(args, args.payment_topic).read_stream(spark),
        LatestModelScorer(options.get_model_registry(spark, args)),
        tables,
        options.get_stream_settings(spark, args, args.table),
    )
    await_streams(query)

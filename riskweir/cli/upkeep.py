"""Commands that load and maintain tables. Each is safe to interrupt and rerun."""

from argparse import Namespace

from pyspark.sql import SparkSession

from riskweir import schemas
from riskweir.cli import options
from riskweir.cli.options import command, option
from riskweir.operators import maintenance
from riskweir.operators.event_features import event_features

_MEGABYTE = 2**20

_scored_table_options = (
    options.store_options,
    options.table_option("scored_events"),
    options.registry_options,
)


@command(
    options.input_option("landed events"),
    option(
        "--load-id",
        required=True,
        help="names this load; one that is in already adds nothing",
    ),
    *_scored_table_options,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the scored table from landed events, using the same scoring as the stream.

    Events without a finite amount go to TABLE_unscored.
    """
    store = options.get_table_store(spark, args)
    maintenance.backfill(
        options.read_parquet(spark, args.input, schemas.FRAUD_EVENT),
        options.get_model_registry(spark, args).load_newest(),
        store.table("scored_events", args.table),
        store.table("quarantined_events", f"{args.table}_unscored"),
        args.load_id,
    )


@command(options.topic_options, *_scored_table_options)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Recover from a lost checkpoint by inserting transactions missing from the scored table."""
    store = options.get_table_store(spark, args)
    maintenance.replay(
        options.get_topic(args).read(spark),
        options.get_model_registry(spark, args).load_newest(),
        store.table("scored_events", args.table),
        store.table("quarantined_messages", f"{args.table}_quarantine"),
    )


@command(*_scored_table_options)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Replay messages quarantined only for a quoted amount or incorrect field name casing."""
    store = options.get_table_store(spark, args)
    maintenance.replay_repaired(
        options.get_model_registry(spark, args).load_newest(),
        store.table("scored_events", args.table),
        store.table("quarantined_messages", f"{args.table}_quarantine"),
    )


@command(*_scored_table_options)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Recompute every score in the scored table with the latest model version."""
    model = options.get_model_registry(spark, args).load_newest()
    if model is None:
        raise SystemExit(f"{args.registry} has no version of {args.model_name}")
    scored_table = options.get_table_store(spark, args).table(
        "scored_events", args.table
    )
    maintenance.rescore(scored_table, model)


@command(
    options.input_option("landed events"),
    option("--messages", metavar="PATH", help="Parquet records of the fraud topic"),
    options.warehouse_options,
)
def features(spark: SparkSession, args: Namespace) -> None:
    """Rebuild event_features from landed events, or append to message_features with --messages."""
    warehouse = options.get_warehouse(spark, args)
    landed_df = options.read_parquet(spark, args.input, schemas.FRAUD_EVENT)
    if args.messages:
        messages_df = options.read_parquet(spark, args.messages, schemas.MESSAGE)
        maintenance.append_new_features(
            messages_df, landed_df, warehouse.table("message_features")
        )
    else:
        warehouse.table("event_features").replace(event_features(landed_df))


@command(
    options.topic_options,
    option(
        "--landed", metavar="PATH", help="Parquet payments that the table starts from"
    ),
    options.warehouse_options,
    options.table_option("current_payments"),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert payment messages, leaving one current row per payment.

    Rows without an id go to TABLE_quarantine.
    """
    warehouse = options.get_warehouse(spark, args)
    payments_table = warehouse.table("current_payments", args.table)
    quarantine_table = warehouse.table("unmerged_payments", f"{args.table}_quarantine")
    if args.landed:
        landed_df = options.read_parquet(spark, args.landed, schemas.PAYMENT)
        maintenance.load_initial_payments(landed_df, payments_table, quarantine_table)
    maintenance.merge_payments(
        options.get_topic(args).read(spark), payments_table, quarantine_table
    )


@command(
    option("table"),
    options.store_options,
    option(
        "--file-megabytes",
        type=int,
        default=maintenance.TARGET_FILE_BYTES // _MEGABYTE,
        metavar="N",
        help="the target file size (default: %(default)s)",
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files, skipping date partitions that need no compaction."""
    table = options.get_table_store(spark, args).stored_table(args.table)
    if table is None:
        raise SystemExit(f"there is no table {args.table}")
    maintenance.compact(table, args.file_megabytes * _MEGABYTE)

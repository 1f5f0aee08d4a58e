"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweir.models.registry import MODEL_NAME, ModelRegistry
from riskweir.models.settings import PRODUCTION_SETTINGS, TrainingSettings
from riskweir.sources.catalog import CatalogNamespace
from riskweir.sources.topics import FolderTopic, KafkaTopic, Topic
from riskweir.sources.warehouse import Warehouse
from riskweir.streaming.ordering import WatermarkFn, PartitionWatermark, FolderWatermark
from riskweir.streaming.runner import DEFAULT_TRIGGER_SECONDS, StreamSettings

Option = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A subcommand's handler function and its options."""

    action: Action
    options: tuple[Option, ...]


def command(*options: Option) -> Callable[[Action], Command]:
    """Return a decorator that turns a `(spark, args)` handler into a subcommand."""
    return lambda action: Command(action, options)


def option(flag: str, **kwargs) -> Option:
    """Define an option whose arguments are forwarded to `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(flag, **kwargs)


def input_option(description: str) -> Option:
    """Define `--input`, the path to a command's Parquet input."""
    return option(
        "--input", required=True, metavar="PATH", help=f"Parquet {description}"
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with `schema`. Raise on missing columns, which Spark would fill with nulls."""
    if missing_columns := set(schema.names) - set(spark.read.parquet(path).columns):
        raise ValueError(
            f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
        )
    return spark.read.schema(schema).parquet(path)


def topic_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_topic`."""
    parser.add_argument(
        "--topic", required=True, help="a Kafka topic, or else a folder"
    )
    parser.add_argument("--servers", help="Kafka bootstrap servers, for a Kafka topic")


def get_topic(args: Namespace, name: str | None = None) -> Topic:
    """Return the command's topic, or the topic `name` on the same servers."""
    name = name or args.topic
    return KafkaTopic(args.servers, name) if args.servers else FolderTopic(name)


def order_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_horizon`."""
    parser.add_argument(
        "--partitions",
        type=int,
        metavar="N",
        help="for live history: hold messages until all N topic partitions have passed them "
        "(a folder topic can do without, and waits for its unread files instead)",
    )


def get_horizon(args: Namespace) -> WatermarkFn:
    """Return the watermark function that tells an ordered stream no earlier arrivals are unread."""
    if args.partitions:
        return PartitionWatermark(args.partitions)
    if args.servers:
        raise SystemExit("live history on a Kafka topic needs --partitions")
    return FolderWatermark(FolderTopic(args.topic))


def warehouse_options(parser: ArgumentParser, required: bool = True) -> None:
    """Add the options used by `get_warehouse`."""
    parser.add_argument(
        "--warehouse", required=required, metavar="FOLDER", help="where tables lie"
    )
    parser.add_argument(
        "--namespace", default="risk", help="their namespace in the catalog"
    )


def get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return the warehouse for the command's tables, or for a stream's checkpoint and history."""
    if not args.warehouse:
        raise SystemExit(f"{args.command} needs --warehouse")
    return Warehouse(spark, args.namespace, args.warehouse)


def store_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_table_store`."""
    warehouse_options(parser, required=False)
    parser.add_argument(
        "--catalog", help="keep the tables in this catalog, not in the warehouse"
    )
    parser.add_argument(
        "--format", default="iceberg", help="of new catalog tables (%(default)s)"
    )


def get_table_store(
    spark: SparkSession, args: Namespace
) -> Warehouse | CatalogNamespace:
    """Return the catalog namespace if `--catalog` is set, otherwise the warehouse."""
    if args.catalog:
        return CatalogNamespace(spark, f"{args.catalog}.{args.namespace}", args.format)
    return get_warehouse(spark, args)


def table_option(default: str) -> Option:
    """Define `--table`, the name of the command's main table."""
    return option(
        "--table", default=default, help="the table to write (default: %(default)s)"
    )


def stream_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_stream_settings`."""
    parser.add_argument(
        "--checkpoint",
        metavar="FOLDER",
        help="default: the table's own, inside the warehouse",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-seconds",
        type=int,
        default=DEFAULT_TRIGGER_SECONDS,
        metavar="N",
        help="run a batch this often, until stopped (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="read what the topic holds, then end"
    )


def get_stream_settings(
    spark: SparkSession, args: Namespace, table_name: str
) -> StreamSettings:
    """Return the checkpoint location and trigger for the stream that writes `table_name`."""
    checkpoint = args.checkpoint or get_warehouse(spark, args).checkpoint(table_name)
    return StreamSettings(
        checkpoint.rstrip("/"), None if args.once else args.trigger_seconds
    )


def registry_options(parser: ArgumentParser, required: bool = True) -> None:
    """Add the options used by `get_model_registry`."""
    parser.add_argument(
        "--registry", required=required, metavar="FOLDER", help="where models lie"
    )
    parser.add_argument("--model-name", default=MODEL_NAME, help="default: %(default)s")


def get_model_registry(spark: SparkSession, args: Namespace) -> ModelRegistry:
    """Return the registry that the command saves models to or loads them from."""
    return ModelRegistry(spark, args.registry, args.model_name)


def training_options(parser: ArgumentParser) -> None:
    """Add the options used by `get_training_settings`."""
    for flag, default, description in (
        ("--trees", PRODUCTION_SETTINGS.rf_n_estimators, "trees of the random forest"),
        ("--max-depth", PRODUCTION_SETTINGS.rf_max_depth, "their greatest depth"),
        (
            "--max-bins",
            PRODUCTION_SETTINGS.rf_max_bins,
            "bins per feature, between which they split",
        ),
        (
            "--edge-sample",
            PRODUCTION_SETTINGS.rf_edge_sample,
            "rows per class that place the bins",
        ),
        (
            "--isolation-trees",
            PRODUCTION_SETTINGS.iso_n_estimators,
            "trees of the isolation forest",
        ),
        ("--seed", PRODUCTION_SETTINGS.seed, "seed of the split and of both forests"),
    ):
        help_text = f"{description} (default: {default})"
        parser.add_argument(
            flag, type=int, default=default, metavar="N", help=help_text
        )


def get_training_settings(args: Namespace) -> TrainingSettings:
    """Return the training hyperparameters for both forests."""
    return TrainingSettings(
        rf_n_estimators=args.trees,
        rf_max_depth=args.max_depth,
        rf_max_bins=args.max_bins,
        rf_edge_sample=args.edge_sample,
        iso_n_estimators=args.isolation_trees,
        seed=args.seed,
    )

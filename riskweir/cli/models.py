"""Commands that train, register and apply models."""

import logging
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from riskweir import schemas
from riskweir.cli import options
from riskweir.cli.options import command, option
from riskweir.models import training
from riskweir.operators import requests
from riskweir.operators.frames import repartition_if_needed
from riskweir.sources import synthetic

logger = logging.getLogger(__name__)

_REQUEST_HANDLERS = {"single": requests.answer_single, "batch": requests.answer_batch}


def _synthetic_data_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", metavar="PATH", help="Parquet training rows")
    source_group.add_argument(
        "--synthetic", action="store_true", help="train on made-up examples"
    )
    for label, default in (
        ("normal", synthetic.N_NORMAL),
        ("fraud", synthetic.N_FRAUD),
    ):
        help_text = f"made-up {label} examples (default: {default})"
        parser.add_argument(
            f"--{label}-rows", type=int, default=default, metavar="N", help=help_text
        )


@command(_synthetic_data_options, options.registry_options, options.training_options)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit and evaluate both forests, save them, and register them as the next model version."""
    if args.synthetic:
        training_df = synthetic.training_rows(
            spark, args.normal_rows, args.fraud_rows, args.seed
        )
    else:
        training_df = options.read_parquet(spark, args.input, schemas.TRAINING_ROW)
    training.train(
        training_df,
        options.get_model_registry(spark, args),
        options.get_training_settings(args),
    )


@command(options.registry_options)
def register_finished(spark: SparkSession, args: Namespace) -> None:
    """Register training runs that were saved but interrupted before registration."""
    new_versions = options.get_model_registry(spark, args).register_finished_runs()
    logger.info("registered %d new versions: %s", len(new_versions), new_versions)


@command(
    option("endpoint", choices=list(_REQUEST_HANDLERS)),
    options.input_option("scoring requests"),
    option(
        "--output", required=True, metavar="FOLDER", help="a new folder for the answers"
    ),
    options.registry_options,
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Score an endpoint's stored requests with the latest model."""
    requests_df = repartition_if_needed(
        options.read_parquet(spark, args.input, schemas.SCORE_REQUEST)
    )
    model = options.get_model_registry(spark, args).load_newest()
    _REQUEST_HANDLERS[args.endpoint](requests_df, model).write.parquet(args.output)

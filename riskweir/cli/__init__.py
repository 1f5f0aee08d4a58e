"""Fraud risk scoring on Spark: streaming, training, table maintenance and reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskweir.cli import models, queries, streams, upkeep
from riskweir.session import build_session

COMMANDS = (
    streams.produce,
    streams.publish,
    streams.ingest,
    streams.deduplicate,
    streams.score,
    streams.track,
    streams.review,
    models.train,
    models.register_finished,
    models.predict,
    upkeep.backfill,
    upkeep.replay,
    upkeep.repair,
    upkeep.rescore,
    upkeep.features,
    upkeep.merge,
    upkeep.compact,
    queries.sql,
    queries.run,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per entry in `COMMANDS`, using docstrings as help text."""
    parser = argparse.ArgumentParser(prog="riskweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for action, options in COMMANDS:
        description = inspect.getdoc(action)
        name = action.__name__.replace("_", "-")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for add_option in options:
            add_option(subparser)
        subparser.set_defaults(action=action)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskweir").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(f"riskweir {args.command}"), args)
    except KeyboardInterrupt:
        raise SystemExit("stopped") from None

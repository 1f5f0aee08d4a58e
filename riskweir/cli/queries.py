"""Query commands: run SQL against the warehouse, or a job against a data directory."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskweir.cli import options
from riskweir.cli.options import command, option
from riskweir.operators.scoring import register_sql_score
from riskweir.plans import (
    evaluation,
    features,
    generators,
    messages,
    registry,
    reports,
    scoring,
    streams,
    training,
    upkeep,
)

_PLANS = (
    generators,
    messages,
    features,
    scoring,
    training,
    evaluation,
    registry,
    streams,
    upkeep,
    reports,
)

# Every public function defined in these modules is exposed as a job.
JOBS = {
    name: job
    for module in _PLANS
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def _result_options(parser: ArgumentParser) -> None:
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    output_group.add_argument(
        "--show", type=int, default=20, metavar="N", help="else print N rows"
    )


def _job_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=list(JOBS), metavar="JOB", help="one of the jobs below"
    )
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser.epilog = "\n".join(["jobs:", *summaries])
    parser.formatter_class = RawDescriptionHelpFormatter


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


@command(
    option("statement"),
    partial(options.warehouse_options, required=False),
    partial(options.registry_options, required=False),
    _result_options,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the catalog, with warehouse tables exposed as temp views.

    With a registry, the statement can call risk_score(amount, epoch_millis).
    """
    if args.warehouse:
        for name, table in options.get_warehouse(spark, args).stored_tables().items():
            spark.table(table.name).createOrReplaceTempView(name)
    if args.registry:
        register_sql_score(spark, options.get_model_registry(spark, args).load_newest())
    _write_or_show(spark.sql(args.statement), args)


@command(
    _job_option,
    option("--data", required=True, metavar="FOLDER", help="holds the input tables"),
    option(
        "--target",
        metavar="FOLDER",
        help="for a job that exports files: where to put them",
    ),
    _result_options,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run an end-to-end job or report against a data directory."""
    job = JOBS[args.job]
    if args.target:
        if "target" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} exports no files")
        job = partial(job, target=args.target)
    _write_or_show(job(spark, args.data), args)

"""Apply one corpus operator to a data folder, and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskweir.llm import queries
from riskweir.session import build_session

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the requested report, creating a Spark session if none is provided."""
    summaries = (
        f"  {name}\n      {fn.__doc__.splitlines()[0]}" for name, fn in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m riskweir.llm",
        description=__doc__,
        epilog="\n".join(["reports:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=list(REPORTS), metavar="REPORT", help="see below"
    )
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(f"riskweir {args.report}")
    REPORTS[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

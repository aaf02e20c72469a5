"""Command-line interface with one subcommand per job. Run `python -m citeloom --help` to list them."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeloom.cli.commands import COMMANDS
from citeloom.runtime.session import get_session


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        "citeloom",
        description="Build, maintain and analyse a corpus of scholarly papers.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for add_argument in arguments:
            add_argument(subparser)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="write the whole result to this new Parquet folder instead of showing its top",
            )
        subparser.set_defaults(job=job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    result = args.job(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False, vertical=len(result.columns) > 8)


def main() -> None:
    args = parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("citeloom").setLevel(logging.INFO)
    run(get_session(), args)

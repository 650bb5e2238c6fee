"""Run card-transaction jobs on Spark, with one subcommand per scheduled or manual job."""

import argparse
import logging
from collections.abc import Sequence

from cardflow.cli.commands import COMMANDS
from cardflow.cli.options import OPTIONS, setting
from cardflow.session import job_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session, then clean up its temporary tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardflow").setLevel(logging.INFO)
    app_name = f"cardflow {args.command}"
    spark_conf = dict(args.conf)
    with job_session(app_name, args.hive, spark_conf) as spark:
        args.run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Run a parsed command with `args.run(spark, args)`."""
    parser = argparse.ArgumentParser(prog="cardflow", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="publish in the Hive metastore"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=setting, help="Spark KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser

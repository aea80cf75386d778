"""Command-line interface. Use ``@FILE`` to read arguments from a file and avoid exposing secrets."""

import argparse
import logging
import shlex
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pairday.cli import batch, streams


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose the handler as ``run``."""
    parser = _Parser(prog="pairday", description=__doc__, fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    streams.add_commands(subparsers)
    batch.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand in a session built from the standard Spark configuration."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pairday").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"pairday {args.command}").getOrCreate()
    args.run(spark, args)

"""Command-line interface with one subcommand per job and configurable data locations."""

import argparse
import logging
from collections.abc import Sequence

from footfall.cli import batch, reports, streams
from footfall.session import build_session
from footfall.workspace import temporary_workspace


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Click-stream analytics for a web shop."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for command in (*streams.COMMANDS, *batch.COMMANDS, *reports.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(f"footfall {args.command}", dict(args.conf))
    with temporary_workspace(spark):
        args.function(spark, args)

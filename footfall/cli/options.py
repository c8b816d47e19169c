"""Shared CLI options and the `Command` class for declaring subcommands."""

import argparse
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date, timedelta

from pyspark.sql import SparkSession

from footfall.analytics.baskets import Mining
from footfall.sources.topic import open_topic
from footfall.streaming.runner import StreamRunner


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


OPTIONS = {
    "--topic": dict(
        required=True, type=open_topic, help="kafka://host:port/name, or a folder"
    ),
    "--views": dict(required=True, help="cassandra://host:port/keyspace, or a folder"),
    "--archive": dict(required=True, help="folder of the Parquet archive"),
    "--events": dict(required=True, help="Parquet events in the archive's columns"),
    "--exports": dict(required=True, help="folder of JSON array files"),
    "--tracker-log": dict(required=True, help="Parquet log of the other tracker"),
    "--sessions": dict(
        required=True, help="folder that the sessions command writes to"
    ),
    "--tables": dict(
        required=True, help="data folder with one <name>.parquet per table"
    ),
    "--target": dict(required=True, help="folder to write to"),
    "--output": dict(
        help="new Parquet folder for the whole result; without it, a preview is printed"
    ),
    "--number": dict(
        required=True, type=int, help="number of the load, counting from 1"
    ),
    "--requests": dict(
        required=True, help="Parquet table with the visitorid of each request"
    ),
    "--as-of": dict(
        required=True,
        type=date.fromisoformat,
        help="UTC date of the run, as YYYY-MM-DD",
    ),
    "--days-kept": dict(
        type=int, default=28, help="days before that date whose rows stay"
    ),
    "--day": dict(type=date.fromisoformat, help="only this UTC day, as YYYY-MM-DD"),
    "--checkpoints": dict(required=True, help="folder for the streams' checkpoints"),
    "--drain": dict(action="store_true", help="process what is waiting, then stop"),
    "--trigger": dict(
        type=seconds, help="seconds between triggers, in place of each stream's own"
    ),
    "--lateness": dict(
        type=seconds, default=StreamRunner.lateness, help="lateness limit in seconds"
    ),
    "--max-lead": dict(
        type=seconds, help="seconds by which an event time may lie ahead of its arrival"
    ),
    "--state-partitions": dict(
        type=int, help="partitions of the state, fixed for the life of a checkpoint"
    ),
    "--output-files": dict(
        type=int, help="most files that a trigger writes to each folder of a table"
    ),
    "--small-state": dict(
        action="store_true", help="keep the state on the heap, not in RocksDB"
    ),
    "--min-support": dict(
        type=float,
        default=Mining.min_support,
        help="least share of baskets for an itemset",
    ),
    "--min-confidence": dict(
        type=float, default=Mining.min_confidence, help="least confidence for a rule"
    ),
    "--keep-conversion-history": dict(
        action="store_true", help="add this run to the conversion view"
    ),
    "--conf": dict(
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    ),
    "model": dict(help="name of the model's plan"),
    "question": dict(help="SQL over the table batch_view"),
}
STREAM_OPTIONS = tuple(
    f"--{option.name.replace('_', '-')}" for option in fields(StreamRunner)
)
MINING_OPTIONS = ("--min-support", "--min-confidence")


@dataclass(frozen=True)
class Command:
    """A subcommand that accepts the named `OPTIONS` and uses its function's docstring as help text.

    If `menu` is set, the first positional argument, `name`, selects an entry. Each entry's help comes from its docstring.
    """

    name: str
    function: Callable[[SparkSession, argparse.Namespace], None]
    options: Sequence[str]
    menu: Mapping[str, Callable] = field(default_factory=dict)

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.name,
            help=self.function.__doc__,
            description=self.function.__doc__,
            epilog="\n".join(
                f"{name}\n    {entry.__doc__.splitlines()[0]}"
                for name, entry in self.menu.items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(function=self.function)
        if self.menu:
            parser.add_argument(
                "name",
                choices=self.menu,
                metavar="name",
                help="one of those listed below",
            )
        for option in (*self.options, "--conf"):
            parser.add_argument(option, **OPTIONS[option])

"""Streaming subcommands that run until stopped or, with `--drain`, until the backlog is processed."""

from argparse import Namespace
from dataclasses import fields

from pyspark.sql import SparkSession

from footfall.cli.options import STREAM_OPTIONS, Command
from footfall.jobs.item_totals import start_live_counts
from footfall.jobs.system import INGEST_GROUP, SPEED_GROUP, start_live
from footfall.sources.archive import Archive
from footfall.sources.stores import open_view_store
from footfall.streaming import carts, speed
from footfall.streaming.ingest import start_ingest, start_replay, start_validation
from footfall.streaming.runner import StreamRunner, await_queries
from footfall.streaming.visits import store_sessions

LIVE_VIEWS = {
    "running-counts": speed.start_running_counts,
    "rates": speed.start_event_rates,
    "window-counts": speed.start_window_counts,
    "conversion": speed.start_sliding_conversion,
    "visitors": speed.start_active_visitors,
    "top-items": speed.start_top_items,
    "cart-outcomes": carts.start_cart_outcomes,
    "item-counts": start_live_counts,
}


def _stream_config(args: Namespace) -> StreamRunner:
    return StreamRunner(
        **{option.name: getattr(args, option.name) for option in fields(StreamRunner)}
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion and the speed layer together."""
    await_queries(
        start_live(
            args.topic,
            Archive(spark, args.archive),
            open_view_store(spark, args.views),
            _stream_config(args),
        )
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's events to the archive."""
    await_queries(
        start_ingest(
            args.topic.stream(spark, INGEST_GROUP),
            Archive(spark, args.archive),
            _stream_config(args),
        )
    )


def speed_layer(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the running counts and 10-second event rates."""
    await_queries(
        speed.start_speed_layer(
            args.topic.stream(spark, SPEED_GROUP),
            open_view_store(spark, args.views),
            _stream_config(args),
        )
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a single live view."""
    await_queries(
        LIVE_VIEWS[args.name](
            args.topic.stream(spark, SPEED_GROUP),
            open_view_store(spark, args.views),
            _stream_config(args),
        )
    )


def sessions(spark: SparkSession, args: Namespace) -> None:
    """Append closed sessions to a table; after a drain, also store open sessions."""
    store_sessions(
        args.topic.stream(spark, SPEED_GROUP), args.target, _stream_config(args)
    )


def offers(spark: SparkSession, args: Namespace) -> None:
    """Append a cross-sell recommendation to a table for each cart add; run mine-offers first."""
    messages = args.topic.stream(spark, SPEED_GROUP)
    await_queries(
        carts.start_offers(
            messages,
            open_view_store(spark, args.views),
            args.target,
            _stream_config(args),
        )
    )


def screen(spark: SparkSession, args: Namespace) -> None:
    """Validate the topic's messages and split them into accepted and quarantined records."""
    await_queries(
        start_validation(
            args.topic.stream(spark, INGEST_GROUP), args.target, _stream_config(args)
        )
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay the archive to a topic, preserving the original timestamps."""
    await_queries(
        start_replay(Archive(spark, args.archive), args.topic, _stream_config(args))
    )


COMMANDS = [
    Command("live", live, ["--topic", "--archive", "--views", *STREAM_OPTIONS]),
    Command("ingest", ingest, ["--topic", "--archive", *STREAM_OPTIONS]),
    Command("speed", speed_layer, ["--topic", "--views", *STREAM_OPTIONS]),
    Command("watch", watch, ["--topic", "--views", *STREAM_OPTIONS], menu=LIVE_VIEWS),
    Command("sessions", sessions, ["--topic", "--target", *STREAM_OPTIONS]),
    Command("offers", offers, ["--topic", "--views", "--target", *STREAM_OPTIONS]),
    Command("screen", screen, ["--topic", "--target", *STREAM_OPTIONS]),
    Command("replay", replay, ["--archive", "--topic", *STREAM_OPTIONS]),
]
